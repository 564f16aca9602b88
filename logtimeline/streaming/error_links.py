"""Stream-stream join of server errors to the application failures logged shortly after them."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import bucket_number, to_interval_string
from logtimeline.functions.messages import REQUESTS, in_series
from logtimeline.operators.matching import RESPONSE_TOLERANCE
from logtimeline.operators.traffic import (
    SERVER_ERRORS,
    parsed_failures,
    prefilter_error_candidates,
    requests_with_status,
)
from logtimeline.sources.filesystem import Folder
from logtimeline.sources.tables import MAX_PARTS, BatchId, Table
from logtimeline.sources.topic_store import MESSAGE_KEY
from logtimeline.streaming.clock import with_event_time_watermark
from logtimeline.streaming.job import StreamJob
from logtimeline.workspace import delete_materialized, materialize

_ERROR_COLUMNS = (*MESSAGE_KEY, "moment", "page", "status_code")
_FINAL_BATCH = BatchId("end of stream")


class ErrorLinksJob(StreamJob):
    """Left-joins on-time server errors to failures by site and page, appending to `links`.

    A failure matches if it occurs within `tolerance` after the error. An unmatched error is
    emitted with null failure columns once the watermark rules out a match, and expired rows on
    both sides are evicted from state. Any on-time message can advance the watermark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = RESPONSE_TOLERANCE,
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.links = Table(
            spark,
            f"{folder}/links",
            "topic string, partition_no bigint, msg_offset bigint, moment timestamp, page string, "
            "status_code int, failure_partition_no bigint, failure_offset bigint, detail string, "
            "delay_us bigint",
            max_parts=MAX_PARTS,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        if self.links.holds(_FINAL_BATCH):
            raise RuntimeError(
                "A settled job would write its last errors again; use a new folder"
            )
        candidates = self._by_join_key(source)
        errors = requests_with_status(candidates, SERVER_ERRORS).select(
            *MESSAGE_KEY,
            F.col("happened_at").alias("moment"),
            F.col("key_page").alias("page"),
            "status_code",
            F.col("key_site").alias("site"),
            "slot",
        )
        failures = parsed_failures(candidates).select(
            F.col("key_site").alias("failure_site"),
            F.col("key_page").alias("failure_page"),
            F.col("slot").alias("failure_slot"),
            F.col("happened_at").alias("failed_at"),
            F.col("partition_no").alias("failure_partition_no"),
            F.col("msg_offset").alias("failure_offset"),
            "detail",
        )
        join_condition = F.expr(
            "site = failure_site AND page = failure_page AND slot = failure_slot"
            " AND failed_at >= moment"
            f" AND failed_at <= moment + INTERVAL {to_interval_string(self.tolerance)}"
        )
        delay = F.unix_micros("failed_at") - F.unix_micros("moment")
        joined = errors.join(failures, join_condition, "left").withColumn(
            "delay_us", delay
        )
        return joined.select(self.links.schema.names)

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        return self.links.append(rows, batch)

    def settle(self) -> DataFrame:
        """Flush unmatched errors from the join state and return all links.

        Call this only after the stream has permanently ended.
        """
        last_commit = Folder(self.spark, f"{self.checkpoint}/commits").last_name(
            "[0-9]*"
        )
        if last_commit and not self.links.holds(_FINAL_BATCH):
            state_reader = self.spark.read.format("statestore").option(
                "joinSide", "left"
            )
            buffered_errors = materialize(
                state_reader.load(self.checkpoint)
                .select("value.*")
                .select(*_ERROR_COLUMNS)
            )
            links = self.links.read()
            matched = links.join(buffered_errors, list(MESSAGE_KEY), "left_semi")
            unmatched = buffered_errors.join(matched, list(MESSAGE_KEY), "left_anti")
            self.links.append(links.limit(0).unionByName(unmatched, True), _FINAL_BATCH)
            delete_materialized(buffered_errors)
        return self.result()

    def result(self) -> DataFrame:
        return self.links.read()

    def _by_join_key(self, source: DataFrame) -> DataFrame:
        """Repartition candidate messages by join key so both sides share one scan and shuffle."""
        # Adding a time bucket to the join key spreads a hot page across state partitions,
        # and limits comparisons to rows within the same few seconds.
        bucket = bucket_number(F.col("stamp_us"), self.tolerance)
        buckets = F.when(in_series(REQUESTS), F.array(bucket)).otherwise(
            F.array(bucket - 1, bucket)
        )
        join_keys = {
            "key_site": F.col("site"),
            "key_page": F.col("page"),
            "slot": F.explode(buckets),
        }
        join_columns = [*join_keys, "happened_at"]
        message_columns = [*MESSAGE_KEY, "payload", "stamp_us"]
        candidates = prefilter_error_candidates(
            with_event_time_watermark(source, "happened_at")
        ).withColumns(join_keys)
        # Spark reuses the shuffle only if no side-specific filter is pushed below it. Apply the
        # join's null checks to both sides, and use a generator to block other predicate pushdown.
        shuffled = candidates.select(*join_columns, *message_columns).repartition(
            *join_keys
        )
        non_null_rows = shuffled.filter(reduce(and_, map(F.isnotnull, join_columns)))
        return non_null_rows.select(
            *join_columns, F.inline(F.array(F.struct(*message_columns)))
        )

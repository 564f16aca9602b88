"""Topic mirroring to Parquet, so batch jobs can read messages beyond the broker's retention."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, bucket_number
from logtimeline.sources.tables import BatchId
from logtimeline.sources.topic_store import (
    MESSAGE_COLUMNS,
    MESSAGE_KEY,
    TopicStore,
    stamp_day_number,
)
from logtimeline.streaming.job import StreamJob
from logtimeline.workspace import materialize


class MirrorJob(StreamJob):
    """Appends each message exactly once to the `topics` store, preserving partition and offset.

    The store is located in the job's folder unless `target` is specified.
    """

    _sort_by = MESSAGE_KEY

    def __init__(self, spark: SparkSession, folder: str, target: str | None = None):
        super().__init__(spark, folder)
        self.topics = TopicStore(
            spark, target or f"{folder}/topics", sort_by=self._sort_by
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select(*MESSAGE_COLUMNS)

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        return self.topics.append(rows, batch)

    def result(self) -> DataFrame:
        return self.topics.read().select(*MESSAGE_COLUMNS)


class DropRedeliveriesJob(MirrorJob):
    """Mirrors messages, deduplicating by topic, timestamp and payload.

    Distinct events with the same line and timestamp are also deduplicated, so keep the raw topics.

    Duplicates can arrive arbitrarily late, so no watermark could bound `dropDuplicates` state.
    Instead, each batch is checked against the existing output, using only the payload digests for
    the minutes it covers. Files are sorted by timestamp so that Parquet statistics enable data
    skipping. Messages whose day partition does not exist yet cannot have stored duplicates, and
    are written without this check.
    """

    _sort_by = ("stamp_us",)

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        if self.topics.holds(batch):
            return False
        digest = F.unhex(F.coalesce(F.sha2("payload", 256), F.lit("")))
        deduplicated = rows.dropDuplicates(["topic", "stamp_us", "payload"])
        return self.topics.append(
            self._unstored(deduplicated.withColumn("digest", digest)), batch
        )

    def _unstored(self, messages: DataFrame) -> DataFrame:
        stored_days = [int(day) for day in self.topics.partition_writes()]
        if not stored_days:
            return messages
        in_existing_partition = stamp_day_number().isin(stored_days)
        candidates = materialize(messages.filter(in_existing_partition))
        dedup_key = ["topic", "stamp_us", "digest"]
        new_messages = self.topics.unseen(
            candidates, dedup_key, build_stamp_range_filter(candidates)
        )
        return messages.filter(~in_existing_partition).unionByName(new_messages)


def build_stamp_range_filter(messages: DataFrame, max_ranges: int = 64) -> Column:
    """Build a range predicate that covers all message timestamps but skips the largest gaps.

    Intended for a topic store: it also filters on `stamp_day` to enable partition pruning.
    """
    stamp_us = F.col("stamp_us")
    minute_bounds = messages.groupBy(
        stamp_day_number().alias("day"), bucket_number(stamp_us, MINUTE)
    ).agg(F.min(stamp_us).alias("first"), F.max(stamp_us).alias("last"))
    window_spec = Window.partitionBy(F.lit(0)).orderBy("first")
    gaps = minute_bounds.select("day", "first", "last").withColumns(
        {
            "previous_day": F.lag("day").over(window_spec),
            "previous": F.lag("last").over(window_spec),
            "following": F.lead("first").over(window_spec),
        }
    )
    is_endpoint = F.col("previous").isNull() | F.col("following").isNull()
    gap_us = F.col("first").cast("double") - F.col("previous")
    largest_gaps = gaps.orderBy(~is_endpoint, gap_us.desc()).take(max(max_ranges, 2))
    boundaries = sorted(largest_gaps, key=lambda gap: gap.first)
    range_ends = [gap.previous for gap in boundaries[1:]] + [
        gap.last for gap in boundaries[-1:]
    ]
    end_days = [gap.previous_day for gap in boundaries[1:]] + [
        gap.day for gap in boundaries[-1:]
    ]
    range_filters = (
        stamp_us.between(gap.first, end) for gap, end in zip(boundaries, range_ends)
    )
    partition_filters = (
        F.col("stamp_day").between(gap.day, end_day)
        for gap, end_day in zip(boundaries, end_days)
    )
    return reduce(or_, partition_filters, F.lit(False)) & reduce(
        or_, range_filters, F.lit(False)
    )

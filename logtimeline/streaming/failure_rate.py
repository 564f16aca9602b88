"""Streaming failure rate per site."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, floor_time, to_interval_string
from logtimeline.operators.traffic import parsed_traffic, traffic_counts
from logtimeline.sources.tables import BatchId, KeyedTable
from logtimeline.streaming.job import StreamJob

_COUNT_COLUMNS = ("requests", "responses", "failures")


class FailureRateJob(StreamJob):
    """Maintains request, response and failure counts per site and sliding window in `windows`.

    Messages are counted regardless of lateness, so a streaming aggregation could never evict
    state. Instead, each batch adds its counts to the table and the query remains stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = 5 * MINUTE,
        slide: timedelta = MINUTE,
    ):
        if length % slide:
            raise ValueError("A window must be a whole number of slides long")
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            "site string, window_start timestamp, window_end timestamp, "
            "requests bigint, responses bigint, failures bigint",
            key=["site", "window_start", "window_end"],
            combine=dict.fromkeys(_COUNT_COLUMNS, F.sum),
        )

    def transform(self, source: DataFrame) -> DataFrame:
        slide_start = floor_time(F.col("moment"), self.slide).alias("step")
        flag_columns = ("is_request", "is_server_error", "is_failure")
        return parsed_traffic(source).select("site", slide_start, *flag_columns)

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        # Pre-aggregate per slide interval so overlapping windows replicate counts, not messages.
        slide_counts = rows.groupBy("site", "step").agg(*traffic_counts())
        window = F.window(
            "step", to_interval_string(self.length), to_interval_string(self.slide)
        )
        window_counts = slide_counts.groupBy("site", window).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return self.windows.upsert(window_counts.withColumns(bounds), batch)

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "failure_rate", F.try_divide("failures", "responses")
        )

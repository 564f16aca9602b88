"""Raise one alert per burst of application failures, with hysteresis to prevent flapping."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import (
    MINUTE,
    bucket_number,
    timestamp_literal,
    to_micros,
)
from logtimeline.functions.messages import ALLOWED_DELAY, is_on_time
from logtimeline.operators.series import number_runs
from logtimeline.operators.traffic import parsed_responses
from logtimeline.sources.tables import BatchId, KeyedTable, Table
from logtimeline.streaming.clock import with_heartbeats
from logtimeline.streaming.job import StreamJob
from logtimeline.workspace import materialize

WINDOW = 5 * MINUTE

# An alert is raised when a window reaches both the failure count and failure rate thresholds. It
# clears only at a lower rate, so that a rate near the threshold does not cause flapping.
RAISE_FAILURES = 5
RAISE_PERCENT = 20
CLEAR_PERCENT = 10


def build_alerts_from_windows(windows: DataFrame, watermark_us: int) -> DataFrame:
    """Build alerts from the `responses` and `failures` counts per `site` and `window_no`.

    An alert lasts from the window that triggers it to the first healthy or empty window.
    `cleared_at` is null if the clearing window ends after `watermark_us`.
    """
    failures = F.col("failures")
    responses = F.col("responses")
    window_no = F.col("window_no")
    meets_threshold = (failures >= RAISE_FAILURES) & (
        failures * 100 >= responses * RAISE_PERCENT
    )
    is_raised = F.bool_or(meets_threshold).over(
        Window.partitionBy("site", "run").orderBy(window_no)
    )
    cleared_us = (F.max(window_no) + 2) * to_micros(WINDOW)
    cleared_at = F.timestamp_micros(F.when(cleared_us <= watermark_us, cleared_us))
    return (
        _find_elevated_failure_runs(windows)
        .withColumn("raised", is_raised)
        .filter("raised")
        .groupBy("site", "run")
        .agg(
            F.timestamp_micros((F.min(window_no) + 1) * to_micros(WINDOW)).alias(
                "raised_at"
            ),
            cleared_at.alias("cleared_at"),
            F.sum(failures).alias("failures"),
            F.max(failures).alias("peak"),
        )
        .drop("run")
    )


class FailureAlertsJob(StreamJob):
    """Counts on-time responses per window and upserts alert changes into `alerts`.

    Only finalized windows, which no on-time message can still change, are evaluated, so an alert is
    never retracted regardless of batch boundaries. Every message advances the watermark, so an
    application that fails and then stops logging still triggers an alert.

    `windows` stores only the state that later batches need: open windows, ongoing runs of elevated
    failure rate leading up to them, and a row with a null site for the latest arrival time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.windows = Table(
            spark,
            f"{folder}/windows",
            "site string, window_no bigint, responses bigint, failures bigint, arrived_us bigint",
        )
        self.alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            "site string, raised_at timestamp, cleared_at timestamp, failures bigint, peak bigint",
            key=["site", "raised_at"],
            combine=dict.fromkeys(["cleared_at", "failures", "peak"], F.max),
        )

    def transform(self, source: DataFrame) -> DataFrame:
        responses = parsed_responses(source.filter(is_on_time())).select(
            "site",
            bucket_number(F.col("stamp_us"), WINDOW).alias("window_no"),
            F.lit(1).alias("responses"),
            F.col("is_failure").cast("int").alias("failures"),
        )
        return with_heartbeats(responses, source)

    def write(self, df: DataFrame, batch: BatchId) -> bool:
        if self.windows.holds(batch):
            return False
        state_df = self.windows.read()
        window_no = F.col("window_no")
        on_time_df = df.filter(
            window_no.isNull()
            | (window_no >= _get_watermark_us(state_df) // to_micros(WINDOW))
        )
        windows = materialize(
            on_time_df.unionByName(state_df)
            .groupBy("site", "window_no")
            .agg(
                *(F.sum(name).alias(name) for name in ("responses", "failures")),
                F.max("arrived_us").alias("arrived_us"),
            )
        )
        watermark_us = _get_watermark_us(windows)
        first_open_window = watermark_us // to_micros(WINDOW)
        finalized_windows = windows.filter(window_no < first_open_window)
        self.alerts.upsert(
            build_alerts_from_windows(finalized_windows, watermark_us), batch
        )

        is_ongoing = (
            F.max(window_no).over(Window.partitionBy("site", "run"))
            == first_open_window - 1
        )
        ongoing_runs = (
            _find_elevated_failure_runs(finalized_windows)
            .withColumn("goes_on", is_ongoing)
            .filter("goes_on")
        )
        open_windows = windows.filter(
            window_no.isNull() | (window_no >= first_open_window)
        )
        # Commit `windows` last, so that a batch replayed after a failure sees the same counts.
        self.windows.vacuum()
        return self.windows.replace(
            open_windows.union(ongoing_runs.select(windows.columns)), batch
        )

    def settle(self, as_of: datetime) -> DataFrame:
        """Evaluate the remaining windows after the stream has ended, and return all alerts.

        Alerts that had not cleared by `as_of` are reported as active.
        """
        self.alerts.upsert(
            build_alerts_from_windows(self.windows.read(), to_micros(as_of))
        )
        cleared_at = F.col("cleared_at")
        return self.result().withColumn(
            "cleared_at", F.when(cleared_at <= timestamp_literal(as_of), cleared_at)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _find_elevated_failure_runs(windows: DataFrame) -> DataFrame:
    """Return the windows above the clear threshold, with consecutive ones sharing a `run`."""
    elevated_windows = windows.filter(
        F.col("failures") * 100 > F.col("responses") * CLEAR_PERCENT
    )
    return number_runs(elevated_windows, ["site"], "window_no")


def _get_watermark_us(windows: DataFrame) -> int:
    return (windows.agg(F.max("arrived_us")).first()[0] or 0) - to_micros(ALLOWED_DELAY)

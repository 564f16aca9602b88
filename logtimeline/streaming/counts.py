"""Running message counts per event-time minute, and the chart data derived from them."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from logtimeline.functions.clock import to_interval_string, wall_clock
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import (
    SERIES,
    delivery_delay,
    in_series,
    has_valid_timestamp,
)
from logtimeline.operators.filters import filter_levels, retain_recent
from logtimeline.operators.messages import with_message_dimensions
from logtimeline.operators.series import count_per_window
from logtimeline.plans.timeline import chart_points, clip_presets, preset_timelines
from logtimeline.sources.tables import BatchId, KeyedTable, Table
from logtimeline.streaming.job import StreamJob


def stream_counts(
    messages: DataFrame,
    as_of: datetime | None,
    rule: LevelRule | None = DEFAULT_RULE,
    level_mode: str = "exclude",
    lateness: timedelta | None = None,
    by: Sequence[str] = ("topic", "series"),
) -> DataFrame:
    """Count messages per minute within the retention period at `as_of`.

    If `as_of` is None, no retention is applied and any valid timestamp is accepted.

    Without `lateness`, late messages always update their window, and state grows by one row per
    key and minute. With it, a watermark finalizes older windows and drops their late messages.
    Messages timestamped after their arrival are then also excluded, so that clock skew cannot
    advance the watermark prematurely.
    """
    retained = (
        messages.filter(has_valid_timestamp())
        if as_of is None
        else retain_recent(messages, as_of)
    )
    events = with_message_dimensions(filter_levels(retained, rule, level_mode))
    if lateness is not None:
        events = events.filter(delivery_delay() >= 0)
        events = events.withWatermark("moment", to_interval_string(lateness))
    return count_per_window(events, by=by)


def serve_counts(counts: Table, name: str) -> None:
    """Register the table's current snapshot as a temporary view."""
    counts.read().createOrReplaceTempView(name)


def read_counts(spark: SparkSession, name: str) -> DataFrame:
    """Return a snapshot of the counts view that is unaffected by later batches."""
    return spark.table(name)


class CountsJob(StreamJob):
    """Upserts `stream_counts` into the `counts` table, writing only the windows a batch changed.

    If `name` is set, the full table is also exposed as a temporary view, refreshed every batch.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        rule: LevelRule | None = DEFAULT_RULE,
        level_mode: str = "exclude",
        lateness: timedelta | None = None,
        by: Sequence[str] = ("topic", "series"),
        name: str | None = None,
    ):
        super().__init__(spark, folder)
        self.as_of = as_of
        self.rule = rule
        self.level_mode = level_mode
        self.lateness = lateness
        self.by = by
        self.name = name
        schema = (
            "".join(f"{key} string, " for key in by) + "range_end timestamp, n bigint"
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", schema, key=[*by, "range_end"]
        )
        self._serve()

    def transform(self, source: DataFrame) -> DataFrame:
        return stream_counts(
            source, self.as_of, self.rule, self.level_mode, self.lateness, self.by
        )

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        written = self.counts.upsert(rows, batch)
        self._serve()
        return written

    def result(self) -> DataFrame:
        return self.counts.read()

    def _serve(self) -> None:
        if self.name:
            serve_counts(self.counts, self.name)


class ChartFeedJob(CountsJob):
    """Overwrites the `chart` table with the data points for all presets after every batch.

    The overwrite is atomic, so readers never see series from different batches. Retention is
    relative to job startup, while preset ranges are relative to read time, so the chart advances
    even when no messages arrive. `clock` supplies the current time unless `as_of` overrides it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: datetime | None = None,
        rule: LevelRule | None = DEFAULT_RULE,
        level_mode: str = "exclude",
        lateness: timedelta | None = None,
        clock: Callable[[], datetime] = wall_clock,
    ):
        self.clock = clock if as_of is None else lambda: as_of
        super().__init__(
            spark, folder, self.clock(), rule, level_mode, lateness, by=["series"]
        )
        schema = "preset string, range_end timestamp, series string, n bigint"
        self.chart = Table(spark, f"{folder}/chart", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return super().transform(source.filter(in_series(*SERIES)))

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        written = super().write(rows, batch)
        self.chart.vacuum()
        self.chart.replace(chart_points(self.counts.read(), self.clock()), batch)
        return written

    def result(self) -> DataFrame:
        return clip_presets(self.chart.read(), self.clock())

    def view(self) -> DataFrame:
        """Return the timelines for all presets, computed from the current per-minute counts."""
        return preset_timelines(self.counts.read(), self.clock())

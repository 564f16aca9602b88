"""Count events in time buckets and reshape the counts into regular time series.

*Counts* are in long format: `series`, `range_end` and `n`. A *timeline* is in wide format:
`range_end` and one column per series. `by` lists additional grouping columns, with one timeline per
group. A grain or lookback is a timedelta, or a Column of microseconds that depends on `by`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import (
    MINUTE,
    floor_time,
    to_interval_string,
    to_micros,
    to_micros_column,
)
from logtimeline.functions.messages import SERIES

_BUCKETS_PER_CHUNK = 100_000


def count_per_window(
    events: DataFrame, size: timedelta = MINUTE, by: Sequence[str] = ("topic",)
) -> DataFrame:
    """Count rows in tumbling windows of `moment`, each labelled by its exclusive end time."""
    window = F.window("moment", to_interval_string(size))
    counts = events.groupBy(*by, window).agg(F.count("*").alias("n"))
    return counts.select(*by, F.col("window.end").alias("range_end"), "n")


def align_series(
    counts: DataFrame, names: Sequence[str] = SERIES, by: Sequence[str] = ()
) -> DataFrame:
    """Pivot the named series into columns, filling in 0 where a series is missing a bucket."""
    series = F.col("series")
    totals = (
        F.sum(F.when(series == name, F.col("n")).otherwise(0)).alias(name)
        for name in names
    )
    return counts.filter(series.isin(*names)).groupBy(*by, "range_end").agg(*totals)


def rollup_series(
    timeline: DataFrame, grain: timedelta | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up to a coarser grain by flooring the bucket labels and summing the measures.

    Labels are window end times, so the last minute of an hour counts towards the next hour.
    """
    totals = (F.sum(name).alias(name) for name in _measure_columns(timeline, by))
    bucket = floor_time(F.col("range_end"), grain).alias("range_end")
    return timeline.groupBy(*by, bucket).agg(*totals)


def series_extent(timeline: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `first_bucket` and `last_bucket` of each timeline."""
    return timeline.groupBy(*by).agg(
        F.min("range_end").alias("first_bucket"),
        F.max("range_end").alias("last_bucket"),
    )


def fill_gaps(
    timeline: DataFrame,
    grain: timedelta | Column,
    by: Sequence[str] = (),
    at: str = "range_end",
) -> DataFrame:
    """Zero-fill the missing buckets between the first and last bucket of each timeline.

    Rows in the same bucket are summed. The timeline is scanned once, with no join: each bucket is
    exploded into zero rows up to the next one. This is done in chunks, since one outlier timestamp
    can create a gap of centuries. A single task sorts each `by` group, whose size grows with the
    time range but not with traffic.
    """
    measures = _measure_columns(timeline, [*by, at])
    buckets = timeline.groupBy(*by, at).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    current_us = F.unix_micros(at)
    step_us = to_micros_column(grain).cast("bigint")
    next_us = F.lead(current_us).over(Window.partitionBy(*by).orderBy(at))
    chunk_size_us = step_us * _BUCKETS_PER_CHUNK
    chunk_end_us = F.least("last_us", F.col("piece_us") + chunk_size_us - 1)
    is_original_bucket = F.col("bucket_us") == current_us
    return (
        buckets.withColumn("last_us", F.greatest(next_us - step_us, current_us))
        .withColumn(
            "piece_us", F.explode(F.sequence(current_us, "last_us", chunk_size_us))
        )
        .withColumn(
            "bucket_us", F.explode(F.sequence("piece_us", chunk_end_us, step_us))
        )
        .select(
            *by,
            F.timestamp_micros("bucket_us").alias(at),
            *(
                F.when(is_original_bucket, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def clip_lookback(
    timeline: DataFrame, as_of: datetime, lookback: timedelta | Column
) -> DataFrame:
    """Keep buckets labelled at or after `as_of` minus the lookback. Buckets are never split."""
    return timeline.filter(
        F.unix_micros("range_end") >= to_micros(as_of) - to_micros_column(lookback)
    )


def to_long(timeline: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per bucket and series, the format that charting tools expect."""
    return timeline.unpivot(
        [*by, "range_end"], _measure_columns(timeline, by), "series", "n"
    )


def number_runs(windows: DataFrame, by: Sequence[str], number_col: str) -> DataFrame:
    """Add a `run` ID shared by consecutive window numbers (gaps and islands).

    A single task processes each `by` group, whose size grows with the time range, not with traffic.
    """
    window_spec = Window.partitionBy(*by).orderBy(number_col)
    return windows.withColumn(
        "run", F.col(number_col) - F.row_number().over(window_spec)
    )


def _measure_columns(timeline: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in timeline.columns if name not in (*keys, "range_end")]

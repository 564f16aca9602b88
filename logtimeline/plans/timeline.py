"""Build request and application response timelines from messages or per-minute counts."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    to_micros,
    shift_timestamp,
    utc_date,
)
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import REQUESTS, SERIES, in_series
from logtimeline.operators.filters import (
    filter_levels,
    retain_recent,
    filter_before_timestamp,
    filter_from_timestamp,
)
from logtimeline.operators.messages import with_message_dimensions
from logtimeline.operators.series import (
    align_series,
    clip_lookback,
    count_per_window,
    fill_gaps,
    series_extent,
    to_long,
)


class Preset(NamedTuple):
    """A chart's bucket size and lookback window."""

    grain: timedelta
    lookback: timedelta


# Selectable time ranges: the last hour, day, week and month.
PRESETS = {
    "1h": Preset(MINUTE, HOUR),
    "1d": Preset(HOUR, DAY),
    "7d": Preset(DAY, 7 * DAY),
    "1m": Preset(DAY, 30 * DAY),
}
DEFAULT_PRESET = "1d"


def request_response_timeline(
    messages: DataFrame,
    as_of: datetime,
    rule: LevelRule | None = DEFAULT_RULE,
    preset: str = DEFAULT_PRESET,
    level_mode: str = "exclude",
) -> DataFrame:
    """Count `requests` and `responses` per time bucket (`range_end`) for a preset.

    By default, responses are the application lines that contain none of the routine log levels.

    Only messages in the displayed buckets are counted. Older messages only determine whether the
    chart can start with empty buckets, and that existence check stops at the first match.
    """
    grain, lookback = _get_preset(preset)
    lookback_start = EPOCH + timedelta(microseconds=to_micros(as_of)) - lookback
    first_bucket = lookback_start + (EPOCH - lookback_start) % grain
    # Minute windows are labelled by end time, so a bucket starts one minute before its label.
    start = first_bucket - MINUTE
    events = _counted_events(messages, as_of, rule, level_mode)
    # There are at most two rows per minute at any volume, so coalesce to avoid later shuffles.
    counts = count_per_window(
        filter_from_timestamp(events, start), by=["series"]
    ).coalesce(1)
    if not filter_before_timestamp(events, start).isEmpty():
        padding_row = F.struct(
            F.lit(REQUESTS), timestamp_literal(first_bucket), F.lit(0)
        ).cast(counts.schema)
        counts = counts.select(F.inline(F.array(F.struct("*"), padding_row)))
    return chart(counts, as_of, preset)


def minute_counts(
    messages: DataFrame,
    as_of: datetime,
    rule: LevelRule | None = DEFAULT_RULE,
    level_mode: str = "exclude",
    by: Sequence[str] = ("series",),
) -> DataFrame:
    """Count retained requests and responses per minute, the base aggregate for all charts."""
    return count_per_window(_counted_events(messages, as_of, rule, level_mode), by=by)


def build_dense_timeline(
    counts: DataFrame, grain: timedelta | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up, align and zero-fill counts, computing both series in a single scan."""
    # Alignment sums counts by `range_end`, so truncating it first rolls up without another shuffle.
    bucketed = counts.withColumn("range_end", floor_time(F.col("range_end"), grain))
    return fill_gaps(align_series(bucketed, by=by), grain, by)


def chart(
    counts: DataFrame, as_of: datetime, preset: str = DEFAULT_PRESET
) -> DataFrame:
    """Build the timeline for one preset from per-minute counts."""
    grain, lookback = _get_preset(preset)
    return clip_lookback(build_dense_timeline(counts, grain), as_of, lookback)


def chart_points(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Return points for all presets in long format: `preset`, `range_end`, `series` and `n`."""
    return to_long(preset_timelines(counts, as_of), ["preset"])


def preset_timelines(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Build the timelines for all presets in one DataFrame, identified by the `preset` column."""
    timelines = build_dense_timeline(
        _explode_presets(counts), _lookup_preset_field("grain"), ["preset"]
    )
    return clip_presets(timelines, as_of)


def clip_presets(buckets: DataFrame, as_of: datetime) -> DataFrame:
    """Filter buckets to the lookback window of their `preset` at `as_of`."""
    return clip_lookback(buckets, as_of, _lookup_preset_field("lookback"))


def chart_extents(counts: DataFrame, as_of: datetime) -> DataFrame:
    """Return the full time range of the counts and the displayed bucket range for each preset."""
    grain = _lookup_preset_field("grain")
    padded_start = F.timestamp_micros(
        to_micros(as_of) - _lookup_preset_field("lookback") + grain - 1
    )
    first_shown = floor_time(F.greatest("first_bucket", padded_start), grain)
    last_shown = floor_time(F.col("last_bucket"), grain)
    steps = F.call_function(
        "div", F.unix_micros(last_shown) - F.unix_micros(first_shown), grain
    )
    has_buckets = first_shown <= last_shown
    return _explode_presets(series_extent(counts)).select(
        "preset",
        F.col("first_bucket").alias("merged_first"),
        F.col("last_bucket").alias("merged_last"),
        F.when(has_buckets, first_shown).alias("shown_first"),
        F.when(has_buckets, last_shown).alias("shown_last"),
        F.when(has_buckets, steps + 1).otherwise(0).alias("buckets"),
    )


def chart_revisions(
    messages: DataFrame,
    as_of: datetime,
    rule: LevelRule | None = DEFAULT_RULE,
    refresh_interval: timedelta = MINUTE,
) -> DataFrame:
    """Measure how much late data increased each hourly count after it was first shown as complete.

    `first_shown` counts messages received by one refresh interval after the hour's last minute,
    and `n` counts all messages. `settled_after_s` is the time from that cutoff to the last arrival,
    or 0 if no messages were late.
    """
    bucket = floor_time(shift_timestamp(F.col("moment"), MINUTE), HOUR)
    lateness_us = F.unix_micros("arrived_at") - F.unix_micros(
        shift_timestamp(bucket, HOUR - MINUTE + refresh_interval)
    )
    return (
        _counted_events(messages, as_of, rule, "exclude")
        .groupBy("series", bucket.alias("range_end"))
        .agg(
            F.count_if(lateness_us <= 0).alias("first_shown"),
            F.count("*").alias("n"),
            F.ceil(F.greatest(F.max(lateness_us), F.lit(0)) / 1e6).alias(
                "settled_after_s"
            ),
        )
    )


def local_day_chart(counts: DataFrame, as_of: datetime, timezone: str) -> DataFrame:
    """Build the 30-day chart by calendar day in `timezone`, with each day's start and length."""
    local_counts = counts.withColumn(
        "range_end", F.from_utc_timestamp("range_end", timezone)
    )
    midnight = F.col("range_end")
    start, end = (
        F.to_utc_timestamp(ts, timezone)
        for ts in (midnight, shift_timestamp(midnight, DAY))
    )
    hours = F.round((F.unix_seconds(end) - F.unix_seconds(start)) / 3600)
    daily_counts = build_dense_timeline(local_counts, DAY).select(
        utc_date(midnight).alias("local_day"),
        start.alias("day_start"),
        hours.cast("int").alias("day_hours"),
        *SERIES,
    )
    return daily_counts.filter(
        F.col("day_start") >= timestamp_literal(as_of - PRESETS["1m"].lookback)
    )


def _counted_events(
    messages: DataFrame, as_of: datetime, rule: LevelRule | None, level_mode: str
) -> DataFrame:
    retained = retain_recent(messages.filter(in_series(*SERIES)), as_of)
    return with_message_dimensions(filter_levels(retained, rule, level_mode))


def _get_preset(name: str) -> Preset:
    if name not in PRESETS:
        raise ValueError(f"Unknown preset {name!r}; choose from {list(PRESETS)}")
    return PRESETS[name]


def _explode_presets(df: DataFrame) -> DataFrame:
    return df.withColumn("preset", F.explode(F.lit(list(PRESETS))))


def _lookup_preset_field(field: str) -> Column:
    durations_us = [to_micros(getattr(preset, field)) for preset in PRESETS.values()]
    return F.map_from_arrays(F.lit(list(PRESETS)), F.lit(durations_us))[F.col("preset")]

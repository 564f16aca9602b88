"""Request/response timeline queries and their intermediate transformations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logtimeline.functions.clock import DAY, HOUR, MINUTE
from logtimeline.operators import series
from logtimeline.operators.filters import retain_recent
from logtimeline.operators.messages import with_message_dimensions
from logtimeline.plans.timeline import (
    chart_extents,
    chart_revisions,
    local_day_chart,
    minute_counts,
    build_dense_timeline,
    request_response_timeline,
)
from logtimeline.queries.settings import ARCHIVE_TIME
from logtimeline.sources.archive import read_messages


def timeline_last_hour(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Count requests and non-routine responses per minute over the last hour."""
    return request_response_timeline(read_messages(spark, archive), as_of, preset="1h")


def timeline_last_day(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Count requests and non-routine responses per hour over the last day (the default chart)."""
    return request_response_timeline(read_messages(spark, archive), as_of)


def timeline_last_week(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Count requests and non-routine responses per day over the last seven days."""
    return request_response_timeline(read_messages(spark, archive), as_of, preset="7d")


def timeline_last_month(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Count requests and non-routine responses per day over the last 30 days."""
    return request_response_timeline(read_messages(spark, archive), as_of, preset="1m")


def timeline_accepted_levels(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Count requests and routine-level responses per hour over the last day."""
    return request_response_timeline(
        read_messages(spark, archive), as_of, level_mode="accept"
    )


def timeline_extents(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Return the time range of all counted data and the range shown by each preset."""
    return chart_extents(minute_counts(read_messages(spark, archive), as_of), as_of)


def site_timelines(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Build an hourly timeline for each site over its full retained history."""
    counts = minute_counts(read_messages(spark, archive), as_of, by=["site", "series"])
    return build_dense_timeline(counts, HOUR, by=["site"])


def local_day_timeline(
    spark: SparkSession,
    archive: str,
    as_of: datetime = ARCHIVE_TIME,
    zone: str = "Europe/Berlin",
) -> DataFrame:
    """Build the 30-day chart, bucketed by calendar day in the given time zone."""
    return local_day_chart(
        minute_counts(read_messages(spark, archive), as_of), as_of, zone
    )


def timeline_revisions(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Report how much, and for how long, late data raised each hourly count after first display."""
    return chart_revisions(read_messages(spark, archive), as_of)


def messages_per_minute(spark: SparkSession, archive: str) -> DataFrame:
    """Count retained messages per topic and minute, including all log levels."""
    retained = retain_recent(read_messages(spark, archive), ARCHIVE_TIME)
    return series.count_per_window(with_message_dimensions(retained))


def aligned_minutes(spark: SparkSession, archive: str) -> DataFrame:
    """Return request and response counts in wide format for minutes with data in either series."""
    return series.align_series(
        minute_counts(read_messages(spark, archive), ARCHIVE_TIME)
    )


def hourly_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up the aligned minute counts to hourly totals."""
    return series.rollup_series(aligned_minutes(spark, archive), HOUR)


def gapless_minutes(spark: SparkSession, archive: str) -> DataFrame:
    """Fill gaps in the aligned counts between the first and last minute with data."""
    return series.fill_gaps(aligned_minutes(spark, archive), MINUTE)


def minutes_of_last_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return the aligned minute counts for the last day."""
    return series.clip_lookback(aligned_minutes(spark, archive), ARCHIVE_TIME, DAY)


def counted_range(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first and last minute of the aligned counts."""
    return series.series_extent(aligned_minutes(spark, archive))


def minute_points(spark: SparkSession, archive: str) -> DataFrame:
    """Unpivot the aligned counts to one row per minute and series."""
    return series.to_long(aligned_minutes(spark, archive))

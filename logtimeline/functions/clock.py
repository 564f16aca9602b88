"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Matches IANA names of time zones that can differ from UTC. The JVM also accepts offsets and
# ambiguous abbreviations such as IST, which are not zone names.
_ZONE_NAME_PATTERN = (
    r"^(?:.+/.+|[A-Z][a-z]+|[CEMP]ST\d[CEMP]DT|[CEMW]ET|[EHM]ST"
    r"|GB|GB-Eire|NZ|NZ-CHAT|PRC|ROK|W-SU)\z"
)


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime (UTC if naive) to epoch microseconds."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or UTC) - EPOCH
    return value // timedelta(microseconds=1)


def to_interval_string(length: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(length)} microseconds"


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def shift_timestamp(timestamp: Column, delta: timedelta) -> Column:
    """Add an exact duration. A Spark interval would add calendar days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(delta))


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return F.unix_seconds(timestamp)


def floor_time(timestamp: Column, grain: timedelta | Column) -> Column:
    """Round `timestamp` down to the start of its bucket. A Column `grain` is in microseconds."""
    timestamp_us = F.unix_micros(timestamp)
    return F.timestamp_micros(
        timestamp_us - F.pmod(timestamp_us, to_micros_column(grain))
    )


def to_micros_column(length: timedelta | Column) -> Column:
    """Convert a duration to a literal in microseconds. A Column is returned unchanged."""
    return length if isinstance(length, Column) else F.lit(to_micros(length))


def bucket_number(timestamp_us: Column, length: timedelta) -> Column:
    """Return the index of a non-negative timestamp's epoch-aligned bucket of size `length`."""
    return F.call_function("div", timestamp_us, F.lit(to_micros(length)))


def hour_of_week(timestamp_us: Column) -> Column:
    """Return the UTC hour of the week (0-167, starting Monday) for a non-negative timestamp."""
    return (
        (bucket_number(timestamp_us, HOUR) + 24 * EPOCH.weekday()) % (WEEK // HOUR)
    ).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def format_utc_time(timestamp: Column) -> Column:
    """Format the UTC time of day as `HH:mm:ss`, truncating fractional seconds."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(86_400))
    parts = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def known_zone(name: Column) -> Column:
    """Return `name` if it is an IANA time zone, otherwise `UTC`."""
    is_valid = (
        name.rlike(_ZONE_NAME_PATTERN)
        & to_utc(F.lit("2000-01-01 00:00"), name).isNotNull()
    )
    return F.when(is_valid & ~name.rlike(r"\s"), name).otherwise("UTC")


def to_utc(local_time: Column, zone: Column) -> Column:
    """Parse `local_time` in `zone` into a timestamp. Return null if either is invalid.

    The format is `yyyy-M-d H:mm[:ss]`, and the zone is a name or an offset: `+H`, `+H:mm` or
    `+HHmm`. Ambiguous or nonexistent times (e.g. at DST changes) use the pre-transition offset.
    """
    with_seconds = F.substring_index(F.concat(local_time, F.lit(":00")), ":", 3)
    return F.concat(with_seconds, F.lit(" "), zone).try_cast("timestamp")

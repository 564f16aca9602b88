"""Column expressions for a message's topic name, payload and event timestamp.

Topics are named `<site>-<series>` or just `<series>`. The `requests` series holds access log lines
and `responses` holds application log lines. Publishers put the event time in `stamp_us`.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, timestamp_literal, to_micros

REQUESTS = "requests"
RESPONSES = "responses"
SERIES = (REQUESTS, RESPONSES)

# Plausible range for timestamps in epoch microseconds (years 2001 to 2286).
VALID_TIMESTAMP_RANGE_US = range(10**15, 10**16)

# Maximum delay between event time and arrival time before a message counts as late.
ALLOWED_DELAY = 10 * MINUTE


def series_name(topic: Column) -> Column:
    """Return the text after a topic's last hyphen, or the whole name if there is no hyphen."""
    return F.substring_index(topic, "-", -1)


def site_name(topic: Column) -> Column:
    """Return the text before a topic's last hyphen, or an empty string if there is no hyphen."""
    return F.left(topic, F.length(topic) - F.length(series_name(topic)) - 1)


def in_series(*names: str) -> Column:
    """Return whether `topic` is in any of the given series. Supports Parquet predicate pushdown."""
    topic = F.col("topic")
    predicate = topic.isin(*names)
    for name in names:
        predicate |= topic.endswith(f"-{name}")
    return predicate


def payload_text(payload: Column) -> Column:
    """Decode the payload as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def payload_size() -> Column:
    """Return the size of `payload` in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("payload"), F.lit(0))


def has_valid_timestamp() -> Column:
    """Return whether `stamp_us` is in the plausible range for epoch microseconds."""
    return F.col("stamp_us").between(
        VALID_TIMESTAMP_RANGE_US[0], VALID_TIMESTAMP_RANGE_US[-1]
    )


def arrived_before(cutoff: datetime) -> Column:
    """Return whether the broker received a message before `cutoff`."""
    return F.col("arrived_at") < timestamp_literal(cutoff)


def delivery_delay() -> Column:
    """Return the delay from event time to arrival, in microseconds, for a timestamped message."""
    return F.try_subtract(F.unix_micros("arrived_at"), F.col("stamp_us"))


def is_on_time() -> Column:
    """Return whether the delivery delay is between zero and `ALLOWED_DELAY`, inclusive."""
    return delivery_delay().between(0, to_micros(ALLOWED_DELAY))

"""Advance watermarks from all messages, so that a job progresses even when none match its filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import SECOND, to_interval_string
from logtimeline.functions.messages import (
    ALLOWED_DELAY,
    has_valid_timestamp,
    is_on_time,
)

# Add a second because Spark drops rows exactly on the watermark, which may still be on time.
_WATERMARK_DELAY = to_interval_string(ALLOWED_DELAY + SECOND)


def with_heartbeats(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Add a heartbeat row per message of any topic, with all columns null except `arrived_us`."""
    heartbeats = messages.select(F.unix_micros("arrived_at").alias("arrived_us"))
    return df.unionByName(heartbeats, allowMissingColumns=True)


def with_event_time_watermark(messages: DataFrame, time_column: str) -> DataFrame:
    """Return the on-time messages with an event time column whose watermark they all advance."""
    on_time_df = messages.filter(has_valid_timestamp() & is_on_time())
    timestamped_df = on_time_df.withColumn(time_column, F.timestamp_micros("stamp_us"))
    # The generator blocks predicate pushdown, which would move later filters below the watermark.
    message_columns = F.inline(F.array(F.struct(*messages.columns)))
    return timestamped_df.withWatermark(time_column, _WATERMARK_DELAY).select(
        time_column, message_columns
    )

"""Sessionize activity by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, bucket_number, to_micros

SESSION_GAP = 30 * MINUTE


def label_sessions(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add the session bounds `started_us` and `ended_us` to each span.

    A span is one key's activity from `first_us` to `last_us`, with no pause longer than `gap`.
    Spans that start in the same `gap`-sized time slot belong to the same session, so only one row
    per slot needs sorting, even for a hot key. The input is scanned twice.
    """
    spans = spans.withColumn("slot", bucket_number(F.col("first_us"), gap))
    slots = spans.groupBy(*keys, "slot").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
    )
    window_spec = Window.partitionBy(*keys).orderBy("slot")
    prev_end_us = F.max("last_us").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.coalesce(
        F.col("first_us") - prev_end_us <= to_micros(gap), F.lit(False)
    )
    sessions = (
        slots.withColumn("opens_at", F.when(~is_same_session, F.col("first_us")))
        .withColumn("started_us", F.max("opens_at").over(window_spec))
        .withColumn(
            "ended_us", F.max("last_us").over(Window.partitionBy(*keys, "started_us"))
        )
        .select(*keys, "slot", "started_us", "ended_us")
    )
    return spans.join(sessions.hint("merge"), [*keys, "slot"]).drop("slot")

"""Reports on consumer lag, partition health and delivery delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import to_micros
from logtimeline.functions.messages import (
    ALLOWED_DELAY,
    delivery_delay,
    has_valid_timestamp,
    payload_size,
)
from logtimeline.operators.percentiles import exact_percentiles
from logtimeline.operators.positions import (
    POSITION_KEY,
    committed_positions,
    subscriptions,
)
from logtimeline.operators.running import with_running_aggregates
from logtimeline.workspace import materialize

_PARTITION_KEY = ["topic", "partition_no"]


def group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag for every partition of its subscribed topics.

    To avoid join fan-out, messages are pre-aggregated into ranges bounded by the committed offsets
    of all groups. Each group then sums the ranges from its own committed offset onward.
    """
    positions = materialize(committed_positions(commits))
    boundaries = positions.groupBy(_PARTITION_KEY).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    range_index = F.array_size(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    offset_ranges = (
        messages.withColumn("bytes", payload_size())
        .join(materialize(boundaries), _PARTITION_KEY, "left")
        .groupBy(*_PARTITION_KEY, range_index.alias("stretch"))
        .agg(
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
            F.count("*").alias("n"),
            F.sum("bytes").alias("bytes"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    committed_offset = F.col("next_offset")
    is_pending = committed_offset.isNull() | (F.col("first") >= committed_offset)
    return (
        offset_ranges.join(subscriptions(positions), "topic")
        .join(positions, list(POSITION_KEY), "left")
        .groupBy(*POSITION_KEY)
        .agg(
            F.coalesce(F.max(committed_offset), F.min("first")).alias("resume_offset"),
            F.max(committed_offset).isNotNull().alias("has_commit"),
            (F.max("last") + 1).alias("end_offset"),
            F.sum(F.when(is_pending, F.col("n")).otherwise(0)).alias("pending"),
            F.sum(F.when(is_pending, F.col("bytes")).otherwise(0)).alias(
                "pending_bytes"
            ),
            F.min(F.when(is_pending, F.col("oldest"))).alias("oldest_pending_at"),
        )
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report message volume, offset gaps and out-of-order events per partition."""
    offset = F.col("msg_offset")
    event_ts = F.when(has_valid_timestamp(), F.col("stamp_us"))
    with_maxima = with_running_aggregates(
        messages.select(*_PARTITION_KEY, offset, "stamp_us"),
        keys=_PARTITION_KEY,
        order=["msg_offset"],
        maxima={"previous_offset": offset, "lead_us": event_ts},
    )
    offset_gap = offset - F.col("previous_offset") - 1
    lateness_us = F.col("lead_us") - event_ts
    topic_total = F.sum(F.count("*")).over(Window.partitionBy("topic"))
    return with_maxima.groupBy(_PARTITION_KEY).agg(
        F.count("*").alias("messages"),
        (F.count("*") / topic_total).alias("topic_share"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(offset_gap > 0).alias("gaps"),
        F.greatest(F.max(offset_gap), F.lit(0)).alias("longest_gap"),
        F.count_if(lateness_us > 0).alias("disordered"),
        F.greatest(F.max(lateness_us), F.lit(0)).alias("max_disorder_us"),
    )


def delivery_delays(messages: DataFrame) -> DataFrame:
    """Summarize per-topic delivery delay of validly timestamped messages, for watermark tuning."""
    delay = F.col("delay_us")
    delays = messages.filter(has_valid_timestamp()).select(
        "topic", delivery_delay().alias("delay_us")
    )
    counts = delays.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay > to_micros(ALLOWED_DELAY)).alias("late"),
    )
    percentile_spec = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    percentiles = exact_percentiles(
        delays.filter(delay >= 0), ["topic"], "delay_us", percentile_spec
    )
    return counts.join(percentiles, "topic", "left")

"""Detection of client retries after server errors."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, bucket_number, to_micros
from logtimeline.operators.traffic import SERVER_ERRORS

_REQUEST_KEY = ["site", "client_ip", "agent", "http_method", "uri"]


def retry_chains(
    requests: DataFrame, max_delay: timedelta = MINUTE, block: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find chains of identical `parsed_requests` that each follow a server error within `max_delay`.

    Requests with the same timestamp and status are deduplicated into one attempt. Chain length is
    unbounded, so chains are detected per time block and only segments near a block boundary are merged.
    """
    if block <= max_delay:
        raise ValueError("A block must be longer than the patience")
    segments = _chain_segments(requests, to_micros(max_delay), block)
    first_us = F.col("first.stamp_us")
    last_us = F.col("last.stamp_us")
    is_within_block = bucket_number(first_us, block) == bucket_number(
        last_us + to_micros(max_delay), block
    )
    segment_window = Window.partitionBy(
        *_REQUEST_KEY, F.when(is_within_block, first_us)
    ).orderBy("first")
    is_continuation = F.lag("last").over(segment_window).eqNullSafe(F.col("first"))
    last_status = -F.max("last")["minus_status"]
    return (
        segments.withColumn("opening", F.when(~is_continuation, F.col("first")))
        .withColumn("opening", F.max("opening").over(segment_window))
        .groupBy(*_REQUEST_KEY, "opening")
        .agg(
            F.timestamp_micros(F.min(first_us)).alias("started_at"),
            F.timestamp_micros(F.max(last_us)).alias("ended_at"),
            F.sum("retries").alias("retries"),
            last_status.alias("last_status"),
            (last_status < 400).alias("recovered"),
        )
        .drop("opening")
    )


def _chain_segments(requests: DataFrame, reach: int, block: timedelta) -> DataFrame:
    """Return each block's runs of `retries`, from the `first` failed attempt to the `last` retry."""
    stamp_us = F.col("stamp_us")
    attempt = F.col("attempt")
    previous = F.col("previous")
    status = F.col("status_code")
    # Replicate attempts near the end of a block into the next, to detect retries across the boundary.
    block_numbers = F.sequence(
        bucket_number(stamp_us, block), bucket_number(stamp_us + reach, block)
    )
    attempts = requests.withColumn("agent", F.coalesce("agent", F.lit("-"))).select(
        *_REQUEST_KEY,
        F.struct(stamp_us, (-status).alias("minus_status")).alias("attempt"),
        F.explode(block_numbers).alias("block_no"),
    )

    attempt_window = Window.partitionBy("block_no", *_REQUEST_KEY).orderBy(attempt)
    follows_error = -previous["minus_status"] >= SERVER_ERRORS.start
    is_retry = follows_error & (attempt["stamp_us"] - previous["stamp_us"] <= reach)
    return (
        attempts.distinct()
        .withColumn("previous", F.lag(attempt).over(attempt_window))
        .withColumn("run", F.count_if(~is_retry).over(attempt_window))
        .filter(
            is_retry & (bucket_number(attempt["stamp_us"], block) == F.col("block_no"))
        )
        .groupBy("block_no", *_REQUEST_KEY, "run")
        .agg(
            F.min(previous).alias("first"),
            F.max(attempt).alias("last"),
            F.count("*").alias("retries"),
        )
    )

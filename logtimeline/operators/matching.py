"""Match requests to responses by page and time, as the two logs share no request id."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, SECOND, bucket_number, to_micros
from logtimeline.sources.topic_store import MESSAGE_KEY

# Maximum delay between a request and the application logging its response.
RESPONSE_TOLERANCE = 10 * SECOND


def match_next_response(
    traffic: DataFrame, tolerance: timedelta = RESPONSE_TOLERANCE
) -> DataFrame:
    """Match each request to the earliest response for its site and page within the tolerance.

    A response may match many requests. This forward as-of join takes one shuffle and generates no
    candidate pairs: it scans short time blocks in reverse order, and each block also includes the
    first responses of the next. This limits skew, as a hot page spreads over as many tasks as it
    has blocks.
    """
    timestamp_us = F.col("stamp_us")
    is_request = F.col("is_request")
    response = F.col("response")
    block_duration = max(MINUTE, tolerance)
    earliest_match_us = F.when(is_request, timestamp_us).otherwise(
        timestamp_us - to_micros(tolerance)
    )
    block_numbers = F.explode(
        F.sequence(
            bucket_number(earliest_match_us, block_duration),
            bucket_number(timestamp_us, block_duration),
        )
    )

    # On equal timestamps, responses sort before requests. The response with the lowest message
    # key sorts last among them, so it wins the tie.
    descending_window = (
        Window.partitionBy("block", "site", "page")
        .orderBy(timestamp_us.desc(), is_request, *map(F.desc, MESSAGE_KEY))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate = F.when(
        ~is_request, F.struct("stamp_us", "partition_no", "msg_offset", "log_level")
    )
    delay_us = response["stamp_us"] - timestamp_us
    return (
        traffic.select(
            *MESSAGE_KEY,
            "site",
            "page",
            timestamp_us,
            is_request,
            "status_code",
            "log_level",
        )
        .withColumn("block", block_numbers)
        .withColumn(
            "response", F.last(candidate, ignorenulls=True).over(descending_window)
        )
        .filter(is_request)
        .withColumn("response", F.when(delay_us <= to_micros(tolerance), response))
        .select(
            *MESSAGE_KEY,
            "page",
            "status_code",
            response["partition_no"].alias("response_partition_no"),
            response["msg_offset"].alias("response_offset"),
            response["log_level"].alias("log_level"),
            delay_us.alias("delay_us"),
        )
    )

"""Convert between Kafka records and topic messages. I/O requires Spark's Kafka connector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.messages import payload_text
from logtimeline.operators.timing import parse_mixed_format_time
from logtimeline.sources.topic_store import MESSAGE_COLUMNS

SCHEME = "kafka://"
TIME_SOURCES = ("header", "record", "scaled", "line")

# Spark's Kafka sink cannot set a record's timestamp, so the event time is stored in a header.
STAMP_HEADER = "stamp_us"

# The `timestampType` of a record whose timestamp was set by the broker rather than the producer.
LOG_APPEND_TIME = 1


def is_kafka(location: str) -> bool:
    """Whether a location names brokers, as in `kafka://one:9092,two:9092`."""
    return location.startswith(SCHEME)


def writer_options(location: str) -> dict[str, str]:
    """Return the connector options required for both reads and writes."""
    return {"kafka.bootstrap.servers": location.removeprefix(SCHEME)}


def reader_options(location: str, topics: Sequence[str] | None) -> dict[str, str]:
    """Return connector options to read `topics` (all if None) from the earliest offsets."""
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": "(?!__).*"}
    )
    read_options = {"startingOffsets": "earliest", "includeHeaders": "true"}
    return writer_options(location) | subscription | read_options


def to_records(messages: DataFrame) -> DataFrame:
    """Convert topic messages to keyless records for the Kafka sink."""
    encoded_timestamp = F.col("stamp_us").cast("string").cast("binary")
    header = F.struct(
        F.lit(STAMP_HEADER).alias("key"), encoded_timestamp.alias("value")
    )
    return messages.select(
        "topic", F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def from_records(
    records: DataFrame, time_source: str = "header", zone: str = "UTC"
) -> DataFrame:
    """Convert Kafka source rows to topic messages. `time_source` selects the event time:

    - `header`: the header written by `to_records`, falling back to the record timestamp;
    - `record`: the record timestamp;
    - `scaled`: the record timestamp, for producers that write microseconds instead of milliseconds;
    - `line`: the time parsed from the log line (in `zone` if it has no UTC offset), falling back
      to the record timestamp.

    Only a broker timestamp is a reliable arrival time. A producer timestamp used as the arrival
    time is capped at the read time, so that clock skew cannot make a future-dated message count
    as on time and advance the watermark.
    """
    if time_source not in TIME_SOURCES:
        raise ValueError(
            f"Unknown time source {time_source!r}; choose from {TIME_SOURCES}"
        )
    timestamp_us = F.unix_micros("timestamp")
    is_broker_time = F.col("timestampType") == LOG_APPEND_TIME
    if time_source == "scaled":
        timestamp_us = F.when(is_broker_time, timestamp_us).otherwise(
            F.unix_millis("timestamp")
        )
    record_time = F.timestamp_micros(timestamp_us)
    arrived_at = F.when(is_broker_time, record_time).otherwise(
        F.least(record_time, F.current_timestamp())
    )
    if time_source == "header":
        header = F.get(
            F.filter("headers", lambda entry: entry["key"] == STAMP_HEADER), 0
        )
        timestamp_us = F.coalesce(
            header["value"].cast("string").try_cast("bigint"), timestamp_us
        )
    elif time_source == "line":
        records = parse_mixed_format_time(
            records, payload_text(F.col("value")), F.lit(zone)
        )
        timestamp_us = F.coalesce(F.unix_micros("logged_at"), timestamp_us)
    return records.withColumns(
        {
            "partition_no": F.col("partition").cast("bigint"),
            "msg_offset": F.col("offset"),
            "payload": F.col("value"),
            "stamp_us": timestamp_us,
            "arrived_at": arrived_at,
        }
    ).select(*MESSAGE_COLUMNS)

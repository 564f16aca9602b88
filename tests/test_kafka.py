"""Tests for conversion to and from Kafka records, using rows with the connector's schema."""

import pytest
from pyspark.sql import functions as F

from logtimeline.functions.clock import DAY, to_micros
from logtimeline.functions.messages import is_on_time
from logtimeline.sources import kafka
from tests.builders import at, make_messages, response
from tests.comparison import rows


@pytest.fixture
def records(spark):
    """Return a Kafka record with log line time 1 s, header time 2 s and record timestamp 3 s."""
    records_df = kafka.to_records(
        make_messages(spark, [("responses", response(1)[1], at(2))])
    )
    metadata_cols = {
        "partition": F.lit(4),
        "offset": F.lit(5).cast("bigint"),
        "timestampType": F.lit(0),
    }
    return records_df.withColumns(metadata_cols).withColumn(
        "timestamp", F.timestamp_micros(F.lit(to_micros(at(3))))
    )


@pytest.mark.parametrize(
    "time_from, second", [("line", 1), ("header", 2), ("record", 3)]
)
def test_event_time_uses_configured_source(records, time_from, second):
    expected = (
        "responses",
        4,
        5,
        response(1)[1].encode(),
        to_micros(at(second)),
        at(3),
    )
    assert rows(kafka.from_records(records, time_from)) == [expected]


def test_records_without_headers_fall_back_to_record_timestamp(records):
    no_headers_df = records.withColumn(
        "headers", F.lit(None).cast(records.schema["headers"].dataType)
    )
    assert rows(kafka.from_records(no_headers_df), "stamp_us") == [(to_micros(at(3)),)]


def test_microseconds_in_millisecond_field_are_rescaled(records):
    scaled_df = records.withColumn(
        "timestamp", F.timestamp_millis(F.lit(to_micros(at(2))))
    )
    assert rows(kafka.from_records(scaled_df, "scaled"), "stamp_us") == [
        (to_micros(at(2)),)
    ]


@pytest.mark.parametrize(
    "time_from, stamped",
    [("record", F.timestamp_micros), ("scaled", F.timestamp_millis)],
)
def test_future_producer_timestamp_is_not_on_time(records, time_from, stamped):
    future_df = records.withColumn(
        "timestamp", stamped(F.lit(to_micros(at(0) + 36_500 * DAY)))
    )
    assert kafka.from_records(future_df, time_from).filter(is_on_time()).isEmpty()


def test_log_append_time_is_used_as_arrival_time_without_rescaling(records):
    log_append_df = records.withColumn("timestampType", F.lit(kafka.LOG_APPEND_TIME))
    assert rows(kafka.from_records(log_append_df, "scaled"), "arrived_at") == [(at(3),)]


def test_readers_start_at_the_earliest_offset():
    assert kafka.reader_options("kafka://one:9092,two:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }

"""Read and write topics at a location: either a `kafka://` address or a topic store path."""

from pyspark.sql import DataFrame, SparkSession

from logtimeline.operators.messages import (
    Topics,
    require_topics,
    select_topics,
    parse_topic_names,
)
from logtimeline.sources import kafka
from logtimeline.sources.tables import BatchId
from logtimeline.sources.topic_store import TopicStore


def read_topic(
    spark: SparkSession,
    location: str,
    topics: Topics = None,
    time_source: str = "header",
) -> DataFrame:
    """Read all available messages from the topics. Raise if a topic has no messages."""
    if kafka.is_kafka(location):
        options = kafka.reader_options(location, parse_topic_names(topics))
        messages = kafka.from_records(
            spark.read.load(format="kafka", **options), time_source
        )
    else:
        store = TopicStore(spark, location)
        if not store.version():
            raise FileNotFoundError(f"No topic store at {location}")
        messages = store.read()
    return require_topics(messages, topics)


def read_topic_stream(
    spark: SparkSession,
    location: str,
    topics: Topics = None,
    time_source: str = "header",
    checkpoint: str | None = None,
) -> DataFrame:
    """Return an unbounded stream from the earliest offsets. The topics need not exist yet."""
    if kafka.is_kafka(location):
        options = kafka.reader_options(location, parse_topic_names(topics))
        return kafka.from_records(
            spark.readStream.load(format="kafka", **options), time_source
        )
    return select_topics(TopicStore(spark, location).stream(checkpoint), topics)


def write_topic(
    messages: DataFrame, location: str, batch: BatchId | None = None
) -> None:
    """Append messages with `topic`, `payload` and `stamp_us` columns, raising on failure.

    Topic store writes are atomic and idempotent per `batch`. Kafka writes are at-least-once.
    """
    if kafka.is_kafka(location):
        kafka.to_records(messages).write.save(
            format="kafka", **kafka.writer_options(location)
        )
    else:
        TopicStore(messages.sparkSession, location).append(messages, batch)

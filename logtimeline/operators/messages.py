"""Select, decode, encode and sample topic messages."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import epoch_seconds
from logtimeline.functions.messages import payload_text, series_name, site_name

Topics = str | Iterable[str] | None

# Epoch microseconds for the years 1900 to 9999, which every client can display as a timestamp.
_DISPLAYABLE_TIMESTAMP_RANGE_US = range(-2_208_988_800 * 10**6, 253_402_300_800 * 10**6)


def parse_topic_names(topics: Topics) -> list[str] | None:
    """Return the distinct names in a list or comma-separated string. None means all topics."""
    if topics is None:
        return None
    raw_names = topics.split(",") if isinstance(topics, str) else topics
    names = sorted({name.strip() for name in raw_names} - {""})
    if not names:
        raise ValueError("No topic was named")
    return names


def select_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    """Filter messages to the given topics."""
    names = parse_topic_names(topics)
    return messages if names is None else messages.filter(F.col("topic").isin(names))


def require_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    """Like `select_topics`, but raise LookupError for a topic with no messages, such as a typo."""
    names = parse_topic_names(topics)
    selected = select_topics(messages, names)
    if names is not None:
        unknown = set(names) - set(selected.agg(F.collect_set("topic")).first()[0])
        if unknown:
            raise LookupError(f"Unknown topics: {', '.join(sorted(unknown))}")
    return selected


def rename_topics(messages: DataFrame, topic_mapping: Mapping[str, str]) -> DataFrame:
    """Rename topics, for example to `requests` for access logs that are published as `http`."""
    return (
        messages.replace(dict(topic_mapping), subset=["topic"])
        if topic_mapping
        else messages
    )


def with_message_dimensions(messages: DataFrame) -> DataFrame:
    """Add each message's `site`, `series` and `moment` (`stamp_us` as a timestamp)."""
    topic = F.col("topic")
    return messages.withColumns(
        {
            "site": site_name(topic),
            "series": series_name(topic),
            "moment": F.timestamp_micros("stamp_us"),
        }
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode binary messages into readable log events without filtering or repairing them."""
    is_displayable = F.col("stamp_us").between(
        _DISPLAYABLE_TIMESTAMP_RANGE_US[0], _DISPLAYABLE_TIMESTAMP_RANGE_US[-1]
    )
    return with_message_dimensions(messages).select(
        "topic",
        "partition_no",
        "msg_offset",
        "site",
        "series",
        F.when(is_displayable, F.col("moment")).alias("moment"),
        epoch_seconds(F.col("moment")).alias("epoch_s"),
        payload_text(F.col("payload")).alias("message_text"),
        F.is_valid_utf8(F.col("payload").cast("string")).alias("valid_utf8"),
    )


def encode_messages(lines: DataFrame, *headers: str) -> DataFrame:
    """Encode log lines as UTF-8 messages, timestamped with event time rather than publish time."""
    return lines.select(
        "topic",
        F.col("line_text").cast("binary").alias("payload"),
        F.unix_micros("logged_at").alias("stamp_us"),
        *headers,
    )


def explode_payloads(df: DataFrame, column: str = "payloads") -> DataFrame:
    """Explode an array column into one row per `entry`, with a zero-based `entry_no`."""
    return df.select("*", F.posexplode(column).alias("entry_no", "entry")).drop(column)


def sample_messages(messages: DataFrame, n: int = 3) -> DataFrame:
    """Return each topic's first `n` messages by partition and offset, numbered in `sample_no`.

    Spark applies the limit in each task before the shuffle, so a large topic does not cause skew.
    """
    if n < 1:
        raise ValueError(f"The sample size must be positive, unlike {n}")
    window = Window.partitionBy("topic").orderBy("partition_no", "msg_offset")
    numbered = messages.withColumn("sample_no", F.row_number().over(window))
    return numbered.filter(F.col("sample_no") <= n)

"""Queries for reading, validating and maintaining the archived topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import DAY, epoch_seconds
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import (
    RESPONSES,
    arrived_before,
    in_series,
    payload_text,
)
from logtimeline.functions.text import preview
from logtimeline.operators.filters import accept_levels, exclude_levels, retain_recent
from logtimeline.operators.messages import (
    Topics,
    decode_messages,
    with_message_dimensions,
    require_topics,
    sample_messages,
)
from logtimeline.operators.positions import (
    committed_positions,
    select_unconsumed_messages,
)
from logtimeline.plans import loading, maintenance
from logtimeline.plans.inspection import preview_topics
from logtimeline.plans.json_fields import load_json_fields
from logtimeline.queries.settings import ARCHIVE_TIME
from logtimeline.reports import broker, level_rules
from logtimeline.sources.archive import read_messages, read_table, copy_to_scratch_store
from logtimeline.sources.tables import BatchId
from logtimeline.sources.topic_store import MESSAGE_KEY, TopicStore
from logtimeline.sources.topics import read_topic
from logtimeline.workspace import materialize, scratch_path


def inspect_topics(
    spark: SparkSession,
    archive: str,
    topics: Topics = None,
    n: int = 3,
    rule: LevelRule = DEFAULT_RULE,
) -> DataFrame:
    """Preview each topic's first `n` messages and flag application lines accepted by `rule`."""
    return preview_topics(read_messages(spark, archive), topics, n, rule)


def dump_topics(spark: SparkSession, archive: str, topics: Topics = None) -> DataFrame:
    """Decode all messages in the selected topics into readable log events."""
    return decode_messages(require_topics(read_messages(spark, archive), topics))


def compare_level_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Compare how the two modes of each configured level rule classify application messages."""
    rules = level_rules.read_rules(read_table(spark, archive, "level_rules"))
    return level_rules.rule_outcomes(read_messages(spark, archive), rules)


def consumer_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each consumer group's lag for every partition of its subscribed topics."""
    commits = read_table(spark, archive, "offset_commits")
    return broker.group_lag(read_messages(spark, archive), commits)


def partition_health(spark: SparkSession, archive: str) -> DataFrame:
    """Report offset gaps, share of topic volume and out-of-order events per partition."""
    return broker.audit_partitions(read_messages(spark, archive))


def delivery_delay_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Compute exact delivery delay percentiles per topic."""
    return broker.delivery_delays(read_messages(spark, archive))


def expire_old_messages(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Enforce retention on a scratch copy of the topics and report the results per partition."""
    return maintenance.enforce_retention(copy_to_scratch_store(spark, archive), as_of)


def repair_message_times(spark: SparkSession, archive: str) -> DataFrame:
    """Copy the topics with invalid timestamps repaired and return the repairs."""
    target = TopicStore(spark, scratch_path(spark, "repaired"))
    return maintenance.repair_times(read_messages(spark, archive), target)


def validate_topic_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine invalid messages and count validation results per topic and day."""
    output_dir = scratch_path(spark, "validation")
    return maintenance.validate_messages(read_messages(spark, archive), output_dir)


def merge_late_counts(
    spark: SparkSession,
    archive: str,
    loaded_at: datetime = datetime(2024, 11, 1, 16, tzinfo=UTC),
) -> DataFrame:
    """Merge a late batch, submitted twice, into stored minute counts and return the changes."""
    messages = read_messages(spark, archive)
    in_initial_load = arrived_before(loaded_at)
    table = loading.count_table(spark, scratch_path(spark, "counts"))
    loading.merge_counts(messages.filter(in_initial_load), table, BatchId("history"))
    initial_counts = table.read()
    for _ in range(2):
        loading.merge_counts(
            messages.filter(~in_initial_load), table, BatchId("later arrivals")
        )
    return loading.count_changes(initial_counts, table.read())


def load_request_table(
    spark: SparkSession,
    archive: str,
    loaded_at: datetime = datetime(2024, 10, 28, tzinfo=UTC),
) -> DataFrame:
    """Load request topics into a date-partitioned table in two batches that overlap by a day."""
    messages = read_messages(spark, archive)
    output_dir = scratch_path(spark, "requests")
    loading.load_requests(messages.filter(arrived_before(loaded_at)), output_dir)
    return loading.load_requests(
        messages.filter(~arrived_before(loaded_at - DAY)), output_dir
    )


def load_json_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Load JSON records from all topics into a table of fields and quarantine malformed records."""
    return load_json_fields(
        read_messages(spark, archive), scratch_path(spark, "json-fields")
    )


def stored_topics(
    spark: SparkSession, archive: str, topics: Topics = None
) -> DataFrame:
    """Copy the topics to a topic store and read them back as log events."""
    return decode_messages(
        read_topic(spark, copy_to_scratch_store(spark, archive).folder.path, topics)
    )


def retained_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the keys of messages within the retention period."""
    return retain_recent(read_messages(spark, archive), ARCHIVE_TIME).select(
        *MESSAGE_KEY
    )


def non_routine_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return message keys, excluding application lines that mention a routine log level."""
    return exclude_levels(read_messages(spark, archive), DEFAULT_RULE).select(
        *MESSAGE_KEY
    )


def routine_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return message keys, excluding application lines whose log level is not routine."""
    return accept_levels(read_messages(spark, archive), DEFAULT_RULE).select(
        *MESSAGE_KEY
    )


def first_messages(spark: SparkSession, archive: str, n: int = 3) -> DataFrame:
    """Return the keys and sample numbers of each topic's first `n` messages."""
    return sample_messages(read_messages(spark, archive), n).select(
        *MESSAGE_KEY, "sample_no"
    )


def unread_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the keys of unconsumed messages for each consumer group."""
    positions = materialize(
        committed_positions(read_table(spark, archive, "offset_commits"))
    )
    return select_unconsumed_messages(read_messages(spark, archive), positions).select(
        "group_name", *MESSAGE_KEY
    )


def message_levels(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the log level of each application message."""
    level = DEFAULT_RULE.level(F.col("payload")).alias("log_level")
    return (
        read_messages(spark, archive)
        .filter(in_series(RESPONSES))
        .select(*MESSAGE_KEY, level)
    )


def message_previews(spark: SparkSession, archive: str) -> DataFrame:
    """Return each message's text, truncated for display."""
    text = preview(payload_text(F.col("payload"))).alias("preview")
    return read_messages(spark, archive).select(*MESSAGE_KEY, text)


def message_epochs(spark: SparkSession, archive: str) -> DataFrame:
    """Return each message's event time and arrival time in epoch seconds."""
    return read_messages(spark, archive).select(
        *MESSAGE_KEY,
        epoch_seconds(F.timestamp_micros("stamp_us")).alias("epoch_s"),
        epoch_seconds(F.col("arrived_at")).alias("arrived_s"),
    )


def topic_sizes(spark: SparkSession, archive: str) -> DataFrame:
    """Return each topic's site, series and message count."""
    by_topic = with_message_dimensions(read_messages(spark, archive)).groupBy(
        "topic", "site", "series"
    )
    return by_topic.agg(F.count("*").alias("messages"))

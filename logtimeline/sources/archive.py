"""Readers for a log archive: a folder with one Parquet table, `<name>.parquet`, per dataset."""

from pyspark.sql import DataFrame, SparkSession

from logtimeline.sources.log_source import LogSource
from logtimeline.sources.topic_store import MESSAGE_SCHEMA, TopicStore
from logtimeline.workspace import scratch_path

SCHEMAS = {
    "log_dirs": (
        "dir_id bigint, host_name string, dir_path string, topic string, host_zone string, "
        "month_lang string"
    ),
    "log_files": (
        "file_id bigint, dir_id bigint, file_name string, is_regular boolean, modified_at timestamp"
    ),
    "log_lines": "file_id bigint, line_no bigint, line_text string",
    "publish_marks": "dir_id bigint, mark_s double",
    "topic_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "group_name string, topic string, partition_no bigint, next_offset bigint, "
        "committed_at timestamp"
    ),
    "producer_calls": (
        "call_id bigint, topic string, epoch_s double, payloads array<struct<line_text string, "
        "attrs struct<uri string, log_level string, took_ms bigint, cached boolean, note string, "
        "caller struct<user_name string, client_ip string>, labels array<string>>>>"
    ),
    "request_records": (
        "record_id bigint, logged_at timestamp, client_ip string, user_name string, "
        "http_method string, uri string, protocol string, status_code int, bytes_sent bigint, "
        "referrer string, agent string"
    ),
    "response_records": "record_id bigint, logged_at timestamp, log_level string, uri string",
    "level_rules": (
        "rule_name string, token_position int, accept_levels array<string>, clean_up_pattern string"
    ),
}


def read_table(spark: SparkSession, archive_path: str, name: str) -> DataFrame:
    """Read an archive table, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{archive_path}/{name}.parquet")


def read_messages(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived topic messages."""
    return read_table(spark, archive_path, "topic_messages")


def stream_messages(
    spark: SparkSession, archive_path: str, max_batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read the archived topic messages as a file stream, with no ordering guarantee."""
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    pattern = f"{archive_path}/{{topic_messages}}.parquet"
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(pattern)


def copy_to_scratch_store(spark: SparkSession, archive_path: str) -> TopicStore:
    """Copy the archived messages to a scratch topic store, for jobs that modify the store."""
    store = TopicStore(spark, scratch_path(spark, "topics"))
    store.append(read_messages(spark, archive_path))
    return store


def read_logs(spark: SparkSession, archive_path: str) -> LogSource:
    """Read the archived log directories as a `LogSource`."""
    dirs, entries, lines = (
        read_table(spark, archive_path, name)
        for name in ("log_dirs", "log_files", "log_lines")
    )
    return LogSource(dirs, entries, lambda files: lines)

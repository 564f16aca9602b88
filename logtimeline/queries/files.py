"""Queries that parse, audit and search the archived log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.messages import payload_text
from logtimeline.functions.text import head_tokens, scrub_tokens, strip
from logtimeline.operators.log_files import read_routed_lines
from logtimeline.operators.messages import encode_messages
from logtimeline.operators.timing import parse_mixed_format_time
from logtimeline.plans.file_tables import (
    backfill_events,
    load_access_logs,
    load_app_logs,
)
from logtimeline.plans.host_logs import write_host_logs
from logtimeline.reports.file_audits import (
    file_layouts,
    count_out_of_order_lines,
    reconcile_published_lines,
)
from logtimeline.reports.file_search import search_with_context, extract_stack_traces
from logtimeline.reports.hosts import host_outliers
from logtimeline.sources.archive import read_logs, read_messages, read_table
from logtimeline.sources.topics import read_topic, write_topic
from logtimeline.workspace import scratch_path

CRITICAL_OR_GATEWAY_TIMEOUT = r'\[CRITICAL\]|" 504 '


def backfill_all_log_files(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill all log rotations into one event table with UTC timestamps, for any line format."""
    return backfill_events(read_logs(spark, archive), scratch_path(spark, "backfill"))


def parse_access_logs(spark: SparkSession, archive: str) -> DataFrame:
    """Load the access log files into a typed request table."""
    return load_access_logs(
        read_logs(spark, archive), scratch_path(spark, "access-logs")
    )


def parse_app_logs(spark: SparkSession, archive: str) -> DataFrame:
    """Load the application log files into a typed response table."""
    return load_app_logs(read_logs(spark, archive), scratch_path(spark, "app-logs"))


def merge_host_logs(spark: SparkSession, archive: str) -> DataFrame:
    """Merge each host's logs across directories and rotations into one chronological log."""
    return write_host_logs(read_logs(spark, archive), scratch_path(spark, "host-logs"))


def find_outlier_hosts(spark: SparkSession, archive: str) -> DataFrame:
    """Find hosts with more failures or fewer responses than other hosts of the same site."""
    return host_outliers(read_logs(spark, archive))


def detect_time_layouts(spark: SparkSession, archive: str) -> DataFrame:
    """Detect each log file's timestamp position and format, and count the lines that differ."""
    return file_layouts(read_logs(spark, archive))


def assemble_stack_traces(spark: SparkSession, archive: str) -> DataFrame:
    """Assemble multi-line stack traces and attach each to its parent application log line."""
    return extract_stack_traces(read_logs(spark, archive))


def search_logs_with_context(
    spark: SparkSession,
    archive: str,
    pattern: str = CRITICAL_OR_GATEWAY_TIMEOUT,
    context: int = 2,
) -> DataFrame:
    """Search all hosts' logs for a pattern and return the matches with their context lines."""
    return search_with_context(read_logs(spark, archive), pattern, context)


def reconcile_files_with_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Find lines marked as published that are missing from or duplicated in their topic."""
    watermarks = read_table(spark, archive, "publish_marks")
    return reconcile_published_lines(
        read_logs(spark, archive), watermarks, read_messages(spark, archive)
    )


def out_of_order_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Count the lines in each directory that were written after a line with a later timestamp."""
    return count_out_of_order_lines(read_logs(spark, archive))


def lines_with_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Return every log line with its directory's topic."""
    lines = read_routed_lines(read_logs(spark, archive))
    return lines.select("file_id", "line_no", "topic", "line_text")


def leading_tokens(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first five tokens of every line, one row per token."""
    tokens = F.posexplode(head_tokens(F.col("line_text"))).alias("token_no", "token")
    return read_table(spark, archive, "log_lines").select("file_id", "line_no", tokens)


def scrubbed_tokens(spark: SparkSession, archive: str) -> DataFrame:
    """Return each line's first five tokens, cleaned for timestamp detection, one row per token."""
    tokens = F.posexplode(scrub_tokens(head_tokens(F.col("line_text")))).alias(
        "token_no", "token"
    )
    return read_table(spark, archive, "log_lines").select("file_id", "line_no", tokens)


def line_instants(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each line's timestamp to UTC using its offset, falling back to the host's time zone."""
    parsed = parse_mixed_format_time(read_routed_lines(read_logs(spark, archive)))
    return parsed.select("file_id", "line_no", "logged_at")


def lines_as_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Convert every timestamped log line to a message with a hex-encoded payload."""
    return _line_messages(spark, archive).withColumn("payload", F.hex("payload"))


def republished_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Publish every timestamped log line to a new topic store and read the messages back."""
    location = scratch_path(spark, "topics")
    write_topic(_line_messages(spark, archive), location)
    text = payload_text(F.col("payload")).alias("message_text")
    return read_topic(spark, location).select("topic", "stamp_us", text)


def _line_messages(spark: SparkSession, archive: str) -> DataFrame:
    lines = read_routed_lines(read_logs(spark, archive))
    timestamped_lines = parse_mixed_format_time(lines).filter(
        F.col("logged_at").isNotNull()
    )
    return encode_messages(
        timestamped_lines.withColumn("line_text", strip(F.col("line_text")))
    )

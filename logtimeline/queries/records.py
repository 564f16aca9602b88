"""Queries that serialize records as log lines and messages, and parse lines into records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import HOUR
from logtimeline.functions.levels import classify_outcome
from logtimeline.functions.messages import payload_text
from logtimeline.functions.payloads import to_json_payload
from logtimeline.functions.uris import split_uri
from logtimeline.operators import formats
from logtimeline.operators.log_files import read_routed_lines
from logtimeline.operators.messages import explode_payloads
from logtimeline.plans.exports import write_access_logs, write_app_logs
from logtimeline.plans.publishing import publish_calls
from logtimeline.sources.archive import read_logs, read_table
from logtimeline.sources.tables import Table
from logtimeline.sources.topics import read_topic
from logtimeline.workspace import scratch_path


def publish_payload_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the applications' batches of lines and records, and read the messages back."""
    folder = scratch_path(spark, "publish")
    calls = read_table(spark, archive, "producer_calls")
    publish_calls(calls, f"{folder}/topics", Table(spark, f"{folder}/rejects"))
    text = payload_text(F.col("payload")).alias("payload_text")
    messages = read_topic(spark, f"{folder}/topics")
    return messages.select("call_id", "entry_no", "topic", "stamp_us", text)


def export_access_logs(
    spark: SparkSession, archive: str, offset: timedelta = HOUR, language: str = "en"
) -> DataFrame:
    """Export the request records as access log files."""
    records = read_table(spark, archive, "request_records")
    return write_access_logs(records, scratch_path(spark, "export"), offset, language)


def export_app_logs(spark: SparkSession, archive: str) -> DataFrame:
    """Export the response records as application log files."""
    records = read_table(spark, archive, "response_records")
    return write_app_logs(records, scratch_path(spark, "export"))


def localized_access_lines(
    spark: SparkSession,
    archive: str,
    offset: timedelta = -3 * HOUR,
    language: str = "pt",
) -> DataFrame:
    """Format the request records as access log lines with the given UTC offset and language."""
    records = read_table(spark, archive, "request_records")
    lines, _ = formats.format_access_lines(records, offset, language)
    return lines.select("record_id", "line_text")


def response_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Format the response records as application log lines, alongside their exact timestamps."""
    lines, _ = formats.format_app_lines(read_table(spark, archive, "response_records"))
    return lines.select("record_id", "logged_at", "line_text")


def requests_in_any_file(spark: SparkSession, archive: str) -> DataFrame:
    """Parse access log lines from all log files, regardless of their directory's topic."""
    return formats.parse_access_lines(read_routed_lines(read_logs(spark, archive))).rows


def responses_in_any_file(spark: SparkSession, archive: str) -> DataFrame:
    """Parse application log lines from all log files, regardless of their directory's topic."""
    return formats.parse_app_lines(read_routed_lines(read_logs(spark, archive))).rows


def response_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Extract the page and parameter from each response record whose URI is a path."""
    records = read_table(spark, archive, "response_records").filter(
        F.col("uri").startswith("/")
    )
    return records.withColumns(split_uri(F.col("uri"))).select(
        "record_id", "page", "param"
    )


def response_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Classify each response record as served or failed based on its log level."""
    outcome = classify_outcome(F.col("log_level")).alias("outcome")
    return read_table(spark, archive, "response_records").select(
        "record_id", "log_level", outcome
    )


def payload_entries(spark: SparkSession, archive: str) -> DataFrame:
    """Explode the applications' payload batches into one row per entry."""
    entries = explode_payloads(read_table(spark, archive, "producer_calls"))
    return entries.select(
        "call_id", "entry_no", "topic", "entry.line_text", "entry.attrs.uri"
    )


def records_as_json(spark: SparkSession, archive: str) -> DataFrame:
    """Serialize the records in the applications' payload batches as canonical JSON."""
    entries = explode_payloads(read_table(spark, archive, "producer_calls"))
    records = entries.select("call_id", "entry_no", "entry.attrs").filter(
        "attrs IS NOT NULL"
    )
    record_json = to_json_payload(F.col("attrs"), records.schema["attrs"].dataType)
    return records.select("call_id", "entry_no", record_json.alias("record_json"))

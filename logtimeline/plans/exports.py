"""Export request and response records as log files, for tools that only read log files."""

from datetime import timedelta

from pyspark.sql import DataFrame

from logtimeline.operators.formats import (
    split_lines_and_rejects,
    validate_request_records,
    validate_response_records,
)
from logtimeline.sources.tables import Table
from logtimeline.workspace import materialize


def write_access_logs(
    records: DataFrame,
    folder: str,
    offset: timedelta = timedelta(0),
    language: str = "en",
) -> DataFrame:
    """Write requests as access logs, using the given UTC `offset` and month names in `language`."""
    return write_log_files(validate_request_records(records, offset, language), folder)


def write_app_logs(records: DataFrame, folder: str) -> DataFrame:
    """Write responses as application logs."""
    return write_log_files(validate_response_records(records), folder)


def write_log_files(validated_records: DataFrame, folder: str) -> DataFrame:
    """Write time-ordered UTF-8 files under `logs`, partitioned by day, and the `rejects` table.

    Large partitions are split into several files. Fails if `folder` already contains an export.
    The records are read once. Returns the lines with their `record_id` and `log_day`.
    """
    lines, rejects = split_lines_and_rejects(materialize(validated_records))
    sorted_lines = lines.hint("rebalance", "log_day").sortWithinPartitions(
        "log_day", "logged_at", "record_id"
    )
    sorted_lines.select("log_day", "line_text").write.partitionBy("log_day").text(
        f"{folder}/logs"
    )
    Table(lines.sparkSession, f"{folder}/rejects").replace(rejects)
    return lines.drop("logged_at")

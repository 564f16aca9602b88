"""Parse log lines into typed records, and format records as log lines.

Each operator returns the converted rows and the rejected rows separately, so that one bad row
never fails a job.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.access_lines import (
    extract_access_fields,
    format_access_line,
    parse_access_time,
    is_access_line,
    extract_access_time_text,
)
from logtimeline.functions.app_lines import (
    extract_app_fields,
    format_app_line,
    is_app_line,
    split_detail,
    extract_app_time_text,
)
from logtimeline.functions.clock import shift_timestamp, to_utc, utc_date
from logtimeline.functions.levels import classify_outcome
from logtimeline.functions.text import evaluate_once, strip

_LINE_KEY = ("file_id", "line_no")


class ConversionResult(NamedTuple):
    """The converted `rows`, and the `rejects` with a `reason` column."""

    rows: DataFrame
    rejects: DataFrame


def parse_access_lines(lines: DataFrame) -> ConversionResult:
    """Parse Common and Combined Log Format lines into requests, using each row's `month_lang`."""
    return _split_rejects(screen_access_lines(lines))


def parse_app_lines(lines: DataFrame) -> ConversionResult:
    """Parse application lines into responses. Timestamps are local to the row's `host_zone`."""
    return _split_rejects(screen_app_lines(lines))


def screen_access_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate access lines in one pass. Only rejects have `line_text` and `reason`."""
    line = F.col("line")
    timestamp = parse_access_time(F.col("written"), F.col("month_lang"))
    validated = _validate_lines(
        lines, F.when(is_access_line(line), extract_access_time_text(line)), timestamp
    )
    return validated.withColumns(extract_access_fields(line)).drop("line")


def screen_app_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate app lines in one pass. Only rejects have `line_text` and `reason`."""
    line = F.col("line")
    timestamp = to_utc(F.col("written"), F.col("host_zone"))
    validated = _validate_lines(
        lines, F.when(is_app_line(line), extract_app_time_text(line)), timestamp
    )
    return (
        validated.withColumns(extract_app_fields(line))
        .withColumns(split_detail(F.col("detail")))
        .withColumn(
            "outcome", F.when(line.isNotNull(), classify_outcome(F.col("log_level")))
        )
        .select(
            *validated.drop("line").columns,
            "log_level",
            "outcome",
            "page",
            "message",
            "param",
        )
    )


def format_access_lines(
    records: DataFrame, utc_offset: timedelta = timedelta(0), language: str = "en"
) -> ConversionResult:
    """Format deduplicated request records as access lines, with `log_day` at `utc_offset`."""
    return split_lines_and_rejects(
        validate_request_records(records, utc_offset, language)
    )


def format_app_lines(records: DataFrame) -> ConversionResult:
    """Format deduplicated response records as application lines, with `log_day` in UTC."""
    return split_lines_and_rejects(validate_response_records(records))


def validate_request_records(
    records: DataFrame, utc_offset: timedelta, language: str
) -> DataFrame:
    """Validate and format distinct requests in one pass. Each row has a `line` or a `reject`."""
    required_columns = (
        "logged_at",
        "client_ip",
        "http_method",
        "uri",
        "protocol",
        "status_code",
    )
    log_day = utc_date(shift_timestamp(F.col("logged_at"), utc_offset))
    return _format(
        records,
        _rejection_reason(records, required_columns),
        log_day,
        format_access_line(utc_offset, language),
    )


def validate_response_records(records: DataFrame) -> DataFrame:
    """Validate and format distinct responses in one pass. Each row has a `line` or a `reject`."""
    reason = _rejection_reason(records, ("logged_at", "log_level", "uri"))
    reason = reason.when(~F.col("uri").startswith("/"), "relative_uri")
    return _format(records, reason, utc_date(F.col("logged_at")), format_app_line())


def split_lines_and_rejects(validated: DataFrame) -> ConversionResult:
    """Split validated records into formatted lines and rejected records."""
    lines = validated.filter("is_good").select("line.*")
    return ConversionResult(lines, validated.filter("NOT is_good").select("reject.*"))


def _validate_lines(
    lines: DataFrame, timestamp_text: Column, timestamp: Column
) -> DataFrame:
    """Return the stripped `line` for valid rows, and `line_text` and `reason` for rejects.

    `timestamp_text` is null for a malformed line, and `timestamp` is parsed from it. A row is
    valid if its timestamp parses.
    """
    parsed = (
        lines.withColumn("line", evaluate_once(strip(F.col("line_text"))))
        .withColumn("written", evaluate_once(timestamp_text))
        .withColumn("logged_at", evaluate_once(timestamp))
    )
    reason = F.when(F.col("written").isNull(), "malformed").otherwise("bad_time")
    is_rejected = F.col("logged_at").isNull()
    return parsed.select(
        *_LINE_KEY,
        "logged_at",
        F.when(~is_rejected, F.col("line")).alias("line"),
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        F.when(is_rejected, reason).alias("reason"),
    )


def _split_rejects(validated: DataFrame) -> ConversionResult:
    is_rejected = F.col("reason").isNotNull()
    rejects = validated.filter(is_rejected).select(*_LINE_KEY, "line_text", "reason")
    return ConversionResult(
        validated.filter(~is_rejected).drop("line_text", "reason"), rejects
    )


def _format(
    records: DataFrame, reason: Column, log_day: Column, line: Column
) -> DataFrame:
    validated = records.distinct().withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    line_struct = F.struct(
        "record_id", "logged_at", log_day.alias("log_day"), line.alias("line_text")
    )
    return validated.select(
        F.when(is_valid, line_struct).alias("line"),
        F.when(~is_valid, F.struct(*validated.columns)).alias("reject"),
        is_valid.alias("is_good"),
    )


def _rejection_reason(records: DataFrame, required_columns: Sequence[str]) -> Column:
    has_missing_field = F.greatest(*(F.col(name).isNull() for name in required_columns))
    text = F.concat_ws(
        "", *(name for name, dtype in records.dtypes if dtype == "string")
    )
    has_line_break = text.contains("\n") | text.contains("\r")
    return F.when(has_missing_field, "missing_field").when(has_line_break, "line_break")

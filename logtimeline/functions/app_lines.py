"""Parse and format application log lines: local timestamp, bracketed level, page and detail.

2024-11-03 11:05:52 [ERROR] item: Process failed for item 130
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.clock import format_utc_time, utc_date
from logtimeline.functions.levels import classify_outcome
from logtimeline.functions.text import substring_after, strip, full_match, word_at
from logtimeline.functions.uris import split_uri, uri_path

# Matches a stripped application log line.
APP_LINE_PATTERN = (
    r"\d{4}-\d\d-\d\d \d?\d:\d\d:\d\d(?:[.,]\d+)? \[[A-Za-z]+\] [^ ]+: .+"
)

# Messages the application logs for failed and successful requests.
FAILED_MESSAGE = "Process failed"
SERVED_MESSAGE = "Respond request"


def is_app_line(line: Column) -> Column:
    """Return whether a stripped line matches the application log format."""
    return full_match(line, APP_LINE_PATTERN)


def extract_app_fields(line: Column) -> dict[str, Column]:
    """Extract `log_level`, `page` and `detail` from a line that passed `is_app_line`."""
    page_and_colon = word_at(line, 4)
    return {
        "log_level": F.btrim(word_at(line, 3), F.lit("[]")),
        "page": F.left(page_and_colon, F.length(page_and_colon) - 1),
        "detail": substring_after(line, " ", 4),
    }


def extract_app_time_text(line: Column) -> Column:
    """Extract the local timestamp text, in whole seconds, from a line that passed `is_app_line`."""
    time_text = F.substring_index(line, " ", 2)
    return F.substring_index(F.substring_index(time_text, ".", 1), ",", 1)


def split_detail(detail: Column) -> dict[str, Column]:
    """Split `detail` into `message` and `param` after the token that follows the last ` for `."""
    target = F.when(
        detail.contains(" for "), F.substring_index(detail, " for ", -1)
    ).otherwise("")
    suffix = F.regexp_extract(target, r"(?sU)^\s*+\S*+(.*)", 1)
    return {
        "message": F.left(detail, F.length(detail) - F.length(suffix)),
        "param": strip(suffix),
    }


def detail_signature(detail: Column) -> Column:
    """Return `detail` up to its last ` for `, with each number replaced by `#`."""
    return F.regexp_replace(
        F.regexp_extract(detail, r"(?s)^(?:.*(?= for )|.*)", 0), r"\d+", "#"
    )


def format_app_line() -> Column:
    """Format a response record as an application log line with a UTC timestamp."""
    timestamp = F.col("logged_at")
    level = F.col("log_level")
    uri = F.col("uri")
    path, parts = uri_path(uri), split_uri(uri)
    return F.concat_ws(
        " ",
        utc_date(timestamp).cast("string"),
        format_utc_time(timestamp),
        F.concat(F.lit("["), level, F.lit("]")),
        F.concat(parts["page"], F.lit(":")),
        classify_outcome(level, FAILED_MESSAGE, SERVED_MESSAGE),
        F.lit("for"),
        F.when(path == "", "/").otherwise(path),
        parts["param"],
    )

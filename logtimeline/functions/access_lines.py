"""Parse and format access log lines in the Common and Combined Log Formats.

192.0.2.9 - ada [03/Nov/2024:11:05:51 +01:00] "GET /item?130 HTTP/1.1" 200 4616 "-" "probe/1"
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.clock import (
    HOUR,
    MINUTE,
    shift_timestamp,
    to_utc,
    format_utc_time,
    utc_date,
)
from logtimeline.functions.layouts import OFFSET_PATTERN
from logtimeline.functions.months import month_name, to_numeric_date
from logtimeline.functions.text import substring_after, full_match, word_at
from logtimeline.functions.uris import split_uri

# Patterns for a stripped access log line and the timestamp inside its brackets.
ACCESS_LINE_PATTERN = r'[^ ]+ - [^ ]+ \[[^\]]+\] "[A-Z]+ /[^ "]* [^ "]+" \d{3} (?:\d{1,12}|-)(?: "[^"]*" "[^"]*")?'
ACCESS_TIME_PATTERN = rf"\d\d/[^/ ]+/[12]\d{{3}}:\d\d?:\d\d:\d\d {OFFSET_PATTERN}"

_TIME_END_DELIMITER = '] "'


def is_access_line(line: Column) -> Column:
    """Return whether a stripped line matches the access log format."""
    return full_match(line, ACCESS_LINE_PATTERN)


def extract_access_fields(line: Column) -> dict[str, Column]:
    """Extract the fields of a line that passed `is_access_line`, mapping `-` placeholders to null.

    A validated line can be split on its delimiters, so the regex runs once per line rather than
    once per field, and fields that a query does not use are never computed.
    """
    request = substring_after(line, _TIME_END_DELIMITER)
    uri = word_at(request, 2)

    def extract_quoted_field(quotes_from_end: int) -> Column:
        text = F.substring_index(F.substring_index(line, '"', -quotes_from_end), '"', 1)
        return F.when((text != "-") & line.endswith('"'), text)

    return {
        "client_ip": F.substring_index(line, " ", 1),
        "user_name": _null_if_dash(word_at(line, 3)),
        "http_method": F.substring_index(request, " ", 1),
        "uri": uri,
        **split_uri(uri),
        "protocol": F.substring_index(word_at(request, 3), '"', 1),
        "status_code": word_at(request, 4).try_cast("int"),
        "bytes_sent": _null_if_dash(word_at(request, 5)).try_cast("bigint"),
        "referrer": extract_quoted_field(4),
        "agent": extract_quoted_field(2),
    }


def extract_access_time_text(line: Column) -> Column:
    """Extract the bracketed timestamp text from a line that passed `is_access_line`."""
    return F.substr(
        substring_after(F.substring_index(line, _TIME_END_DELIMITER, 1), " ", 3),
        F.lit(2),
    )


def parse_access_time(time_text: Column, language: Column | None = None) -> Column:
    """Parse `extract_access_time_text` output using its UTC offset. Return null if invalid."""
    time_of_day = substring_after(F.substring_index(time_text, " ", 1), ":")
    local_time = F.concat(to_numeric_date(time_text, language), F.lit(" "), time_of_day)
    timestamp = to_utc(local_time, F.substring_index(time_text, " ", -1))
    return F.when(full_match(time_text, ACCESS_TIME_PATTERN), timestamp)


def format_access_line(offset: timedelta, language: str) -> Column:
    """Format a request record as an access log line, with its timestamp at UTC offset `offset`.

    Uses the Common Log Format if the record has neither a referrer nor a user agent.
    """
    local_time = shift_timestamp(F.col("logged_at"), offset)
    local_date = utc_date(local_time)
    iso_date = local_date.cast("string")
    user, size, referrer, agent = (
        F.coalesce(F.col(name).cast("string"), F.lit("-"))
        for name in ("user_name", "bytes_sent", "referrer", "agent")
    )
    date_text = F.concat_ws(
        "/",
        F.substring(iso_date, -2, 2),
        month_name(local_date, language),
        F.substring(iso_date, 1, 4),
    )
    time_text = F.concat(
        date_text,
        F.lit(":"),
        format_utc_time(local_time),
        F.lit(f" {_format_offset(offset)}"),
    )
    is_combined_format = F.coalesce("referrer", "agent").isNotNull()
    return F.concat_ws(
        " ",
        "client_ip",
        F.lit("-"),
        user,
        F.concat(F.lit("["), time_text, F.lit("]")),
        _quote(F.concat_ws(" ", "http_method", "uri", "protocol")),
        F.col("status_code").cast("string"),
        size,
        F.when(is_combined_format, _quote(referrer)),
        F.when(is_combined_format, _quote(agent)),
    )


def _null_if_dash(value: Column) -> Column:
    return F.when(value != "-", value)


def _quote(value: Column) -> Column:
    return F.concat(F.lit('"'), value, F.lit('"'))


def _format_offset(offset: timedelta) -> str:
    if offset % MINUTE or abs(offset) > 18 * HOUR:
        raise ValueError(
            f"An offset has whole minutes and at most 18 hours, unlike {offset}"
        )
    hours, minutes = divmod(abs(offset) // MINUTE, 60)
    return f"{'-' if offset < timedelta(0) else '+'}{hours:02}:{minutes:02}"

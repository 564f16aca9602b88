"""Detect and parse timestamps in log lines of unknown format.

The timestamp must be within a line's first five tokens. Its *layout* records the position and
format class of the first date, time of day (unless the date includes one) and UTC offset:

    dmy      15/Jan/2024              hms      9:05:00, 09:05:00,123
    iso      2024-01-15               hm       09:05
    dmy_hms  15/Jan/2024:09:05:00     offset   +1, +01:00, +0100

Tokens are classified by pattern only, so 30 February has a layout but parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtimeline.functions.clock import to_utc
from logtimeline.functions.months import to_numeric_date
from logtimeline.functions.text import (
    substring_after,
    head_tokens,
    scrub_tokens,
    full_match,
    word_at,
)

MAX_TIME_TOKENS = 5

# Patterns for the tokens that make up a timestamp.
_SECONDS_PATTERN = r":\d\d(?:[.,]\d+)?"
DATE_PATTERN = rf"\d\d/[A-Za-z]{{3}}/[12]\d{{3}}(?::\d\d?:\d\d{_SECONDS_PATTERN})?|[12]\d{{3}}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = rf"\d\d?:\d\d(?:{_SECONDS_PATTERN})?"
OFFSET_PATTERN = r"[+-](?:\d{4}|\d\d?(?::\d\d)?)"

# Common prefixes of application and access log lines. In a matching line, only the timestamp
# tokens can have a format class, and the only cleanup they need is stripping a bracket.
_WORD_PATTERN = "[A-Za-z][!-~]*+"
_APP_PREFIX_PATTERN = rf"^[\d-]++ [\d:.,]++ \[{_WORD_PATTERN} {_WORD_PATTERN} [A-Za-z]"
_ACCESS_PREFIX_PATTERN = (
    rf"^(?:\d++\.|\d{{3}})[\da-f.:]*+ - (?:-|{_WORD_PATTERN}) \[[\w/:]++ [\d:+-]++\] "
)


def extract_time_tokens(line: Column) -> Column:
    """Extract and clean a line's candidate timestamp tokens.

    Common log formats use a fast path that omits tokens with no format class.
    """
    app_tokens = F.array(word_at(line, 1), word_at(line, 2))
    access_tokens = F.array(
        *[F.lit(None)] * 3, *(F.btrim(word_at(line, n), F.lit("[]")) for n in (4, 5))
    )
    return (
        F.when(line.rlike(_APP_PREFIX_PATTERN), app_tokens)
        .when(line.rlike(_ACCESS_PREFIX_PATTERN), access_tokens)
        .otherwise(scrub_tokens(head_tokens(line, MAX_TIME_TOKENS)))
    )


def has_layout(tokens: Column) -> Column:
    """Return whether the tokens from `extract_time_tokens` include a date."""
    return _first_match_position(tokens, DATE_PATTERN).isNotNull()


def find_time_positions(tokens: Column) -> Column:
    """Return a struct with the position of the first date, time and offset (null if absent)."""
    patterns = {
        "date_at": DATE_PATTERN,
        "clock_at": TIME_OF_DAY_PATTERN,
        "offset_at": OFFSET_PATTERN,
    }
    return F.struct(
        *(
            _first_match_position(tokens, pattern).alias(name)
            for name, pattern in patterns.items()
        )
    )


def infer_layout(tokens: Column, positions: Column) -> Column:
    """Build a layout struct from `find_time_positions` plus format classes, or null if no date."""
    date, time_of_day, _ = _tokens_at(tokens, positions)
    has_separate_time = time_of_day.isNotNull() & ~date.contains(":")
    layout = F.struct(
        positions["date_at"].alias("date_at"),
        _classify_date(date).alias("date_class"),
        F.when(has_separate_time, positions["clock_at"]).alias("clock_at"),
        F.when(has_separate_time, _classify_time_of_day(time_of_day)).alias(
            "clock_class"
        ),
        positions["offset_at"].alias("offset_at"),
    )
    return F.when(date.isNotNull(), layout)


def format_layout(layout: Column) -> Column:
    """Format a layout as `position:class` items sorted by position, such as `0:iso 1:hms`."""
    colon = F.lit(":")
    items = F.array(
        F.concat(layout["date_at"], colon, layout["date_class"]),
        F.concat(layout["clock_at"], colon, layout["clock_class"]),
        F.concat(layout["offset_at"], F.lit(":offset")),
    )
    return F.when(layout.isNotNull(), F.array_join(F.sort_array(items), " "))


def matches_layout(tokens: Column, layout: Column) -> Column:
    """Return whether the tokens match a layout's positions and classes. Null means no match."""
    date, time_of_day, offset = _tokens_at(tokens, layout)
    time_matches = full_match(time_of_day, TIME_OF_DAY_PATTERN) & (
        _classify_time_of_day(time_of_day) == layout["clock_class"]
    )
    return (
        full_match(date, DATE_PATTERN)
        & (_classify_date(date) == layout["date_class"])
        & (layout["clock_at"].isNull() | time_matches)
        & (layout["offset_at"].isNull() | full_match(offset, OFFSET_PATTERN))
    )


def parse_time_tokens(tokens: Column, positions: Column, zone: Column) -> Column:
    """Parse the tokens at `positions` into a timestamp truncated to seconds, or null if invalid.

    A missing time of day defaults to midnight. Without an offset, the time is local to `zone`.
    """
    date, time_of_day, offset = _tokens_at(tokens, positions)
    numeric_date = F.when(date.contains("/"), to_numeric_date(date)).otherwise(date)
    time_text = F.coalesce(
        F.when(date.contains(":"), substring_after(date, ":")),
        time_of_day,
        F.lit("0:00"),
    )
    truncated_time = F.substring_index(F.substring_index(time_text, ".", 1), ",", 1)
    return to_utc(
        F.concat(numeric_date, F.lit(" "), truncated_time), F.coalesce(offset, zone)
    )


def _first_match_position(tokens: Column, pattern: str) -> Column:
    positions = range(MAX_TIME_TOKENS)
    return F.coalesce(
        *(F.when(full_match(F.get(tokens, i), pattern), i) for i in positions)
    )


def _tokens_at(tokens: Column, positions: Column) -> list[Column]:
    return [
        F.get(tokens, positions[name]) for name in ("date_at", "clock_at", "offset_at")
    ]


def _classify_date(date: Column) -> Column:
    return (
        F.when(date.contains(":"), "dmy_hms")
        .when(date.contains("/"), "dmy")
        .otherwise("iso")
    )


def _classify_time_of_day(time_of_day: Column) -> Column:
    return F.when(F.length(time_of_day) > len("00:00"), "hms").otherwise("hm")

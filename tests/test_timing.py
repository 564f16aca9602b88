"""Tests for parsing timestamps from log lines. The malformed lines are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from logtimeline.functions.layouts import (
    infer_layout,
    format_layout,
    find_time_positions,
)
from logtimeline.functions.text import head_tokens, evaluate_once, scrub_tokens
from logtimeline.operators import formats
from logtimeline.operators.timing import (
    detect_time_layout,
    parse_event_time,
    parse_mixed_format_time,
    untimed_lines,
    with_layout,
)
from logtimeline.sources.archive import SCHEMAS
from tests.builders import make_df, make_log_source, request, response
from tests.comparison import rows

TIMESTAMP_CASES = {
    "a - - [05/Jan/2024:11:00:00 +01:00]": "2024-01-05 10:00",
    "a - - [05/JAN/2024:11:00:00 +0100]": "2024-01-05 10:00",
    "a - - [05/Jan/2024:11:00:00.5 -4]": "2024-01-05 15:00",
    "job 2024-01-05 9:05 +5:30": "2024-01-05 03:35",
    "2024-01-15\t09:05:07,123": "2024-01-15 08:05:07",
    "(15/Jul/2024) retry 7": "2024-07-14 22:00",
    "2024-10-27 02:30:00 repeated by a clock change": "2024-10-27 00:30",
    "2024-03-31 02:30:00 skipped by a clock change": "2024-03-31 01:30",
    "2024-02-29 00:00 -18:00": "2024-02-29 18:00",
    "2024-02-30 09:05": None,
    "2024-01-15 24:00:00": None,
    "2024-01-15 10:00:60": None,
    "2024-01-15 10:00 +18:01": None,
    "15/Okt/2024 10:00": None,
    "a b c d e 2024-01-15": None,
    "": None,
}


def test_mixed_format_timestamps_are_parsed_with_per_line_layout(spark):
    lines_df = make_df(spark, "line_text string", zip(TIMESTAMP_CASES))
    parsed_df = parse_mixed_format_time(lines_df, zone=F.lit("Europe/Berlin"))
    expected = {
        line: ts and datetime.fromisoformat(ts) for line, ts in TIMESTAMP_CASES.items()
    }
    assert dict(rows(parsed_df, "line_text", "logged_at")) == expected


def test_first_detected_layout_applies_to_whole_directory(spark):
    lines = [
        "# opened",
        "2024-02-30 10:00:00 sets the layout without having a time",
        "2024-01-15 10:00:00 fits",
        "2024-01-15 10:00:00 +05:00 fits, and its offset is not part of the layout",
        "2024-01-15 10:00 has another class of clock",
        " \t",
    ]
    lines_df = make_df(spark, "line_no int, line_text string", enumerate(lines))
    lines_df = lines_df.withColumn("file_id", F.lit(1))
    files_df = spark.sql("SELECT 1 file_id, 1 dir_id, 1 replay_no, 'UTC' host_zone")
    layouts_df = detect_time_layout(lines_df, files_df)
    parsed_df = parse_event_time(
        lines_df.join(files_df, "file_id").join(layouts_df, "dir_id")
    )
    expected_ts = datetime(2024, 1, 15, 10)
    assert rows(parsed_df.dropna(subset="logged_at"), "line_no", "logged_at") == [
        (2, expected_ts),
        (3, expected_ts),
    ]
    reasons = rows(untimed_lines(parsed_df, "line_no"), "line_no", "reason")
    assert reasons == [
        (0, "no_date"),
        (1, "bad_time"),
        (4, "other_layout"),
        (5, "blank"),
    ]


def test_fast_path_for_common_formats_matches_full_layout_inference(spark):
    rng = Random(7)
    fragments = [
        "",
        " ",
        "\t",
        "[",
        "]",
        "-",
        "+1",
        " -4 ",
        "é",
        ":",
        "10:20",
        " 2024-01-15 ",
        "x",
    ]

    def mutate_line(line):
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(48)
            line = (
                line[:index]
                + rng.choice(fragments)
                + line[index + rng.choice([0, 1, 9]) :]
            )
        return line

    base_lines = [
        request(0)[1],
        request(0, user="ann", address="2001:db8::1")[1],
        response(0)[1],
    ]
    lines_df = make_df(
        spark, "line_text string", [(mutate_line(line),) for line in base_lines * 2000]
    )
    tokens = F.col("tokens")
    comparison_df = (
        with_layout(lines_df)
        .withColumn(
            "tokens", evaluate_once(scrub_tokens(head_tokens(F.col("line_text"))))
        )
        .withColumn("positions", evaluate_once(find_time_positions(tokens)))
        .select(
            format_layout(F.col("layout")),
            format_layout(infer_layout(tokens, F.col("positions"))),
        )
    )
    layout_pairs = set(rows(comparison_df))
    assert len(layout_pairs) > 8
    assert all(
        fast_layout == inferred_layout for fast_layout, inferred_layout in layout_pairs
    )


def test_layout_is_detected_beyond_head_lines_of_first_file(spark):
    files = [
        (1, "a.log.1", ["banner"] * 99 + [request(0)[1]]),
        (1, "a.log", [response(0)[1]]),
    ]
    source = make_log_source(spark, [], [*files, (1, "unchosen.log", ["2024-01-15"])])
    selected_df = source.entries.filter("file_id < 2").withColumn(
        "replay_no", F.col("file_id")
    )
    layouts_df = detect_time_layout(
        source.read_lines(selected_df), selected_df, head_lines=32
    )
    assert rows(layouts_df.select(format_layout(F.col("layout")))) == [
        ("3:dmy_hms 4:offset",)
    ]


FRENCH_MONTHS = "janv. févr. mars avr. mai juin juil. août sept. oct. nov. déc."


@pytest.mark.parametrize(
    "minutes, language", [(0, "en"), (330, "de"), (-180, "pt"), (60, FRENCH_MONTHS)]
)
def test_access_log_lines_round_trip(spark, minutes, language):
    timestamps = [datetime(2024, month, 1, 1, 2, 3) for month in range(1, 13)]
    header_pairs = [
        (None, None),
        (None, "probe/1 (x)"),
        ("https://far.test/", "probe"),
    ] * 4
    records = [
        (
            record_id,
            ts,
            "2001:db8::1",
            None,
            "GET",
            "/é?a",
            "HTTP/2.0",
            503,
            2**35,
            *headers,
        )
        for record_id, (ts, headers) in enumerate(zip(timestamps, header_pairs))
    ]
    records_df = make_df(spark, SCHEMAS["request_records"], records)
    lines_df, _ = formats.format_access_lines(
        records_df, timedelta(minutes=minutes), language
    )
    metadata_cols = {
        "file_id": F.lit(1),
        "line_no": F.col("record_id"),
        "month_lang": F.lit(language),
    }
    parsed_df, rejected_df = formats.parse_access_lines(
        lines_df.drop("logged_at").withColumns(metadata_cols)
    )
    assert rows(parsed_df, "line_no", *records_df.columns[1:]) == records
    assert rejected_df.isEmpty()


def test_application_log_lines_round_trip(spark):
    ts = datetime(2024, 3, 10, 2, 30)
    records = [(1, ts, "INFO", "/"), (2, ts, "CRITICAL", "/a/b?c d")]
    lines_df, _ = formats.format_app_lines(
        make_df(spark, SCHEMAS["response_records"], records)
    )
    metadata_cols = {
        "file_id": F.lit(1),
        "line_no": F.col("record_id"),
        "host_zone": F.lit("UTC"),
    }
    assert rows(
        formats.parse_app_lines(
            lines_df.drop("logged_at").withColumns(metadata_cols)
        ).rows
    ) == [
        (1, 1, ts, "INFO", "served", "index", "Respond request for /", ""),
        (1, 2, ts, "CRITICAL", "failed", "a/b", "Process failed for a/b", "c d"),
    ]

"""Tests for column expressions using handwritten cases. Malformed inputs are synthetic."""

import json
import re
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from logtimeline.functions.access_lines import (
    extract_access_fields,
    format_access_line,
    is_access_line,
)
from logtimeline.functions.app_lines import detail_signature, split_detail
from logtimeline.functions.clock import (
    HOUR,
    floor_time,
    hour_of_week,
    known_zone,
    utc_date,
)
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import payload_text, series_name, site_name
from logtimeline.functions.payloads import to_json_payload
from logtimeline.functions.text import head_tokens, preview, scrub_tokens, strip
from logtimeline.functions.uris import referring_page, referrer_host, split_uri
from tests.builders import evaluate, make_df
from tests.comparison import rows

pytestmark = pytest.mark.usefixtures("spark")


def assert_cases(spark, column_fn, cases):
    assert evaluate(spark, column_fn(F.col("text")), cases) == list(cases.values())


def wrap_as_array(column_fn):
    return lambda text: F.array(*column_fn(text).values())


def test_strip_removes_only_unicode_whitespace(spark):
    assert_cases(
        spark,
        strip,
        {"\t\xa0a b\u3000\r\n": "a b", " ": "", "\x1ca": "\x1ca", None: None},
    )


def test_head_tokens_splits_on_consecutive_whitespace(spark):
    assert_cases(
        spark,
        head_tokens,
        {" a\t b\xa0c d e f": list("abcde"), "": [], " ": [], None: None},
    )


def test_scrub_tokens_preserves_positions(spark):
    cases = {'[] "é_1" (+1:0,.-/)': ["", "é_1", "+1:0,.-/"], "[]": [""], "": []}
    assert_cases(spark, lambda text: scrub_tokens(head_tokens(text)), cases)


def test_preview_counts_code_points(spark):
    assert_cases(
        spark,
        preview,
        {"😀" * 100: "😀" * 100, "😀" * 101: "😀" * 98 + "...", None: None},
    )


def test_topic_splits_on_last_hyphen(spark):
    cases = {
        "eu-oak-requests": ["eu-oak", "requests"],
        "audit": ["", "audit"],
        "a-": ["a", ""],
    }
    assert_cases(
        spark, lambda topic: F.array(site_name(topic), series_name(topic)), cases
    )


def test_uri_splits_into_page_and_param(spark):
    cases = {"/": ["index", ""], "/?a": ["index", "a"], "/api/x?9?b": ["api/x", "9?b"]}
    assert_cases(spark, wrap_as_array(split_uri), cases)


def test_extracts_internal_page_and_host_from_referrer(spark):
    cases = {
        "https://oak.example/?q": ["index", "oak.example"],
        "HTTP://Far.TEST:80/a": [None, "far.test"],
        "https:///": [None, "(other)"],
        None: [None, "(none)"],
    }
    assert_cases(
        spark, lambda text: F.array(referring_page(text), referrer_host(text)), cases
    )


def test_detail_splits_after_last_for_marker(spark):
    cases = {
        "Silent for 900 ms for item 1 2": ["Silent for 900 ms for item", "1 2"],
        "Done for /": ["Done for /", ""],
        "a for for \tb c": ["a for for \tb", "c"],
        "no marker": ["no marker", ""],
    }
    assert_cases(spark, wrap_as_array(split_detail), cases)


def test_signature_masks_numbers(spark):
    assert_cases(
        spark,
        detail_signature,
        {"Silent for 900 ms for a 1": "Silent for # ms", "E42": "E#"},
    )


def test_unknown_time_zone_names_fall_back_to_utc(spark):
    valid = ["Europe/Berlin", "CET", "Japan"]
    invalid = [
        "Mars/Base",
        "+02:00",
        "IST",
        "europe/berlin",
        " Europe/Berlin",
        "",
        None,
    ]
    assert_cases(
        spark,
        known_zone,
        {name: name for name in valid} | dict.fromkeys(invalid, "UTC"),
    )


def test_time_buckets_align_to_utc_including_pre_epoch(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 5),),
        (datetime(2024, 11, 4, 0, 30),),
    ]
    df = make_df(spark, "moment timestamp", timestamps)
    timestamp_col = F.col("moment")
    assert rows(
        df.select(floor_time(timestamp_col, HOUR), utc_date(timestamp_col))
    ) == [
        (datetime(1969, 12, 31, 23), date(1969, 12, 31)),
        (datetime(2024, 11, 4), date(2024, 11, 4)),
    ]


def test_hour_of_week_starts_on_monday(spark):
    timestamps = [(datetime(2024, 11, 4),), (datetime(2024, 11, 10, 23, 59),)]
    hours_df = make_df(spark, "moment timestamp", timestamps).select(
        hour_of_week(F.unix_micros("moment"))
    )
    assert rows(hours_df) == [(0,), (167,)]


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(3)
    alphabet = b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
    payloads = [(bytes(rng.choices(alphabet, k=4)),) for _ in range(500)]
    result_df = make_df(spark, "payload binary", payloads).select(
        "*", payload_text(F.col("payload"))
    )
    assert all(
        text == payload.decode(errors="replace") for payload, text in rows(result_df)
    )


def test_extracted_access_fields_match_regex_groups(spark):
    pattern = re.compile(
        r'([^ ]+) - ([^ ]+) \[[^\]]+\] "([A-Z]+) (/[^ "]*) ([^ "]+)" (\d{3}) (\d{1,12}|-)'
        r'(?: "([^"]*)" "([^"]*)")?'
    )
    rng = Random(5)

    def make_field():
        return "".join(rng.choices('aaaa-[]" ?\né', k=rng.randint(1, 3)))

    lines = {
        f'{make_field()} - {make_field()} [{make_field()}] "GET /{make_field()} {make_field()}" 200 7'
        + rng.choice(["", f' "{make_field()}" "{make_field()}"'])
        for _ in range(4000)
    }
    expected = [
        (
            *match.group(0, 1, 4, 5),
            *(None if v == "-" else v for v in match.group(2, 8, 9)),
        )
        for line in sorted(lines)
        if (match := pattern.fullmatch(line))
    ]
    line = F.col("line")
    valid_df = make_df(spark, "line string", zip(lines)).filter(is_access_line(line))
    columns = ("line", "client_ip", "uri", "protocol", "user_name", "referrer", "agent")
    assert len(expected) > 200
    assert rows(valid_df.withColumns(extract_access_fields(line)), *columns) == expected


@pytest.mark.parametrize(
    "offset, language", [(timedelta(seconds=1), "en"), (HOUR, "xx")]
)
def test_format_access_line_rejects_invalid_arguments(offset, language):
    with pytest.raises(ValueError):
        format_access_line(offset, language)


def test_json_payload_matches_json_dumps(spark):
    record = {
        "z": 'a/"\\u00AB\x00\x1f\x7f\b\né😀',
        "list": [{"b": None, "a": True}, None],
        "map": {"y": 1, "é": -2, "x": None},
    }
    ddl = (
        "r struct<z string, list array<struct<b int, a boolean>>, map map<string, int>>"
    )
    df = make_df(spark, ddl, [(record,)])
    serialized_df = df.select(to_json_payload(F.col("r"), df.schema["r"].dataType))
    assert rows(serialized_df) == [
        (json.dumps(record, sort_keys=True, separators=(",", ":")),)
    ]


def test_level_rule_exclude_and_accept_modes(spark):
    cases = {
        "d t [INFO] x": [False, True],
        "d t [ERROR] x": [True, False],
        "d t [ERROR] INFO": [False, False],
        "d t [info] x": [True, False],
        "d t [[INFO]] x": [False, False],
        "short": [True, False],
        None: [False, False],
    }

    def make_rule_evaluator(rule):
        return lambda text: F.array(rule.spares(text), rule.accepts(text))

    assert_cases(spark, make_rule_evaluator(DEFAULT_RULE), cases)
    assert_cases(
        spark, make_rule_evaluator(LevelRule()), dict.fromkeys(cases, [True, True])
    )


def test_level_rule_supports_first_token_position(spark):
    assert_cases(
        spark,
        LevelRule(("INFO",), position=0).accepts,
        {" INFO x": True, "x INFO": False},
    )


def test_level_rule_loads_from_toml(tmp_path):
    rule_path = tmp_path / "rule.toml"
    assert LevelRule.from_toml(rule_path) == LevelRule()
    rule_path.write_text(
        "[log_level]\nposition = 1\naccept = ['ERROR']\nclean_up_pattern = '\\W'\n"
    )
    assert LevelRule.from_toml(rule_path) == LevelRule(("ERROR",), 1, r"\W")

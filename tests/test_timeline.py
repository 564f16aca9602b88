"""Tests for the timeline chart, using a dataset small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logtimeline.functions.clock import DAY, HOUR, MINUTE, to_micros
from logtimeline.operators.messages import rename_topics
from logtimeline.operators.series import fill_gaps
from logtimeline.plans.timeline import (
    local_day_chart,
    minute_counts,
    request_response_timeline,
)
from logtimeline.sources.archive import read_messages
from tests.builders import make_df, make_messages
from tests.comparison import rows


def clock(time_str: str) -> datetime:
    return datetime.fromisoformat(f"2024-03-15 {time_str}")


@pytest.fixture(scope="module")
def sent(spark):
    return make_messages(
        spark,
        [
            ("requests", "on the cutoff", clock("11:30") - 30 * DAY),
            ("requests", None, clock("10:57:00")),
            ("oak-requests", "INFO", clock("10:57:59")),
            ("requests", "counts towards 11:00", clock("10:59:30")),
            ("requests", "opens a window", clock("11:00:00")),
            ("responses", "d t [INFO]", clock("10:57:01")),
            ("responses", "d t [ERROR]", clock("10:57:59")),
            ("responses", "d t [ERROR] INFO", clock("10:59:31")),
            ("responses", None, clock("10:59:31")),
            ("oak-responses", "d t [WARNING]", clock("11:00:01")),
            ("responses", "d t [CRITICAL]", clock("11:01:10")),
            ("responses", "d t [DEBUG]", clock("11:05:00")),
            ("audit", "another series", clock("13:00")),
        ],
    )


MINUTE_COUNTS = [
    ("10:58", 2, 1),
    ("10:59", 0, 0),
    ("11:00", 1, 0),
    ("11:01", 1, 0),
    ("11:02", 0, 1),
]


@pytest.mark.parametrize(
    "preset, as_of, expected",
    [
        ("1h", clock("11:30"), MINUTE_COUNTS),
        ("1h", clock("12:00"), MINUTE_COUNTS[2:]),
        ("1h", clock("13:00"), []),
        ("1d", clock("11:30"), [("10:00", 2, 1), ("11:00", 2, 1)]),
        ("1d", clock("10:30") + DAY, [("11:00", 2, 1)]),
        ("1d", clock("13:00") + 365 * DAY, []),
        ("7d", clock("11:30"), [("00:00", 4, 2)]),
        ("1m", clock("11:30"), [("00:00", 4, 2)]),
    ],
)
def test_presets(sent, preset, as_of, expected):
    timeline_df = request_response_timeline(sent, as_of, preset=preset)
    assert rows(timeline_df) == [
        (clock(time_str), *counts) for time_str, *counts in expected
    ]


@pytest.mark.parametrize(
    "settings, responses",
    [({"level_mode": "accept"}, [1, 2]), ({"rule": None}, [2, 5])],
)
def test_level_filter_settings_change_response_counts(sent, settings, responses):
    timeline_rows = rows(request_response_timeline(sent, clock("11:30"), **settings))
    assert [count for *_, count in timeline_rows] == responses


@pytest.mark.parametrize("settings", [{"preset": "1y"}, {"level_mode": "reject"}])
def test_unknown_settings_fail(sent, settings):
    with pytest.raises(ValueError, match="Unknown"):
        request_response_timeline(sent, clock("11:30"), **settings)


def test_timeline_includes_renamed_topics(sent):
    renamed_df = rename_topics(sent, {"audit": "requests"})
    assert rows(request_response_timeline(renamed_df, clock("13:00")))[-1] == (
        clock("13:00"),
        1,
        0,
    )


def test_long_gap_is_filled_without_missing_or_duplicate_buckets(spark):
    boundary_rows = [(clock("00:00"), 3), (clock("00:00") + 250_000 * MINUTE, 4)]
    filled_df = fill_gaps(
        make_df(spark, "range_end timestamp, n bigint", boundary_rows), MINUTE
    )
    totals_df = filled_df.agg(F.count("n"), F.count_distinct("range_end"), F.sum("n"))
    assert rows(totals_df) == [(250_001, 250_001, 7)]


def test_local_day_chart_handles_dst_transition(spark):
    midnight = datetime(2024, 3, 30, 23)
    counts = [("requests", midnight - MINUTE, 1), ("requests", midnight + 23 * HOUR, 2)]
    counts_df = make_df(spark, "series string, range_end timestamp, n bigint", counts)
    daily_df = local_day_chart(counts_df, midnight, "Europe/Berlin")
    assert rows(daily_df, "day_start", "day_hours", "requests") == [
        (midnight - DAY, 24, 1),
        (midnight, 23, 0),
        (midnight + timedelta(hours=23), 24, 2),
    ]


def test_minute_counts_pushes_down_filters_and_shuffles_once(spark, archive, capsys):
    minute_counts(read_messages(spark, archive), clock("11:30")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(stamp_us," in plan and "StringEndsWith(topic,-requests)" in plan
    assert "ReadSchema: struct<topic:string,payload:binary,stamp_us:bigint>" in plan
    assert plan.count(") Exchange") == 1


def test_timeline_pushes_down_time_range_filter(spark, archive, capsys):
    messages_df = read_messages(spark, archive)
    request_response_timeline(messages_df, clock("11:30:10"), preset="1h").explain(
        "formatted"
    )
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert len(pushed_filters) == 1
    assert (
        f"GreaterThanOrEqual(stamp_us,{to_micros(clock('10:30'))})" in pushed_filters[0]
    )


@pytest.mark.parametrize(
    "older, first_bucket",
    [
        (("requests", "counted", clock("10:28:59.999999")), "10:30"),
        (("responses", "d t [INFO]", clock("10:00")), "10:32"),
        (("requests", "on the cutoff", clock("11:30") - 30 * DAY), "10:32"),
    ],
)
def test_leading_buckets_are_zero_filled_only_after_older_counted_messages(
    spark, older, first_bucket
):
    messages_df = make_messages(spark, [older, ("requests", "shown", clock("10:31"))])
    *zero_rows, last_row = timeline_rows = rows(
        request_response_timeline(messages_df, clock("11:30"), preset="1h")
    )
    assert timeline_rows[0][0] == clock(first_bucket)
    assert last_row == (clock("10:32"), 1, 0) and all(
        row[1:] == (0, 0) for row in zero_rows
    )

"""Boundary-condition tests for reports, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from logtimeline.functions.clock import DAY, HOUR, MINUTE, SECOND, to_micros
from logtimeline.functions.levels import LevelRule
from logtimeline.operators.traffic import (
    parsed_failures,
    parsed_requests,
    parsed_traffic,
)
from logtimeline.plans import loading, timeline
from logtimeline.reports import (
    answering,
    broker,
    estimates,
    failures,
    file_audits,
    file_search,
    level_rules,
    load,
    visitors,
)
from logtimeline.reports.error_slices import find_high_error_slices
from logtimeline.reports.hosts import host_outliers
from logtimeline.reports.retries import retry_chains
from logtimeline.sources.archive import SCHEMAS
from logtimeline.sources.tables import BatchId
from tests.builders import (
    NOON,
    at,
    make_df,
    make_log_source,
    make_messages,
    request,
    response,
)
from tests.comparison import rows

TODAY = date(2024, 3, 15)
MICROSECOND = 1e-6
HERE, THERE = "192.0.2.1", "192.0.2.2"
APP_DIR = [(1, "oak", "/app", "responses", None, None)]


@pytest.fixture
def traffic(spark):
    """Return a message parser that first adds two null-payload messages reports must not count."""
    null_messages = [("requests", None, NOON), ("responses", None, NOON)]
    return lambda *messages, parse=parsed_traffic: parse(
        make_messages(spark, [*messages, *null_messages])
    )


@pytest.fixture
def requests(traffic):
    return lambda *messages: traffic(*messages, parse=parsed_requests)


def failure_response(seconds, page="item"):
    return response(seconds, page, "ERROR")


def response_line(seconds):
    return response(seconds)[1]


def make_publish_marks(spark, seconds):
    return make_df(spark, SCHEMAS["publish_marks"], [(1, to_micros(at(seconds)) / 1e6)])


def test_incident_requires_three_failures_and_20_percent_failure_rate(traffic):
    at_threshold = [failure_response(0, "b")] * 3 + [response(299)] * 12
    adjacent = [failure_response(300, "a")] * 3 + [request(599, status=500)] * 2
    below_threshold = (
        [failure_response(600)] * 3 + [response(600)] * 13 + [request(600, status=500)]
    )
    result_df = failures.detect_incidents(
        traffic(
            *at_threshold, *adjacent, *below_threshold, *[failure_response(1200)] * 2
        )
    )
    assert rows(result_df) == [("", at(0), at(600), 18, 6, "a", 2, 1)]


def test_failures_that_differ_in_numbers_share_a_signature(traffic):
    def make_timeout(seconds, millis):
        return (
            "responses",
            f"{at(seconds):%F %T} [ERROR] item: Waited {millis} ms",
            at(seconds),
        )

    failures_df = traffic(
        make_timeout(0, 9),
        make_timeout(0, 10),
        make_timeout(1, 7),
        response(2),
        parse=parsed_failures,
    )
    result_df = failures.group_failures_by_signature(failures_df, at(1) + DAY).drop(
        "signature"
    )
    assert rows(result_df) == [("", 3, 1, at(0), at(1), 1, "Waited 10 ms")]


def test_availability_includes_empty_hours(requests):
    actual = rows(
        failures.compute_availability(
            requests(request(0, status=500), request(3599), request(86_400))
        )
    )
    assert len(actual) == 25
    assert actual[0] == ("", at(0), 2, 1, 0.5, 0.5, 0.5)
    assert actual[23] == ("", at(82_800), 0, 0, None, 0.5, 0.5)
    assert actual[24] == ("", at(86_400), 1, 0, 1.0, 1.0, 2 / 3)


def test_auth_failure_burst_spans_less_than_one_minute(requests):
    within_window = [
        request(second, status=401) for second in [30] * 9 + [90 - MICROSECOND]
    ]
    outside_window = [
        request(second, status=401, address=THERE) for second in [30] * 9 + [90]
    ]
    result_df = failures.detect_auth_failure_bursts(
        requests(*within_window, *outside_window)
    )
    assert rows(result_df) == [(HERE, 10, at(30), 10, 1, at(30), at(90 - MICROSECOND))]


def test_hourly_anomaly_requires_more_than_five_deviations(spark):
    baseline = [
        ("audit", None, NOON + hour * HOUR - day * DAY)
        for hour in (0, 1)
        for day in range(1, 8)
    ]
    today = [("audit", "x", NOON)] * 6 + [("audit", "x", NOON + HOUR)] * 7
    result_df = load.hourly_anomalies(
        make_messages(spark, baseline + today), NOON, NOON + HOUR
    )
    assert rows(result_df, "n", "baseline", "spread", "score", "verdict") == [
        (6, 1, 0, 5.0, "normal"),
        (7, 1, 0, 6.0, "spike"),
    ]


def test_weekly_profile_includes_every_hour(spark):
    times = [
        at(0),
        at(1 - MICROSECOND),
        at(1),
        at(60),
        at(0) + 7 * DAY,
        at(0) + 28 * DAY,
        at(-MICROSECOND),
    ]
    result_df = load.weekly_profile(
        make_messages(spark, [("audit", None, time) for time in times]), NOON
    )
    assert result_df.count() == 168
    assert rows(result_df.filter("messages > 0")) == [
        ("audit", 5, 12, 5, 5 / 240, 3, 2)
    ]


def test_tied_pages_rank_by_name(requests):
    requests_df = requests(
        request(0, "c"),
        request(0, "c", address=THERE),
        request(0, "b"),
        request(0, "a"),
    )
    assert rows(load.top_pages(requests_df, k=2)) == [
        ("", TODAY, 1, "c", 2, 2, 20, 0.5),
        ("", TODAY, 2, "a", 1, 1, 10, 0.25),
    ]


def test_subtotals_count_distinct_clients(requests):
    actual = rows(
        load.compute_subtotals(requests(request(0, user="ann"), request(1, status=404)))
    )
    assert len(actual) == 12
    assert actual[:2] == [
        (0, "", "GET", "2xx", 1, 10, 1, 1),
        (0, "", "GET", "4xx", 1, 10, 1, 0),
    ]
    assert actual[-1] == (7, "(all)", "(all)", "(all)", 2, 20, 1, 1)


def test_consumer_lag_uses_latest_commit(spark):
    messages_df = make_messages(
        spark, [("audit", "abc", at(0)), ("audit", None, at(1)), ("audit", "é", at(2))]
    )
    commits = [("back", "audit", 0, 3, at(0)), ("back", "audit", 0, 1, at(1))]
    commits += [("tied", "audit", 0, 3, at(0)), ("tied", "audit", 0, 0, at(0))]
    commits.append(("new", "audit", 9, 5, at(0)))
    result_df = broker.group_lag(
        messages_df, make_df(spark, SCHEMAS["offset_commits"], commits)
    )
    assert rows(result_df.drop("topic", "partition_no")) == [
        ("back", 1, True, 3, 2, 2, at(1)),
        ("new", 0, False, 3, 3, 5, at(0)),
        ("tied", 3, True, 3, 0, 0, None),
    ]


def test_partition_audit_detects_offset_gaps_and_out_of_order_timestamps(spark):
    messages_df = make_messages(spark, [("audit", None, at(5))] * 2).union(
        make_messages(spark, [("audit", "x", at(3))], 6)
    )
    assert rows(broker.audit_partitions(messages_df)) == [
        ("audit", 0, 3, 1.0, 0, 6, 1, 4, 1, 2_000_000)
    ]


def test_message_is_late_after_600_seconds(spark):
    messages_df = make_messages(
        spark,
        [
            ("audit", None, at(0), at(delay))
            for delay in (-MICROSECOND, 0, 600, 600 + MICROSECOND)
        ],
    )
    assert rows(broker.delivery_delays(messages_df)) == [
        ("audit", 4, 1, 1, 600_000_000, *[600_000_001] * 3)
    ]


def test_ingest_plan_reports_first_skip_reason(spark):
    files = [
        (1, "old.log", []),
        (1, "a.log", ["x"]),
        (1, "b.log", []),
        (1, "notes", []),
        (2, "a.log", []),
    ]
    result_df = file_audits.ingest_plan(
        make_log_source(spark, APP_DIR, files), make_publish_marks(spark, 1), k=1
    )
    assert rows(result_df, "file_id", "line_count", "decision") == [
        (0, 0, "too_old"),
        (1, 1, "read"),
        (2, 0, "over_limit"),
        (3, 0, "not_log"),
        (4, 0, "unrouted"),
    ]


def test_skipped_lines_are_lost_once_watermark_passes_them(spark):
    files = [
        (1, "a.log", [response_line(0), response_line(5), request(5)[1]]),
        (1, "b.log", [response_line(4), response_line(6)]),
    ]
    result_df = file_audits.ingest_losses(
        make_log_source(spark, APP_DIR, files), make_publish_marks(spark, 0), k=1
    )
    assert rows(result_df) == [(1, "responses", 4, 1, 2, 1, 2)]


def test_file_layout_is_inferred_from_first_timestamped_line(spark):
    files = [
        (1, "a.log", ["# opened", response_line(0), request(0)[1], response_line(1)]),
        (1, "b.log", []),
    ]
    assert rows(file_audits.file_layouts(make_log_source(spark, APP_DIR, files))) == [
        (0, 1, 2, "0:iso 1:hms", 2, 1, 1),
        (1, 1, None, None, 0, 0, 0),
    ]


def test_reconciliation_reports_missing_and_surplus_lines_up_to_watermark(spark):
    source = make_log_source(
        spark,
        APP_DIR,
        [
            (
                1,
                "a.log",
                [
                    response_line(1),
                    response_line(2),
                    response_line(3),
                    response_line(3),
                    response_line(4),
                ],
            )
        ],
    )
    messages_df = make_messages(
        spark, [*map(response, (1, 2, 2, 3)), ("responses", None, NOON)]
    )
    assert rows(
        file_audits.reconcile_published_lines(
            source, make_publish_marks(spark, 3), messages_df
        ).drop("topic")
    ) == [
        (response_line(2), 1, 2, "surplus"),
        (response_line(3), 2, 1, "missing"),
    ]


def test_out_of_order_lines_are_detected_across_rotated_files(spark):
    files = [
        (1, "a.log.1", [response_line(9)]),
        (1, "a.log", [response_line(2), "trace", response_line(9), response_line(10)]),
    ]
    result_df = file_audits.count_out_of_order_lines(
        make_log_source(spark, APP_DIR, files)
    )
    assert rows(result_df) == [(1, "responses", 4, 1, 1, 7)]


def test_adjacent_search_contexts_merge_into_one_block(spark):
    source = make_log_source(spark, APP_DIR, [(1, "a.log", list("x..x...x"))])
    actual = rows(
        file_search.search_with_context(source, "x", context=1), "line_no", "block_no"
    )
    assert actual == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (7, 2), (8, 2)]


def test_stack_trace_attaches_to_preceding_timestamped_line(spark):
    lines = [
        "orphan",
        failure_response(0)[1],
        "\tat one",
        " ",
        "at two",
        response_line(1),
    ]
    result_df = file_search.extract_stack_traces(
        make_log_source(spark, APP_DIR, [(1, "a.log", lines)])
    )
    assert rows(result_df) == [
        (0, 2, failure_response(0)[1], "ERROR", 2, "at one\nat two")
    ]


def test_rule_outcomes_compare_both_level_rule_interpretations(spark):
    messages_df = make_messages(
        spark,
        [
            response(0),
            failure_response(0),
            failure_response(0, "INFO"),
            ("responses", None, NOON),
        ],
    )
    result_df = level_rules.rule_outcomes(
        messages_df, {"info": LevelRule(("INFO",), 2, r"[\[\]]")}
    )
    assert rows(result_df) == [("info", "responses", 4, 1, 1, 0, 2)]


def test_page_balance_is_grouped_by_day(traffic):
    traffic_df = traffic(
        request(0, status=500),
        request(0),
        failure_response(43_200 - MICROSECOND),
        response(43_200),
    )
    assert rows(answering.page_balance(traffic_df).drop("site", "page")) == [
        (TODAY, 2, 1, 1, 1, 1, 0.5),
        (TODAY + DAY, 0, 0, 1, 0, -1, None),
    ]


def test_unrecognized_statuses_and_levels_count_as_other(traffic):
    statuses = [request(0, status=status) for status in (199, 200, 299, 599, 600)]
    result_df = answering.hourly_statuses_and_levels(
        traffic(*statuses, response(0, level="info"), failure_response(0))
    )
    assert rows(result_df) == [("", NOON, 2, 0, 0, 1, 2, 0, 0, 0, 1, 0, 1)]


def test_silent_period_requires_response_gap_over_600_seconds(traffic):
    response_messages = map(response, (0, 600, 1200 + MICROSECOND))
    request_messages = map(request, (1, 2, 3, 600, 601, 602, 1200, 1300, 1301, 1302))
    assert rows(
        answering.silent_periods(
            traffic(*response_messages, *request_messages), at(5000)
        )
    ) == [
        ("", at(600), at(1200 + MICROSECOND), False, 3, 0),
        ("", at(1200 + MICROSECOND), at(5000), True, 3, 0),
    ]


def test_lag_correlation_detects_one_minute_response_delay(traffic):
    traffic_df = traffic(*map(request, (0, 0, 120)), *map(response, (60, 60, 180)))
    result_df = answering.lag_correlation(
        traffic_df, at(240), span=4 * MINUTE, max_lag=1
    )
    assert rows(result_df, "lag_minutes", "pairs", "correlation") == [
        (-1, 3, pytest.approx(1)),
        (0, 4, pytest.approx(-9 / 11)),
        (1, 3, pytest.approx(1)),
    ]


def test_gap_of_exactly_1800_seconds_does_not_split_session(requests):
    requests_df = requests(
        request(0, "b"),
        request(0, "a"),
        request(1800, "c", 500),
        request(3600 + MICROSECOND),
    )
    assert rows(
        visitors.sessionize_requests(requests_df).drop("site", "client_ip", "agent")
    ) == [
        (at(0), at(1800), 3, 3, "b", "c", 1, 30),
        (at(3600 + MICROSECOND), at(3600 + MICROSECOND), 1, 1, "item", "item", 0, 10),
    ]


def test_funnel_requires_successful_steps_in_strict_order(requests):
    steps = visitors.CHECKOUT_STEPS
    sequential = [
        request(n * MICROSECOND, page, user="ann") for n, page in enumerate(steps)
    ]
    simultaneous = [request(0, page, user="bo") for page in steps]
    with_failed_step = [
        request(n, page, 400 if n == 2 else 399, user="cy")
        for n, page in enumerate(steps)
    ]
    assert rows(
        visitors.compute_funnel(requests(*sequential, *simultaneous, *with_failed_step))
    ) == [("", TODAY, 3, 3, 2, 1, 1)]


def test_traffic_sources_exclude_internal_referrers(requests):
    requests_df = requests(
        request(0, "b", 404, referrer="https://far.test/x"),
        request(0, "a", referrer="HTTP://FAR.test:80"),
        request(0, referrer="https://oak.example/x"),
    )
    assert rows(visitors.traffic_sources(requests_df)) == [
        ("", "far.test", 2, 1, "a", 1)
    ]


def test_heavy_hitter_threshold_is_inclusive(requests):
    requests_df = requests(*(request(0, page) for page in "aaabbcdefg"))
    result_df = estimates.heavy_hitters(requests_df, ["uri"], share=0.2)
    assert rows(result_df) == [("uri", "/a", 10, 3), ("uri", "/b", 10, 2)]


def test_stratified_samples_are_weighted_by_level_count(spark):
    messages_df = make_messages(
        spark, [*[response(0)] * 5, failure_response(0), request(0)]
    )
    actual = rows(
        estimates.level_samples(messages_df, size=2), "log_level", "sample_no", "weight"
    )
    assert actual == [("ERROR", 1, 1.0), ("INFO", 1, 2.5), ("INFO", 2, 2.5)]


def test_chart_extents_clip_data_range_to_each_preset(spark):
    counts_df = timeline.minute_counts(
        make_messages(spark, [request(-90_000), request(-3661)]), NOON
    )
    result_df = timeline.chart_extents(counts_df, NOON)
    assert rows(result_df, "preset", "shown_first", "shown_last", "buckets") == [
        ("1d", NOON - DAY, NOON - 2 * HOUR, 23),
        ("1h", None, None, 0),
        ("1m", NOON - 36 * HOUR, NOON - 12 * HOUR, 2),
        ("7d", NOON - 36 * HOUR, NOON - 12 * HOUR, 2),
    ]


def test_late_arrivals_revise_hourly_chart_point(spark):
    messages_df = make_messages(
        spark, [(*request(0), at(3600)), (*request(0), at(3600 + MICROSECOND))]
    )
    assert rows(timeline.chart_revisions(messages_df, NOON)) == [
        ("requests", NOON, 1, 2, 1)
    ]


def test_merge_counts_is_idempotent_per_batch(spark, tmp_path):
    table = loading.count_table(spark, str(tmp_path))
    messages_df = make_messages(
        spark,
        [
            request(0),
            ("requests", None, at(60)),
            ("responses", None, NOON),
            response(0),
        ],
    )
    applied = [
        loading.merge_counts(messages_df, table, BatchId("load", batch_no))
        for batch_no in (1, 2, 2)
    ]
    assert applied == [True, True, False]
    assert rows(table.read()) == [("requests", at(60), 2), ("requests", at(120), 2)]


@pytest.mark.parametrize(
    "others, expected", [(6, [("bad", 10, 5, 5 / 6, 3.0)]), (5, [])]
)
def test_high_error_slice_requires_risk_ratio_of_at_least_three(
    requests, others, expected
):
    high_error = [request(0, "bad", status) for status in [500, 200] * 5]
    baseline = [request(0, "good", 500 if i == 0 else 200) for i in range(others)]
    result_df = find_high_error_slices(requests(*high_error, *baseline))
    assert (
        rows(
            result_df, "page", "requests", "server_errors", "error_share", "risk_ratio"
        )
        == expected
    )


@pytest.mark.parametrize("block", [61 * SECOND, HOUR])
def test_retries_chain_across_blocks(requests, block):
    retry_storm = [request(60 * minute, status=503) for minute in range(-5, 6)] * 2 + [
        request(300)
    ]
    abandoned = [
        request(1000, status=500),
        request(1001, status=500),
        request(1061 + MICROSECOND),
    ]
    recovered_before_boundary = [
        request(3590, status=500),
        request(3595),
        request(3600),
    ]
    result_df = retry_chains(
        requests(*retry_storm, *abandoned, *recovered_before_boundary), block=block
    )
    assert rows(
        result_df, "started_at", "ended_at", "retries", "last_status", "recovered"
    ) == [
        (at(-300), at(300), 11, 200, True),
        (at(1000), at(1001), 1, 500, False),
        (at(3590), at(3595), 1, 200, True),
    ]


def test_host_outliers_use_peer_baseline(spark):
    success_line = request(0)[1]
    error_line = request(0, status=500)[1]
    routes = [
        ("a", "requests"),
        ("a", "responses"),
        ("b", "requests"),
        ("c", "requests"),
        ("d", "x-requests"),
    ]
    lines_per_dir = [
        [success_line] * 10,
        [response_line(0)] * 20,
        [error_line] * 5 + [success_line] * 5,
        [success_line] * 10,
        [success_line],
    ]
    dirs = [
        (n, host, "/logs", topic, None, None) for n, (host, topic) in enumerate(routes)
    ]
    result_df = host_outliers(
        make_log_source(
            spark, dirs, [(n, "a.log", lines) for n, lines in enumerate(lines_per_dir)]
        )
    )
    assert rows(
        result_df, "host_name", "expected_errors", "expected_responses", "verdict"
    ) == [
        ("a", 2.5, 0.0, "normal"),
        ("b", 0.0, 10.0, "failing"),
        ("c", 2.5, 10.0, "quiet"),
        ("d", None, None, "alone"),
    ]

"""Data skew tests: a hot key (page, client, partition or file) must not force a single-task sort."""

import pytest
from pyspark.sql import functions as F

from logtimeline.operators.matching import match_next_response
from logtimeline.operators.pairing import pair_delays
from logtimeline.operators.running import with_running_aggregates
from logtimeline.operators.sessions import SESSION_GAP, label_sessions

NUM_ROWS = 600_000


@pytest.fixture
def one_key(spark):
    """Yield single-key rows one second apart, with AQE coalescing off to mimic large shuffles."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield spark.range(NUM_ROWS).selectExpr(
        "id", "'oak' site", "'item' page", "1700000000000000 + id * 1000000 stamp_us"
    )
    spark.conf.unset(config_key)


def assert_correct_without_skew(result_df, expected_count: int, predicate: str) -> None:
    per_partition_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr(predicate))
    )
    counts = [count for _, count in per_partition_df.collect()]
    assert sum(counts) == expected_count
    assert max(counts) < expected_count / 3


def test_running_totals_avoid_skew(one_key):
    totals_df = with_running_aggregates(
        one_key, ["site"], ["id"], sums={"earlier": F.lit(1)}
    )
    assert_correct_without_skew(totals_df, NUM_ROWS, "earlier = id")


def test_sessionization_avoids_skew_for_single_long_session(one_key):
    spans_df = one_key.selectExpr("site", "stamp_us first_us", "stamp_us last_us")
    sessions_df = label_sessions(spans_df, ["site"], SESSION_GAP)
    assert_correct_without_skew(
        sessions_df, NUM_ROWS, f"ended_us - started_us = {(NUM_ROWS - 1) * 10**6}"
    )


def test_response_matching_avoids_skew(one_key):
    traffic_df = one_key.selectExpr(
        *("*", "'t' topic", "0 partition_no", "id msg_offset"),
        *("id % 2 = 0 is_request", "200 status_code", "'INFO' log_level"),
    )
    assert_correct_without_skew(
        match_next_response(traffic_df),
        NUM_ROWS // 2,
        "response_offset = msg_offset + 1",
    )


def test_pairing_avoids_skew_with_persistent_backlog(one_key):
    counts_df = one_key.selectExpr("*", "1L requests", "bigint(id >= 7) responses")
    assert_correct_without_skew(
        pair_delays(counts_df), NUM_ROWS - 7, "delay_us = 7000000"
    )

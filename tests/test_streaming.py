"""Tests for streaming jobs across micro-batches, late messages, restarts and replays."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from logtimeline.functions.clock import to_micros
from logtimeline.functions.messages import ALLOWED_DELAY, SERIES
from logtimeline.queries import streams
from logtimeline.sources.archive import SCHEMAS
from logtimeline.sources.topic_store import MESSAGE_SCHEMA, TopicStore
from logtimeline.streaming import mirror
from logtimeline.streaming.alerts import FailureAlertsJob
from logtimeline.streaming.clients import LastSeenJob
from logtimeline.streaming.closed_files import ClosedFilesJob, stream_log_lines
from logtimeline.streaming.consumers import ConsumerGroupsJob
from logtimeline.streaming.counts import ChartFeedJob, CountsJob, read_counts
from logtimeline.streaming.error_links import ErrorLinksJob
from logtimeline.streaming.failure_rate import FailureRateJob
from logtimeline.streaming.mirror import DropRedeliveriesJob, build_stamp_range_filter
from logtimeline.streaming.sessions import UserSessionsJob
from logtimeline.workspace import materialize
from tests.builders import (
    NOON,
    at,
    make_df,
    make_messages,
    request,
    response,
    write_log,
)
from tests.comparison import rows, fetch_sql_rows


class StreamJobHarness:
    """Appends messages to a topic store and starts a new job instance on each run."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = str(folder / "job")
        self.store = TopicStore(spark, folder / "topics")
        self.sent = 0

    def send(self, *messages):
        self.store.append(make_messages(self.spark, messages, self.sent))
        self.sent += len(messages)

    def run(self, job_cls, *messages, crash=False, **job_kwargs):
        """Send the messages, run the job until it catches up, and return it.

        With `crash`, a first attempt fails after writing a batch but before the checkpoint commit.
        """
        self.send(*messages)
        if crash:

            class CrashingJob(job_cls):
                def write(self, batch_df, batch_id):
                    super().write(batch_df, batch_id)
                    raise OSError("lost power")

            with pytest.raises(Exception, match="lost power"):
                CrashingJob(self.spark, self.folder, **job_kwargs).catch_up(
                    self.store.stream()
                )
        job = job_cls(self.spark, self.folder, **job_kwargs)
        job.catch_up(self.store.stream())
        return job


@pytest.fixture
def feed(spark, tmp_path):
    return StreamJobHarness(spark, tmp_path)


def count_state_rows(job, **options) -> int:
    return job.spark.read.load(job.checkpoint, "statestore", **options).count()


def test_late_messages_increment_window_count_exactly_once(feed):
    feed.run(CountsJob, request(0), request(3600), crash=True)
    job = feed.run(CountsJob, (*request(1), at(9000)), response(1))
    assert rows(job.result(), "range_end", "n") == [(at(60), 2), (at(3660), 1)]


def test_read_counts_returns_snapshots_of_running_job(spark, feed):
    job = CountsJob(spark, feed.folder, NOON, name="live_counts")
    query = job.start(feed.store.stream(), every=timedelta(milliseconds=100))
    try:
        snapshots = [read_counts(spark, "live_counts")]
        for _ in range(2):
            feed.send(request(0))
            query.processAllAvailable()
            snapshots.append(read_counts(spark, "live_counts"))
    finally:
        query.stop()
    assert [rows(snapshot, "n") for snapshot in snapshots] == [[], [(1,)], [(2,)]]


def test_bounded_counts_evict_old_windows_and_ignore_future_timestamps(feed):
    future = (*request(90_000), at(3600))
    feed.run(CountsJob, request(0), request(3600), future, lateness=ALLOWED_DELAY)
    late = (*request(1), at(3600))
    on_time = (*request(3000), at(3600))
    job = feed.run(CountsJob, late, on_time, lateness=ALLOWED_DELAY)
    assert rows(job.result(), "range_end", "n") == [
        (at(60), 1),
        (at(3060), 1),
        (at(3660), 1),
    ]
    assert count_state_rows(job) == 2


def test_archive_bounded_counts_drop_only_late_messages(spark, archive):
    query = """
        SELECT topic, make_timestamp((epoch_s // 60 + 1) * 60000000),
            count(*) FILTER (punctual), count(*)
        FROM levelled_messages WHERE dated AND spared AND stamp_us <= arrived_us GROUP BY ALL"""
    count_rows = rows(streams.stream_counts_bounded_state(spark, archive))
    actual = {(topic, end): n for topic, end, n in count_rows}
    for topic, end, on_time_count, eligible_count in fetch_sql_rows(archive, query):
        assert on_time_count <= actual.pop((topic, end), 0) <= eligible_count
    assert not actual


def test_chart_is_replaced_after_each_batch(feed):
    def get_last_hour_rows(job):
        return rows(job.result().filter("preset = '1h'"), "range_end", "series", "n")

    assert get_last_hour_rows(feed.run(ChartFeedJob, request(0), as_of=NOON)) == [
        (at(60), "requests", 1),
        (at(60), "responses", 0),
    ]
    job = feed.run(ChartFeedJob, request(1), response(60, level="ERROR"), as_of=NOON)
    assert [n for *_, n in get_last_hour_rows(job)] == [2, 0, 0, 1]


def test_chart_window_advances_with_clock_while_stream_is_idle(feed):
    now = NOON
    job = feed.run(
        ChartFeedJob, request(0), request(60), request(-30 * 86_400), clock=lambda: now
    )
    now = at(3661)
    assert rows(job.result().filter("preset = '1h' AND n > 0"), "range_end") == [
        (at(120),)
    ]
    assert rows(job.view(), "preset", "requests") == [
        ("1d", 2),
        ("1h", 1),
        ("1m", 2),
        ("7d", 2),
    ]


def test_consumer_groups_receive_messages_exactly_once_and_advance_offsets(spark, feed):
    commits = [("back", "requests", 0, 9, at(0)), ("back", "requests", 0, 1, at(1))]
    commits += [("new", "requests", 5, 7, at(0)), ("other", "audit", 0, 0, at(0))]
    commits_df = make_df(spark, SCHEMAS["offset_commits"], commits)
    feed.run(ConsumerGroupsJob, request(0), request(0), commits=commits_df, crash=True)
    job = feed.run(ConsumerGroupsJob, request(0), commits=commits_df)
    delivered = rows(job.result(), "group_name", "msg_offset")
    assert delivered == [("back", 1), ("back", 2), ("new", 0), ("new", 1), ("new", 2)]
    positions = rows(job.positions.read(), "group_name", "partition_no", "next_offset")
    assert positions == [("back", 0, 3), ("new", 0, 3), ("new", 5, 7), ("other", 0, 0)]


def test_failure_rates_aggregate_across_batches(feed):
    feed.run(FailureRateJob, request(0), response(60), crash=True)
    job = feed.run(FailureRateJob, (*response(61, level="ERROR"), at(90_000)))
    assert rows(job.result(), "window_end", "requests", "failure_rate") == [
        (at(60), 1, None),
        *((at(end), 1, 0.5) for end in range(120, 360, 60)),
        (at(360), 0, 0.5),
    ]


def test_late_request_does_not_overwrite_newer_client_state(feed):
    feed.run(LastSeenJob, request(10, "new", 503), crash=True)
    job = feed.run(LastSeenJob, (*request(0, "old", user="ann"), at(90_000)))
    assert rows(job.result()) == [
        ("", "192.0.2.1", at(0), at(10), 2, "new", 503, "ann")
    ]


def test_deduplicates_across_restarts(feed):
    null_message = ("audit", None, NOON)
    empty_message = ("audit", "", NOON)
    feed.run(DropRedeliveriesJob, request(0), request(0), null_message, crash=True)
    job = feed.run(
        DropRedeliveriesJob, (*request(0), at(10**7)), null_message, empty_message
    )
    assert rows(job.result(), "payload") == [(None,), (b"",), (request(0)[1].encode(),)]


def test_deduplication_pushes_down_timestamp_ranges_for_small_batch(
    spark, feed, capsys
):
    newest_first = [("audit", "x", at(second)) for second in range(40_000, 0, -10)]
    store = feed.run(DropRedeliveriesJob, *newest_first).topics
    timestamps = [row.stamp_us for row in store.read().collect()]
    assert timestamps == sorted(timestamps)

    batch_df = make_messages(
        spark, [("audit", "x", at(second)) for second in (10, 30, 100, 20_000, 39_000)]
    )
    filtered_df = store.read().filter(build_stamp_range_filter(batch_df, max_ranges=3))
    expected = [*range(10, 101, 10), 20_000, 39_000]
    assert rows(filtered_df, "stamp_us") == [
        (to_micros(at(second)),) for second in expected
    ]
    filtered_df.explain("formatted")
    assert f"LessThanOrEqual(stamp_us,{to_micros(at(100))})" in capsys.readouterr().out


def test_deduplication_materializes_only_messages_from_stored_days(feed, monkeypatch):
    materialized = []

    def materialize_spy(candidates_df):
        materialized.append(rows(candidates_df, "payload"))
        return materialize(candidates_df)

    monkeypatch.setattr(mirror, "materialize", materialize_spy)
    duplicate = ("audit", "copy", NOON)
    next_day = ("audit", "next day", at(86_400))
    feed.run(DropRedeliveriesJob, duplicate)
    job = feed.run(
        DropRedeliveriesJob, duplicate, ("audit", "late", NOON), next_day, next_day
    )
    assert materialized == [[(b"copy",), (b"late",)]]
    assert rows(job.result(), "payload") == [(b"copy",), (b"late",), (b"next day",)]


def test_deduplication_prunes_files_for_days_not_in_batch(feed):
    first, middle, last = (("audit", "x", at(day * 86_400)) for day in range(3))
    store = feed.run(DropRedeliveriesJob, first, middle, last).topics
    # Deliberately corrupt the middle day's file so that any read of it fails.
    sorted(Path(store.folder.path).rglob("*.parquet"))[1].write_text("not Parquet")
    feed.run(DropRedeliveriesJob, first, last, ("audit", "y", NOON))
    appended_df = store.spark.read.parquet(
        f"{store.folder.path}/table_version=0000000002"
    )
    assert rows(appended_df, "payload") == [(b"y",)]


def test_deduplicates_edge_case_messages_on_new_and_stored_days(spark, feed):
    timestamps = (-(2**62), -1, 0, to_micros(NOON), 2**63 - 1)
    payloads = (None, b"", b" ")
    edge_cases = [
        ("audit", 0, 7, payload, ts, NOON) for payload in payloads for ts in timestamps
    ]
    for batch in (edge_cases[:2] * 2, edge_cases * 2, [], edge_cases):
        feed.store.append(make_df(spark, MESSAGE_SCHEMA, batch))
        job = feed.run(DropRedeliveriesJob)
    assert rows(job.result()) == edge_cases


def test_archive_deduplication_keeps_one_row_per_distinct_message(spark, archive):
    query = (
        "SELECT topic, partition_no, msg_offset, stamp_us, payload FROM topic_messages"
    )
    dedup_keys = {row[:3]: (row[0], *row[3:]) for row in fetch_sql_rows(archive, query)}
    result_df = streams.stream_drop_redeliveries(spark, archive)
    retained_positions = rows(result_df, "topic", "partition_no", "msg_offset")
    assert Counter(dedup_keys[position] for position in retained_positions) == Counter(
        set(dedup_keys.values())
    )


def test_unmatched_errors_are_buffered_until_watermark_passes(feed):
    feed.run(ErrorLinksJob, response(10, level="ERROR"), request(5, "alone", 500))
    job = feed.run(ErrorLinksJob, (*request(0, status=500), at(600)), crash=True)
    expected = [("alone", None), ("item", 10**7)]
    assert rows(job.result(), "page") == [("item",)]

    job = feed.run(
        ErrorLinksJob, request(700, "next", 500), ("audit", "unrelated", at(701))
    )
    assert rows(job.result(), "page", "delay_us") == expected
    assert (
        count_state_rows(job, joinSide="left"),
        count_state_rows(job, joinSide="right"),
    ) == (1, 0)

    for _ in range(2):
        job.settle()
    assert rows(job.links.read(), "page", "delay_us") == [*expected, ("next", None)]


def test_both_sides_of_the_join_share_one_read_and_one_shuffle(spark, feed, capsys):
    feed.send(request(9, status=500), request(10), response(11, level="ERROR"))
    job = ErrorLinksJob(spark, feed.folder)
    query = job.start(feed.store.stream())
    query.awaitTermination()
    assert rows(job.result(), "page", "delay_us") == [("item", 2 * 10**6)]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    query.explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1


def test_error_join_matches_duplicates_and_ignores_false_positives(spark, feed):
    error = request(0, "", 500)
    failure = response(1, "index", "ERROR")
    feed.store.append(make_messages(spark, [error, failure]))
    # The malformed and misrouted lines are synthetic test data.
    non_matching = [
        (topic, text, NOON)
        for topic in SERIES
        for text in (None, "", '" 500', "[ERROR]")
    ]
    non_matching += [
        ("responses", *error[1:]),
        ("requests", *failure[1:]),
        (None, *failure[1:]),
    ]
    non_matching += [
        ("oak-responses", *failure[1:]),
        request(0, "[ERROR]"),
        response(1, "[ERROR]"),
    ]
    links_df = feed.run(ErrorLinksJob, error, failure, *non_matching).settle()
    assert (
        rows(links_df, "msg_offset", "page", "failure_offset") == [(0, "index", 1)] * 4
    )


def test_unrelated_traffic_flushes_unmatched_error(feed):
    job = feed.run(
        ErrorLinksJob, request(0, status=500), ("audit", "unrelated", at(700))
    )
    assert rows(job.links.read(), "page", "delay_us") == [("item", None)]


def test_unrelated_traffic_closes_a_session(feed):
    job = feed.run(
        UserSessionsJob, request(0, user="ann"), ("audit", "unrelated", at(2400))
    )
    assert job.closed.read().isEmpty()
    job = feed.run(UserSessionsJob, ("audit", "unrelated", at(2401)))
    assert (
        rows(job.closed.read(), "user_name") == [("ann",)] and job.open.read().isEmpty()
    )


def test_alert_is_raised_when_application_fails_then_stops_logging(feed):
    assert (
        feed.run(FailureAlertsJob, *[response(0, level="ERROR")] * 9).result().isEmpty()
    )
    job = feed.run(FailureAlertsJob, request(900, status=503), crash=True)
    assert rows(job.result()) == [("", at(300), None, 9, 9)]
    job = feed.run(FailureAlertsJob, request(1200, status=503))
    assert rows(job.result()) == [("", at(300), at(600), 9, 9)]
    assert rows(job.windows.read(), "site") == [(None,)]


def test_out_of_order_request_merges_two_open_sessions(feed):
    def get_session_rows(df):
        return rows(df, "started_at", "ended_at", "requests", "addresses")

    job = feed.run(UserSessionsJob, request(0, user="ann"), request(2400, user="ann"))
    assert job.result().count() == 2 and job.closed.read().isEmpty()

    out_of_order = (*request(1800, user="ann", address="192.0.2.2"), at(2400))
    job = feed.run(UserSessionsJob, out_of_order, request(9000, user="bo"), crash=True)
    assert get_session_rows(job.closed.read()) == [(at(0), at(2400), 3, 2)]
    assert rows(job.open.read(), "user_name") == [("bo",)]


def test_alert_is_raised_once_and_then_cleared(feed):
    def make_window_responses(window_index, n_errors, n_info):
        levels = ["ERROR"] * n_errors + ["INFO"] * n_info
        return [response(300 * window_index, level=level) for level in levels]

    job = feed.run(
        FailureAlertsJob,
        *make_window_responses(0, 5, 20),
        *make_window_responses(1, 1, 8),
        *make_window_responses(3, 0, 1),
    )
    assert rows(job.result()) == [("", at(300), None, 5, 5)]

    delayed = [(*message, at(1000)) for message in make_window_responses(2, 9, 0)]
    job = feed.run(FailureAlertsJob, *delayed, *make_window_responses(9, 0, 1))
    assert rows(job.result()) == [("", at(300), at(1200), 15, 9)]
    assert rows(job.settle(at(1199))) == [("", at(300), None, 15, 9)]


def test_closed_files_are_read_once_regardless_of_event_time(spark, tmp_path):
    dirs_df = make_df(
        spark,
        SCHEMAS["log_dirs"],
        [(7, "host", "/logs", "responses", "Etc/GMT-1", None)],
    )
    landing_dir = tmp_path / "landing"

    def write_and_ingest(name, *lines):
        write_log(landing_dir / name, lines, NOON)
        job = ClosedFilesJob(spark, str(tmp_path / "job"), dirs_df)
        job.catch_up(stream_log_lines(spark, str(landing_dir)))
        return job

    write_log(landing_dir / "8@stray.log.1", [response(0)[1]], NOON)
    write_and_ingest(
        "7@a.log.1", response(3600)[1], response(3600)[1], response(7200)[1], "# closed"
    )
    job = write_and_ingest("later/7@a.log.2", response(3601)[1])
    assert rows(job.result(), "range_end", "n", "files") == [
        (at(60), 3, 2),
        (at(3660), 1, 1),
    ]
    assert rows(job.rejects.read(), "reason") == [("no_date",), ("unrouted",)]

"""Ingestion tests against real directories, covering file appends and log rotation."""

from random import Random

import pytest

from logtimeline.functions.clock import to_micros
from logtimeline.plans.files_to_chart import chart_log_folders
from logtimeline.plans.follow import LogTailer
from logtimeline.plans.ingest import IngestJob, ingest_logs
from logtimeline.sources.log_folders import (
    open_log_folders,
    read_log_lines,
    route_table,
)
from logtimeline.sources.tables import Table
from logtimeline.sources.topic_store import TopicStore
from logtimeline.sources.topics import read_topic
from tests.builders import at, request, response, write_log
from tests.comparison import rows


def lines(*seconds):
    return [response(second)[1] for second in seconds]


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "app logs").mkdir()
    return tmp_path / "app logs"


@pytest.fixture
def ingest(spark, logs, tmp_path):
    """Return a factory that builds an IngestJob from the directory listing at call time."""

    def make_job(**options):
        source = open_log_folders(route_table(spark, {logs: "responses"}))
        return IngestJob(source, str(tmp_path / "state"), **options)

    return make_job


def read_published_messages(job):
    messages = rows(job.topics.read(), "run_no", "seq", "stamp_us")
    return [
        (run_no, (timestamp_us - to_micros(at(0))) // 10**6)
        for run_no, _, timestamp_us in messages
    ]


def read_publish_marks(job):
    return [
        watermark_s - to_micros(at(0)) / 1e6
        for watermark_s, in rows(job.marks.read(), "mark_s")
    ]


def test_each_line_is_published_once_across_reruns_and_rotation(ingest, logs):
    write_log(logs / "a.log.1", ["# opened", *lines(2, 1)], at(2))
    write_log(logs / "a.log", [*lines(3, 3), "\tat shop.cart"], at(3))
    report_df = ingest().run()
    assert rows(report_df, "files_read", "published", "rejected") == [(2, 4, 2)]

    rerun = ingest()
    assert rows(rerun.run(), "files_read", "published", "rejected") == [(1, 0, 1)]
    assert rows(rerun.rejects.read(), "line_text") == [("# opened",), ("at shop.cart",)]
    assert read_publish_marks(rerun) == [3]

    write_log(logs / "a.log", lines(3, 4), at(4), mode="a")
    (logs / "a.log.1").rename(logs / "a.log.2")
    (logs / "a.log").rename(logs / "a.log.1")
    write_log(logs / "a.log", lines(5), at(5))
    ingest().run()
    assert read_published_messages(rerun) == [
        (1, 2),
        (1, 1),
        (1, 3),
        (1, 3),
        (3, 4),
        (3, 5),
    ]
    assert rows(rerun.rejects.read(), "line_text") == [("# opened",), ("at shop.cart",)]


def test_partial_line_is_published_once_after_completion(ingest, logs):
    first, second = lines(1, 5)
    for content in (f"{first}\n{second[:24]}", f"{first}\n{second}\n"):
        (logs / "a.log").write_text(content)
        job = ingest()
        job.run()
    assert rows(job.topics.read(), "payload") == [(first.encode(),), (second.encode(),)]


def test_warns_when_changed_files_are_skipped(spark, logs, tmp_path):
    for i in range(5):
        write_log(logs / f"a.log.{i}", lines(i), at(9))
    with pytest.warns(UserWarning, match="2 changed log file"):
        ingest_logs(spark, {logs: "responses"}, str(tmp_path / "state"))


def test_interrupted_run_recovers_without_losing_appended_lines(ingest, logs):
    write_log(logs / "a.log", lines(1), at(1))
    ingest().publish()
    write_log(logs / "a.log", lines(2), at(2), mode="a")
    job = ingest()
    job.run(idle_mark=at(99))
    assert read_publish_marks(job) == [1]
    job.run()
    assert read_published_messages(job) == [(1, 1), (2, 2)]


def test_failed_write_does_not_advance_watermark(ingest, logs, monkeypatch):
    def fail_append(*_):
        raise OSError("disk full")

    write_log(logs / "a.log", lines(1), at(1))
    monkeypatch.setattr(TopicStore, "append", fail_append)
    job = ingest()
    with pytest.raises(OSError, match="disk full"):
        job.run(idle_mark=at(99))
    assert read_publish_marks(job) == []


def test_idle_watermark_advances_without_affecting_other_watermarks(spark, ingest):
    job = ingest()
    job.marks.upsert(
        spark.sql(f"SELECT 'elsewhere' dir_id, {to_micros(at(7)) / 1e6}D mark_s")
    )
    job.run(idle_mark=at(99.5))
    assert read_publish_marks(job) == [7, 99.5]


@pytest.mark.parametrize("limit, expected", [(3, {1, 2, 3}), (None, {1, 2, 3, 4})])
def test_selects_files_by_name(spark, ingest, logs, tmp_path, limit, expected):
    names = [
        "_early log",
        "a.log.1",
        "a.log.10",
        "a.log.2",
        ".a.log",
        "A.LOG",
        "logs/b.log",
    ]
    for second, name in enumerate(names, 1):
        write_log(logs / name, lines(second), at(second))
    job = ingest(files_per_run=limit, forward_to=str(tmp_path / "copy"))
    job.run()
    assert {second for _, second in read_published_messages(job)} == expected
    assert read_topic(spark, str(tmp_path / "copy")).count() == len(expected)


def test_missing_directory_fails_before_any_write(spark, logs, tmp_path):
    with pytest.raises(NotADirectoryError, match="gone"):
        ingest_logs(
            spark, {logs: "responses", tmp_path / "gone": "x"}, str(tmp_path / "state")
        )
    assert not (tmp_path / "state").exists()


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_line_numbers_are_independent_of_split_size(spark, logs, split_bytes):
    rng = Random(split_bytes)
    # The invalid bytes are synthetic and simulate a corrupt file.
    chunks = [b"\n", b"\n", b"\r\n", b"word", "é😀".encode(), b"\xff", b"x" * 20]
    names = [f"{n}.log{suffix}" for n in range(30) for suffix in ("", ".1")]
    contents = {
        name: b"".join(rng.choices(chunks, k=n // 2)) for n, name in enumerate(names)
    }
    expected = []
    for name, content in contents.items():
        (logs / name).write_bytes(content)
        complete_content = (
            content if name.endswith(".1") else content[: content.rfind(b"\n") + 1]
        )
        texts = complete_content.decode(errors="replace").splitlines()
        expected += [
            (f"{logs}/{name}", line_no, text) for line_no, text in enumerate(texts, 1)
        ]
    source = open_log_folders(route_table(spark, {logs: "responses"}))
    assert rows(read_log_lines(source.entries, split_bytes)) == sorted(expected)


def test_run_fails_on_concurrent_log_rotation(ingest, logs):
    write_log(logs / "a.log", lines(1, 2), at(2))
    job = ingest()
    (logs / "a.log").rename(logs / "a.log.1")
    write_log(logs / "a.log", lines(3), at(3))
    with pytest.raises(Exception, match="rotated or cut"):
        job.run()
    assert read_publish_marks(job) == []


def test_chart_log_folders_updates_incrementally(spark, logs, tmp_path):
    routes = {tmp_path / "http": "requests", logs: "responses"}
    write_log(tmp_path / "http" / "access.log", [request(0)[1]], at(0))
    write_log(logs / "a.log", [*lines(1), response(2, level="ERROR")[1]], at(2))

    def build_chart():
        return rows(
            chart_log_folders(
                spark, routes, str(tmp_path / "state"), at(0), preset="1h"
            )
        )

    assert build_chart() == [(at(60), 1, 1)]
    write_log(
        tmp_path / "http" / "access.log", [request(9)[1], request(120)[1]], at(120), "a"
    )
    assert build_chart() == [(at(60), 2, 1), (at(120), 0, 0), (at(180), 1, 0)]


def read_follower_messages(tailer):
    messages = rows(tailer.topics.read(), "run_no", "stamp_us", "line_no")
    return [
        (run_no, (timestamp_us - to_micros(at(0))) // 10**6, line_no)
        for run_no, timestamp_us, line_no in messages
    ]


def test_tailer_ingests_lines_exactly_once_across_appends_and_rotation(
    spark, logs, tmp_path
):
    def run_tailer():
        tailer = LogTailer(spark, str(tmp_path / "state"))
        return tailer, rows(tailer.run({logs: "responses"}), "published", "rejected")

    write_log(logs / "a.log.1", ["# opened", *lines(7, 7)], at(7))
    (logs / "a.log").write_text(f"# opened\n{lines(7)[0]}\n{lines(1)[0][:25]}")
    assert run_tailer()[1] == [(3, 2)]

    (logs / "a.log.1").rename(logs / "a.log.2")
    write_log(logs / "a.log.1", ["# opened", *lines(7, 1)], at(8))
    write_log(logs / "a.log", ["# opened", *lines(9)], at(9))
    assert run_tailer()[1] == [(2, 1)]

    tailer, report_rows = run_tailer()
    assert report_rows == []
    assert read_follower_messages(tailer) == [
        (1, 7, 2),
        (1, 7, 2),
        (1, 7, 3),
        (2, 1, 3),
        (2, 9, 2),
    ]
    assert rows(tailer.rejects.read(), "run_no") == [(1,), (1,), (2,)]


@pytest.mark.parametrize("failing", ["topics", "progress"])
def test_tailer_recovers_without_data_loss_or_duplicates(
    spark, logs, tmp_path, monkeypatch, failing
):
    def commit_or_fail(table, *args, original_commit=Table._commit, **kwargs):
        if table.folder.path.endswith(f"/{failing}"):
            raise OSError("lost power")
        return original_commit(table, *args, **kwargs)

    tailer = LogTailer(spark, str(tmp_path / "state"))
    write_log(logs / "a.log", ["# opened", *lines(1)], at(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost power"):
        patch.setattr(Table, "_commit", commit_or_fail)
        tailer.run({logs: "responses"})
    write_log(logs / "a.log", lines(2), at(2), mode="a")
    (logs / "a.log").rename(logs / "a.log.1")
    tailer.run({logs: "responses"})
    assert [message[1:] for message in read_follower_messages(tailer)] == [
        (1, 2),
        (2, 3),
    ]
    assert tailer.rejects.read().count() == 1


def test_file_pattern_and_month_names_are_configurable(spark, logs, tmp_path):
    write_log(
        logs / "web.txt", [request(0)[1].replace("Mar", "III"), request(1)[1]], at(1)
    )
    write_log(logs / "web.txt.log", [request(2)[1]], at(2))
    routes_df = route_table(
        spark, {logs: "requests"}, language="I II III IV V VI VII VIII IX X XI XII"
    )
    tailer = LogTailer(spark, str(tmp_path / "state"))
    tailer.run(open_log_folders(routes_df, pattern="*.txt"))
    assert read_follower_messages(tailer) == [(1, 0, 1), (1, 1, 2)]

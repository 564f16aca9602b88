"""Tests for batch job outputs (tables, quarantined records and files), including reruns."""

import pytest
from pyspark.sql import functions as F

from logtimeline.functions.levels import LevelRule
from logtimeline.plans import exports, file_tables, loading, maintenance
from logtimeline.plans.host_logs import write_host_logs
from logtimeline.plans.inspection import preview_topics
from logtimeline.plans.json_fields import load_json_fields
from logtimeline.plans.publishing import publish_calls
from logtimeline.sources.archive import SCHEMAS, read_logs, read_messages, read_table
from logtimeline.sources.tables import BatchId, ValidatedTable, Table, TextTable
from logtimeline.sources.topic_store import TopicStore
from logtimeline.sources.topics import read_topic
from tests.builders import (
    at,
    make_df,
    make_log_source,
    make_messages,
    request,
    response,
)
from tests.comparison import rows, fetch_sql_rows


def test_backfill_row_counts_match_source_after_rerun(spark, data_dir, tmp_path):
    archive = str(data_dir / "sf0.001")
    for _ in range(2):
        events_df = file_tables.backfill_events(
            read_logs(spark, archive), str(tmp_path)
        )
    rejected_df = Table(spark, tmp_path / "rejects").read()
    assert fetch_sql_rows(archive, "SELECT count(*) FROM file_lines") == [
        (events_df.count() + rejected_df.count(),)
    ]
    assert all(
        "/topic=" in file and "/log_day=" in file for file in events_df.inputFiles()
    )


@pytest.mark.parametrize(
    "load, series",
    [
        (file_tables.load_access_logs, "requests"),
        (file_tables.load_app_logs, "responses"),
    ],
)
def test_each_line_is_loaded_or_quarantined(spark, archive, tmp_path, load, series):
    loaded_df = load(read_logs(spark, archive), str(tmp_path))
    rejected_df = ValidatedTable(spark, tmp_path / series).rejected()
    query = f"SELECT file_id, line_no FROM file_lines WHERE series = '{series}'"
    assert rows(
        loaded_df.unionByName(rejected_df, True), "file_id", "line_no"
    ) == fetch_sql_rows(archive, query)


def test_exported_lines_are_partitioned_by_day(spark, archive, tmp_path):
    records_df = read_table(spark, archive, "response_records")
    lines = rows(
        exports.write_app_logs(records_df, str(tmp_path)), "log_day", "line_text"
    )
    written = [
        (file.parent.name, line)
        for file in tmp_path.glob("logs/*/*.txt")
        for line in file.read_text("utf-8").split("\n")[:-1]
    ]
    assert sorted(written) == [(f"log_day={day}", line) for day, line in lines]
    rejected_df = Table(spark, tmp_path / "rejects").read()
    assert len(lines) + rejected_df.count() == records_df.distinct().count()
    with pytest.raises(Exception, match="already exists"):
        exports.write_app_logs(records_df, str(tmp_path))


def test_export_reads_each_record_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def make_uri_and_count_read(record_id):
        read_count.add(1)
        return "/item" if record_id % 2 else "item"

    uri = F.udf(make_uri_and_count_read, "string").asNondeterministic()("id")
    records_df = spark.range(10).select(
        F.col("id").alias("record_id"),
        F.timestamp_seconds("id").alias("logged_at"),
        F.lit("INFO").alias("log_level"),
        uri.alias("uri"),
    )
    lines_df = exports.write_app_logs(records_df, str(tmp_path))
    assert rows(lines_df, "record_id") == [(n,) for n in (1, 3, 5, 7, 9)]
    rejected_rows = rows(
        Table(spark, tmp_path / "rejects").read(), "record_id", "uri", "reason"
    )
    assert rejected_rows == [(n, "item", "relative_uri") for n in (0, 2, 4, 6, 8)]
    assert read_count.value == 10


def test_invalid_calls_and_entries_are_quarantined(spark, tmp_path):
    entry = ("text", None)
    input_rows = [
        (1, "audit", -1.0000019, [None, entry, (None, None)]),
        (2, None, 1.0, [entry]),
        (3, "audit", float("nan"), [entry]),
        (4, "audit", 1e300, [entry]),
    ]
    calls_df = make_df(spark, SCHEMAS["producer_calls"], input_rows)
    location = str(tmp_path / "topics")
    rejects_table = Table(spark, tmp_path / "rejects")
    for _ in range(2):
        publish_calls(calls_df, location, rejects_table, BatchId("retried"))
    assert rows(read_topic(spark, location), "payload", "stamp_us") == [
        (b"text", -1_000_001)
    ]
    assert rows(rejects_table.read(), "call_id", "entry_no", "reason") == [
        (1, 0, "empty_entry"),
        (1, 2, "empty_entry"),
        (2, None, "no_topic"),
        (3, None, "bad_time"),
        (4, None, "bad_time"),
    ]


def test_timestamp_repair_is_idempotent(spark, archive, tmp_path):
    original_df = read_messages(spark, archive)
    repaired_store = TopicStore(spark, tmp_path / "once")
    assert not maintenance.repair_times(original_df, repaired_store).isEmpty()
    unchanged_cols = ("topic", "partition_no", "msg_offset", "payload", "arrived_at")
    assert rows(repaired_store.read(), *unchanged_cols) == rows(
        original_df, *unchanged_cols
    )
    assert maintenance.repair_times(
        repaired_store.read(), TopicStore(spark, tmp_path / "twice")
    ).isEmpty()


def test_invalid_messages_are_quarantined_with_raw_payload(spark, tmp_path):
    messages = [request(0), ("requests", "cut", at(0)), ("audit", "x", at(1), at(0))]
    report_df = maintenance.validate_messages(
        make_messages(spark, messages), str(tmp_path)
    )
    assert rows(report_df, "verdict", "day_share") == [
        ("future_stamp", 1.0),
        ("malformed", 0.5),
        ("ok", 0.5),
    ]
    quarantined = rows(
        Table(spark, tmp_path / "quarantine").read(), "payload", "verdict"
    )
    assert quarantined == [(b"cut", "malformed"), (b"x", "future_stamp")]


def test_overlapping_loads_deduplicate_messages(spark, tmp_path):
    messages = [
        request(0),
        ("requests", None, at(0)),
        request(86_400),
        (*request(5), at(90_000)),
    ]
    loading.load_requests(make_messages(spark, messages[:3]), str(tmp_path))
    loaded_df = loading.load_requests(
        make_messages(spark, messages[1:], first_offset=1), str(tmp_path)
    )
    days = [
        (offset, day.day) for offset, day in rows(loaded_df, "msg_offset", "log_day")
    ]
    assert days == [(0, 15), (2, 16), (3, 15)]
    assert rows(Table(spark, tmp_path / "quarantine").read(), "msg_offset") == [(1,)]


def test_preview_applies_topic_filter_limit_and_level_rule(spark):
    messages_df = make_messages(
        spark, [request(0), response(0, level="ERROR"), response(1), response(2)]
    )
    preview_df = preview_topics(
        messages_df, "responses", n=2, rule=LevelRule(("[ERROR]",), position=2)
    )
    assert rows(preview_df, "log_level", "accepted") == [
        ("[ERROR]", True),
        ("[INFO]", False),
    ]
    with pytest.raises(LookupError):
        preview_topics(messages_df, ["response"])


def test_flattens_json_and_quarantines_malformed_records(spark, tmp_path):
    record = (
        r' {"a": 1, "A": {"x/~": [true, null, "é\n\ud800", {}]}, "a": -2.5e1, "": []}'
        + "\xa0"
    )
    # Each synthetic record violates one JSON syntax rule.
    malformed = [
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1,}',
    ]
    messages = [
        ("audit", text, at(0))
        for text in [record, *malformed, "[1]", "x {}", "{}", None]
    ]
    fields_df = load_json_fields(make_messages(spark, messages), str(tmp_path))
    assert rows(fields_df, "field_path", "json_type", "text_value", "number_value") == [
        ("/A/x~1~0/0", "boolean", "true", None),
        ("/A/x~1~0/1", "null", None, None),
        ("/A/x~1~0/2", "string", "é\n�", None),
        ("/a", "number", None, -25.0),
    ]
    quarantined = rows(
        ValidatedTable(spark, tmp_path).rejected(), "msg_offset", "payload"
    )
    assert [payload.decode() for _, payload in quarantined] == malformed


def test_host_logs_merge_in_time_order_with_stack_traces_attached(spark, tmp_path):
    late = response(9)[1]
    early = response(1, level="ERROR")[1]
    middle = request(5)[1].replace("Mar", "Mär")
    source = make_log_source(
        spark,
        dirs=[
            (1, "oak", "/app", "responses", None, None),
            (2, "oak", "/web", "requests", None, "de"),
        ],
        files=[
            (1, "a.log", ["# opened", late, early, "\tat shop.cart"]),
            (2, "b.log", [middle]),
        ],
    )
    for _ in range(2):
        merged = rows(write_host_logs(source, str(tmp_path)), "seq", "line_text")
    expected = ["# opened", early, "\tat shop.cart", middle, late]
    assert merged == list(enumerate(expected, 1))
    assert TextTable(spark, tmp_path / "logs").read().count() == len(expected)
    files = sorted(tmp_path.glob("logs/*2/host_name=oak/*.txt"))
    assert "".join(file.read_text("utf-8") for file in files).splitlines() == expected

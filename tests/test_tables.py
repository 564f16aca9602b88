"""Tests for tables, topic stores and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from logtimeline.functions.clock import DAY
from logtimeline.plans.maintenance import maintain_store
from logtimeline.sources.tables import BatchId, KeyedTable, Table
from logtimeline.sources.topic_store import TopicStore
from logtimeline.sources.topics import read_topic, write_topic
from logtimeline.streaming.mirror import MirrorJob
from logtimeline.workspace import (
    delete_materialized,
    materialize,
    scratch_path,
    scratch_scope,
)
from tests.builders import NOON, at, make_df, make_messages
from tests.comparison import rows

PAIRS_SCHEMA = "name string, n bigint"


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def mirror_and_collect_offsets(store: TopicStore, job_dir: Path) -> list[int]:
    """Run the mirror job in `job_dir` until it catches up and return all mirrored offsets."""
    job = MirrorJob(store.spark, str(job_dir))
    with store.reading(job.checkpoint) as stream:
        job.catch_up(stream)
    return [offset for offset, in rows(job.result(), "msg_offset")]


def test_batch_append_is_idempotent_across_instances(spark, tmp_path):
    df = make_df(spark, PAIRS_SCHEMA, [("a", 1)])
    assert Table(spark, tmp_path).append(df, BatchId("feed", 1))
    table = Table(spark, tmp_path)
    assert not table.append(df, BatchId("feed", 1))
    assert not table.append(df, BatchId("feed", 0))
    assert table.append(df, BatchId("other feed", 0))
    assert table.read().count() == 2


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = Table(spark, tmp_path, "id bigint")
    failing_df = spark.range(0, 100, 1, 4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, BatchId("feed"))
    assert table.read().isEmpty()
    assert table.append(spark.range(3), BatchId("feed"))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_concurrent_write_is_detected(spark, tmp_path):
    class ConflictingTable(Table):
        def _arrange(self, df):
            Table(spark, tmp_path).append(spark.range(1))
            return df

    with pytest.raises(OSError, match="Another writer"):
        ConflictingTable(spark, tmp_path).append(spark.range(5))
    assert Table(spark, tmp_path).read().count() == 1


def test_read_returns_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert (rows(snapshot_df), rows(table.read())) == ([(0,)], [(5,), (6,)])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_df(spark, "name string", [("a",)]))
    table.append(make_df(spark, PAIRS_SCHEMA, [("b", 1)]))
    assert rows(table.read()) == [("a", None), ("b", 1)]
    with pytest.raises(TypeError):
        table.append(make_df(spark, "n string", [("1",)]))


def test_insert_new_skips_existing_keys_without_rewriting_files(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by=["n"])
    table.insert_new(make_df(spark, PAIRS_SCHEMA, [("a", 1), ("b", 2)]), ["name"])
    files_before = list_data_files(tmp_path)
    table.insert_new(make_df(spark, PAIRS_SCHEMA, [("b", 2), ("c", 2)]), ["name"])
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 2)]
    assert files_before < list_data_files(tmp_path)


@pytest.mark.parametrize("combine, expected", [(None, 6), ({"n": F.sum}, 21)])
def test_upserts_merge_by_key_and_compact(spark, tmp_path, combine, expected):
    table = KeyedTable(spark, tmp_path, PAIRS_SCHEMA, ["name"], combine, max_parts=2)
    table.upsert(make_df(spark, PAIRS_SCHEMA, [("untouched", 9)]), BatchId("first"))
    for batch_no in range(1, 7):
        table.upsert(
            make_df(spark, PAIRS_SCHEMA, [("a", batch_no)]), BatchId("feed", batch_no)
        )
    assert rows(table.read()) == [("a", expected), ("untouched", 9)]
    assert table.holds(BatchId("first"))
    assert len(list(tmp_path.iterdir())) <= 4


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, PAIRS_SCHEMA, ["name"], {"n": F.sum}, max_parts=8
    )
    table.upsert(spark.range(50_000).selectExpr("md5(string(id)) name", "1L n"))
    base_files = set(table.read().inputFiles())
    for batch_no in range(40):
        table.upsert(
            spark.sql(f"SELECT md5('{batch_no % 3}') name, 1L n"),
            BatchId("feed", batch_no),
        )
    assert base_files < set(table.read().inputFiles())
    assert len(table.read().inputFiles()) < len(base_files) + 8
    assert rows(table.read().agg(F.count("n"), F.sum("n"), F.max("n"))) == [
        (50_000, 50_040, 15)
    ]


def test_vacuum_removes_only_files_written_by_same_instance(spark, tmp_path):
    Table(spark, tmp_path).append(spark.range(1))
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.vacuum()
    assert table.obsolete_folders() == ["table_version=0000000001"]
    assert table.read().count() == 3


def test_write_topic_assigns_unique_increasing_offsets_per_partition(spark, tmp_path):
    for batch_no in range(2):
        duplicates_df = spark.range(500).selectExpr(
            "'requests' topic",
            "binary('same') payload",
            "0L stamp_us",
            f"{batch_no} wave",
        )
        write_topic(duplicates_df, str(tmp_path))
    stored_rows = rows(
        read_topic(spark, str(tmp_path)), "msg_offset", "partition_no", "wave"
    )
    assert len({row[:2] for row in stored_rows}) == 1000
    assert [batch_no for *_, batch_no in stored_rows] == [0] * 500 + [1] * 500


def test_read_topic_accepts_list_or_comma_separated_string(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_topic(spark, location)
    write_topic(make_messages(spark, [(topic, "x", NOON) for topic in "abc"]), location)
    for topics in (["a", "b"], "b, a,a"):
        assert rows(read_topic(spark, location, topics), "topic") == [("a",), ("b",)]
    with pytest.raises(LookupError, match="Unknown topics: A"):
        read_topic(spark, location, "a,A")


def test_expiry_deletes_files_and_streams_read_each_message_once(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "store")
    timestamps = [NOON - DAY, NOON, at(1), NOON + DAY]
    store.append(make_messages(spark, [("requests", "x", ts) for ts in timestamps]))
    assert mirror_and_collect_offsets(store, tmp_path / "early") == [0, 1, 2, 3]

    files_before = list_data_files(tmp_path / "store")
    assert store.expire(NOON)
    assert not store.expire(NOON)
    assert rows(store.read(), "msg_offset") == [(2,), (3,)]
    assert len(files_before & list_data_files(tmp_path / "store")) == 1

    store.append(make_messages(spark, [("requests", "x", at(2))], first_offset=4))
    assert mirror_and_collect_offsets(store, tmp_path / "early") == [0, 1, 2, 3, 4]
    assert mirror_and_collect_offsets(store, tmp_path / "late") == [2, 3, 4]


def test_lagging_stream_reads_each_retained_message_once_after_expiry(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "store")
    store.append(make_messages(spark, [("requests", "x", at(1))]))
    job = MirrorJob(spark, str(tmp_path / "lagging"))
    job.catch_up(store.stream(job.checkpoint))
    store.append(
        make_messages(spark, [("requests", "x", at(-1)), ("requests", "x", at(2))], 1)
    )

    first_report = maintain_store(store, NOON + 30 * DAY)
    assert first_report.freed_bytes == 0 < first_report.waiting_bytes
    assert [
        n for n in mirror_and_collect_offsets(store, tmp_path / "lagging") if n != 1
    ] == [0, 2]

    second_report = maintain_store(store, NOON + 30 * DAY)
    assert (second_report.freed_bytes, second_report.waiting_bytes) == (
        first_report.waiting_bytes,
        0,
    )
    assert len(list_data_files(tmp_path / "store")) == 1
    assert mirror_and_collect_offsets(store, tmp_path / "new") == [0, 2]


def test_stream_skips_expired_files_from_previous_run(spark, tmp_path):
    messages_df = make_messages(
        spark, [("requests", "x", at(second)) for second in (-90_000, 0, 1, 90_000)]
    )
    TopicStore(spark, tmp_path / "store").append(messages_df)
    store = TopicStore(spark, tmp_path / "store")
    store.expire(NOON)
    assert len(store.obsolete_folders()) == 2
    assert mirror_and_collect_offsets(store, tmp_path / "late") == [2, 3]


def test_compaction_preserves_batch_and_streaming_results(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "store")
    store.append(
        make_messages(spark, [("requests", "x", NOON - DAY), ("requests", "x", NOON)])
    )
    assert mirror_and_collect_offsets(store, tmp_path / "lagging") == [0, 1]
    store.append(make_messages(spark, [("requests", "x", NOON)], first_offset=2))
    assert store.compact(max_parts=1)
    assert not store.compact(max_parts=1)
    assert len(store.read().inputFiles()) == 2
    assert rows(store.read(), "msg_offset") == [(0,), (1,), (2,)]
    assert (
        mirror_and_collect_offsets(store, tmp_path / "lagging")
        == mirror_and_collect_offsets(store, tmp_path / "late")
        == [0, 1, 2]
    )


def test_restarted_stream_skips_files_rewritten_by_maintenance(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "store")
    job = MirrorJob(spark, str(tmp_path / "lagging"))
    store.append(make_messages(spark, [("requests", "x", at(-1))]))
    job.catch_up(store.stream(job.checkpoint))
    edge_cases_df = make_messages(
        spark, [("requests", None, at(1)), (None, "", NOON + DAY)], first_offset=1
    )
    for batch_df in (edge_cases_df, edge_cases_df.limit(0), edge_cases_df):
        store.append(batch_df)
    maintain_store(store, NOON + 30 * DAY, max_parts=1)

    query = job.start(store.stream(job.checkpoint))
    query.awaitTermination()
    assert rows(job.result().filter("msg_offset > 0")) == rows(
        edge_cases_df.union(edge_cases_df)
    )
    assert mirror_and_collect_offsets(store, tmp_path / "new") == [1, 1, 2, 2]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4


def test_stream_opened_before_compaction_has_no_duplicates(spark, tmp_path):
    store = TopicStore(spark, tmp_path / "store")
    job = MirrorJob(spark, str(tmp_path / "early"))
    for offset in range(2):
        store.append(make_messages(spark, [("requests", "x", NOON)], offset))
    stream = store.stream(job.checkpoint)
    assert store.compact(max_parts=1)
    job.catch_up(stream)
    assert rows(job.result(), "msg_offset") == [(0,), (1,)]


def test_maintenance_scans_for_expired_messages_once_per_run(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    store.append(
        make_messages(spark, [("requests", None, at(-1)), ("requests", "x", at(1))])
    )
    store.expired = Mock(wraps=store.expired)
    for expired_count in (1, 0):
        report = maintain_store(store, NOON + 30 * DAY)
        assert rows(report.partitions, "kept", "expired") == [(1, expired_count)]
        assert store.version() == 2
    assert store.expired.call_count == 2


def test_scratch_tables_persist_in_checkpoint_dir_until_deleted(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists()
    unscoped_file = get_first_input_file(unscoped_df)
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()
    delete_materialized(unscoped_df)
    assert not unscoped_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="a", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")

from collections import Counter

import pytest
import xxhash

from logtimeline.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import assert_passed_through, make_documents, make_edge_case_rows

NAMES = [f"s{number}" for number in range(20)]


def test_lookup_table_is_balanced_and_order_independent():
    lookup = build_lookup_table(NAMES, 1009)
    assert set(Counter(lookup).values()) == {50, 51}
    assert lookup == build_lookup_table(reversed(NAMES), 1009)


def test_slots_are_assigned_round_robin_by_preference():
    def get_preferred_slots(name):
        offset, stride = (xxhash.xxh64_intdigest(name, seed) for seed in (0, 1))
        return [(offset + i * (stride % 12 + 1)) % 13 for i in range(13)]

    expected = {}
    for name in ("abc" * 5)[:13]:
        expected[
            next(
                slot
                for slot in get_preferred_slots(name.encode())
                if slot not in expected
            )
        ] = name
    assert build_lookup_table("abc", 13) == [expected[slot] for slot in range(13)]


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(build_lookup_table({"big": 3, "small": 1, "tiny": 0.5}, 9001))
    assert slot_counts == pytest.approx(
        {"big": 6000, "small": 2000, "tiny": 1000}, abs=2
    )


def test_removing_a_shard_remaps_few_other_slots():
    before = build_lookup_table(NAMES)
    after = build_lookup_table(NAMES[1:])
    num_remapped = sum(old not in (new, NAMES[0]) for old, new in zip(before, after))
    assert num_remapped < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), ({"a": 0}, 7), ("ab", 9), (NAMES, 7), ("ab", 2_147_483_647)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_rows_are_assigned_to_shards_by_hash_slot(spark):
    def compute_slot(doc_id):
        if doc_id is None:
            return 42
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), 42)
        return int.from_bytes(digest, signed=True) % 101

    lookup = build_lookup_table(NAMES, 101)
    sharded_df = assign_shards(make_documents(spark, make_edge_case_rows()), lookup)
    expected = [
        (*row, compute_slot(row[0]), lookup[compute_slot(row[0])])
        for row in make_edge_case_rows()
    ]
    assert_same_rows(rows(sharded_df, "doc_id", "text", "slot", "shard"), expected)
    assert_passed_through(sharded_df, "slot")
    assert assign_shards(make_documents(spark, []), lookup).isEmpty()


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(500), build_lookup_table("abc", 101), key="id"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(stored_df, "id", "shard") == rows(sharded_df, "id", "shard")
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3

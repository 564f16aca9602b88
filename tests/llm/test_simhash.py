import random

import pytest

from logtimeline.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicate_groups,
)
from tests.comparison import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
)


def signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def make_hamming_predicate(max_distance):
    return lambda left, right: (left ^ right).bit_count() <= max_distance


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text, fingerprint) rows and a mapping from fingerprint to cluster."""
    texts = [apply_random_edits(generate_text(i % 5, 400), i, i % 4) for i in range(60)]
    texts += ["One  TWO\nthree", "one two three", "É", "é"]
    input_rows = [
        (*row, plain.fingerprint(row[1]))
        for row in [*enumerate(texts), *make_edge_case_rows()]
    ]
    return input_rows, plain.find_connected_components(
        {bits for _, _, bits in input_rows}, make_hamming_predicate(4)
    )


def get_canonical_doc_id(input_rows, cluster):
    return min(
        (doc_id for doc_id, _, bits in input_rows if bits in cluster), key=plain.rank
    )


def test_groups_match_brute_force_pairwise_comparison(spark, corpus):
    input_rows, clusters = corpus
    assert max(map(len, clusters.values())) > 3
    expected = [
        (id_, signed(bits), get_canonical_doc_id(input_rows, clusters[bits]))
        for id_, _, bits in input_rows
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, [row[:2] for row in input_rows])
    )
    assert_same_rows(rows(groups_df), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    input_rows, clusters = corpus
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [row[:2] for row in input_rows])
    )
    expected = [
        (get_canonical_doc_id(input_rows, cluster),)
        for cluster in set(map(frozenset, clusters.values()))
    ]
    assert_same_rows(rows(deduplicated_df, "doc_id"), expected)
    assert_passed_through(deduplicated_df)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 1024), (4, 3), (1, 5), (7, 8)]
)
def test_connected_components_are_exact_for_any_block_size(spark, distance, block_size):
    rng = random.Random(distance)
    fingerprints = {0, (1 << 64) - 1}
    for _ in range(8):
        variants = [rng.getrandbits(64)]
        bit_positions = rng.choice([range(64), range(22, 64), range(42)])
        for _ in range(50):
            flipped_bits = rng.sample(
                bit_positions, rng.choice([1, distance, distance, distance + 1])
            )
            variants.append(
                rng.choice(variants) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints.update(variants)
    clusters = plain.find_connected_components(
        fingerprints, make_hamming_predicate(distance)
    )
    roots = [
        (signed(value), min(map(signed, clusters[value]))) for value in fingerprints
    ]
    input_df = table(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints]
    )
    components_df = fingerprint_components(input_df, distance, block_size)
    assert rows(components_df) == sorted(
        (value, root) for value, root in roots if value != root
    )


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()

import math
import random

import numpy as np
import pytest

from logtimeline.llm.search import ImpactIndex, exact_top_k, quantize
from tests.comparison import rows
from tests.llm.corpora import table, with_clashing_columns


def reference_top_k(query_id, query, vectors, k):
    scored = [
        (-sum(x * y for x, y in zip(query, vector)), vec_id)
        for vec_id, vector in vectors
        if vec_id != query_id
    ]
    return [(vec_id, -score) for score, vec_id in sorted(scored)[:k]]


def search(spark, vectors, queries, **options):
    return exact_top_k(
        with_clashing_columns(table(spark, "vec_id long, vector array<long>", vectors)),
        with_clashing_columns(
            table(spark, "query_id long, vector array<long>", queries)
        ),
        **options,
    )


@pytest.mark.parametrize("largest", [0, 1, 30, 1000, 10**8])
def test_index_is_exact_across_impact_granularities(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (400, 12))
    ids = np.arange(400)[::-1]
    vector_rows = list(zip(ids.tolist(), vectors.tolist()))
    results = list(ImpactIndex(ids, vectors).search(ids[:30], vectors[:30], 3))
    assert sorted(query_index for query_index, _, _ in results) == list(range(30))
    for query_index, hit_ids, scores in results:
        assert list(zip(hit_ids, scores)) == reference_top_k(
            *vector_rows[query_index], vector_rows, 3
        )


def test_early_termination_skips_low_impact_postings():
    rng = np.random.default_rng(2)
    vectors = rng.integers(1, 3, (2000, 40)) + 100 * (rng.random((2000, 40)) < 0.1)
    index = ImpactIndex(np.arange(2000), vectors)
    query_ids = np.arange(20)
    vector_rows = list(enumerate(vectors.tolist()))
    for query_index, hit_ids, scores in index.search(query_ids, vectors[:20], 10):
        assert list(zip(hit_ids, scores)) == reference_top_k(
            *vector_rows[query_index], vector_rows, 10
        )
    assert index.postings_read < 0.5 * len(query_ids) * vectors.size


def test_raises_when_scores_overflow_64_bits():
    vectors = np.full((2, 2), 1 << 40)
    with pytest.raises(OverflowError):
        list(ImpactIndex(np.arange(2), vectors).search(np.arange(2), vectors, 1))


@pytest.mark.parametrize(("k", "shard_rows"), [(5, 40), (500, 8192)])
def test_top_k_matches_brute_force_search(spark, k, shard_rows):
    rng = random.Random(5)
    valid_rows = [(n, [rng.randint(-3, 3) for _ in range(6)]) for n in range(150)]
    valid_rows += [(n, [3] * 6) for n in range(150, 220)] + [
        (300, []),
        (305, [0] * 6),
        (310, [9] * 8),
    ]
    valid_rows.append((5, [1, 2]))
    input_rows = [
        *valid_rows,
        valid_rows[0],
        (400, None),
        (405, [1, None]),
        (None, [5] * 6),
    ]
    query_rows = [row for row in input_rows if (row[0] or 0) % 5 == 0]
    expected = [
        (query_id, rank, *hit)
        for query_id, query in valid_rows
        if query_id % 5 == 0
        for rank, hit in enumerate(
            reference_top_k(query_id, query, valid_rows, k), start=1
        )
    ]
    result_df = search(
        spark, input_rows, query_rows, k=k, shard_rows=shard_rows, block_queries=16
    )
    assert rows(result_df) == sorted(expected)


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    for vectors, queries in [
        ([], []),
        ([(1, [1])], []),
        ([], [(1, [1])]),
        ([(1, [])], [(1, [])]),
    ]:
        assert search(spark, vectors, queries).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.01, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = table(spark, "n long, x array<float>", list(enumerate(vectors)))
    results = rows(vectors_df.select("n", quantize("x")))
    assert [vector for _, vector in results] == [
        [32, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]

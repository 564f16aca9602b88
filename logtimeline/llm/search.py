"""Exact top-k search by inner product, over an impact-ordered index of integer vectors."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.llm.batches import ddl_to_arrow_schema, list_offsets
from logtimeline.workspace import materialize, repartition_for_parallelism

IMPACT_LEVELS = 127

_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
_QUERY_BATCH_SIZE = 256
# A query terminates early once the score bounds leave at most this multiple of k candidates.
_RESCORED_PER_HIT = 16
# Skip pruning while the residuals hold more than this fraction of the total squared norm.
_PRUNING_ENERGY_THRESHOLD = 0.01


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Map each component x to floor(scale * x). Return null unless all components are finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shard_rows: int = 8_192,
    block_queries: int = 2_048,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    A task indexes one shard of about `shard_rows` vectors and searches it for one block of about
    `block_queries` queries. Per-shard hits are then merged. These sizes do not affect the results.

    Args:
        vectors: `vec_id` and an integer array, `vector`. Other columns are ignored.
        queries: `query_id` and `vector`. Rows with the query's own id are excluded from its hits.

    Ties are broken by lowest id. Rows with a null id, vector or component are dropped, as are
    duplicate rows. Distinct vectors that share an id are separate candidates or queries. Short
    vectors are zero-padded. The result is empty if either input is empty. Scores that could exceed
    63 bits raise an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors = _prepare_vectors(vectors, "vec_id")
    queries = _prepare_vectors(queries, "query_id")
    n_shards = vectors.count() // shard_rows + 1
    n_blocks = queries.count() // block_queries + 1

    def group_by_tile(
        df: DataFrame,
        partition_column: str,
        n_partitions: int,
        replica_column: str,
        n_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_column, F.pmod("hash", F.lit(n_partitions)).cast("int")
        )
        replicated = partitioned.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return repartition_for_parallelism(replicated, "shard", "block").groupBy(
            "shard", "block"
        )

    arrow_schema = ddl_to_arrow_schema(_HIT_SCHEMA)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = map(
            partial(pa.record_batch, schema=arrow_schema),
            _search_shard(shard, block, k),
        )
        return pa.Table.from_batches(hits, arrow_schema).combine_chunks()

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        group_by_tile(vectors, "shard", n_shards, "block", n_blocks)
        .cogroup(group_by_tile(queries, "block", n_blocks, "shard", n_shards))
        .applyInArrow(search_tile, _HIT_SCHEMA)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class _Segment(NamedTuple):
    """The rows that have the same quantised value in one dimension."""

    dimension: int
    impact: int
    rows: np.ndarray


class ImpactIndex:
    """Inverted index of a shard, with postings in segments ordered by descending absolute impact.

    Attributes:
        postings_read: cumulative number of postings scored, counted once per query.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self.postings_read = 0
        step = int(np.abs(vectors).max(initial=0)) // (IMPACT_LEVELS + 1) + 1
        levels = np.abs(vectors) // step
        impacts = np.sign(vectors) * levels * step
        self._largest_norm = _norms(vectors).max()
        max_residual_energy = (
            _PRUNING_ENERGY_THRESHOLD * np.square(_norms(vectors)).sum()
        )

        # Each tier holds its segments and the residual norm of each row after scoring them.
        self._tiers, upper_level = [], IMPACT_LEVELS + 1
        for lower_level in (64, 32, 16, 8, 4, 3, 2, 1):
            residual_norms = _norms(vectors - impacts * (levels >= lower_level))
            if (
                lower_level == 1
                or np.square(residual_norms).sum() <= max_residual_energy
            ):
                segments = _build_segments(
                    impacts * ((levels >= lower_level) & (levels < upper_level))
                )
                self._tiers.append((segments, residual_norms))
                upper_level = lower_level

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
        """Yield (query index, top-k ids, top-k scores) for each query, in no particular order."""
        norms = _norms(queries)
        score_bound = norms.max() * self._largest_norm
        if score_bound >= 2.0**62:
            raise OverflowError("The vectors are too large for 64-bit inner products")
        dtype = np.int32 if max(score_bound, self._largest_norm) < 2.0**30 else np.int64
        active = np.arange(len(queries))
        scores = np.zeros((len(self._ids), len(queries)), dtype)

        for tier, (segments, residual_norms) in enumerate(self._tiers, start=1):
            weights = queries[active].T.astype(dtype, order="C")
            is_used = weights.any(axis=1)
            for dimension, impact, rows in segments:
                if is_used[dimension]:
                    scores[rows] += weights[dimension] * impact
                    self.postings_read += len(rows) * len(active)

            # By Cauchy-Schwarz, the residual changes a score by at most the product of the norms.
            error_bounds = np.outer(norms[active], residual_norms) + score_bound * 1e-12
            is_candidate = _top_k_candidates(
                scores.T, error_bounds, ids[active, None] != self._ids, k
            )
            is_done = (is_candidate.sum(axis=1) <= _RESCORED_PER_HIT * k) | (
                tier == len(self._tiers)
            )
            for query_index, candidate_mask in zip(
                active[is_done], is_candidate[is_done]
            ):
                yield query_index, *self._rescored(
                    queries[query_index], np.flatnonzero(candidate_mask), k
                )
            active = active[~is_done]
            scores = scores.compress(~is_done, axis=1)
            if not len(active):
                return

    def _rescored(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids[rows]
        scores = self._vectors[rows] @ query
        top_k = np.lexsort([ids, -scores])[:k]
        return ids[top_k], scores[top_k]


def _top_k_candidates(
    scores: np.ndarray, error_bounds: np.ndarray, is_eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return a per-query mask of rows whose upper bound reaches the k-th highest lower bound."""
    scores = scores.astype(np.float64, order="C")
    lower_bounds = np.where(is_eligible, scores - error_bounds, -np.inf)
    kth_index = max(scores.shape[1] - k, 0)
    lower_bounds.partition(kth_index, axis=1)
    return is_eligible & (scores + error_bounds >= lower_bounds[:, [kth_index]])


def _build_segments(impacts: np.ndarray) -> list[_Segment]:
    dimensions, rows = np.nonzero(impacts.T)
    values = impacts[rows, dimensions]
    order = np.lexsort([values, -np.abs(values)])
    dimensions = dimensions[order]
    rows = rows[order]
    values = values[order]
    starts = np.flatnonzero(
        np.diff(values, prepend=0) | np.diff(dimensions, prepend=-1)
    )
    fields = (
        dimensions[starts].tolist(),
        values[starts].tolist(),
        np.split(rows, starts[1:]),
    )
    return list(map(_Segment, *fields))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vectors = df.selectExpr(
        f"bigint({id_column}) AS id", "cast(vector AS array<long>) AS vector"
    )
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(
        valid_vectors.distinct().withColumn("hash", F.xxhash64("id", "vector"))
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int
) -> Iterator[list[np.ndarray]]:
    if not len(shard) or not len(block):
        return
    vector_columns = [table["vector"].combine_chunks() for table in (shard, block)]
    width = max(np.diff(list_offsets(vectors)).max() for vectors in vector_columns)
    vectors, queries = (_to_matrix(vectors, width) for vectors in vector_columns)
    index = ImpactIndex(shard["id"].to_numpy(), vectors)
    ids = block["id"].to_numpy()
    hashes = block["hash"].to_numpy()
    for batch_start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        query_indices, hit_ids, scores = zip(
            *index.search(ids[batch], queries[batch], k)
        )
        query_rows = batch_start + np.repeat(
            query_indices, [len(hits) for hits in hit_ids]
        )
        yield [
            ids[query_rows],
            hashes[query_rows],
            np.concatenate(hit_ids),
            np.concatenate(scores),
        ]


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix

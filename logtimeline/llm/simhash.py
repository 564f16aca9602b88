"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one
segment differs by at most one bit. That segment matches either exactly or with one bit masked as a
wildcard. Joining on these variants finds every such pair, using longer and therefore more selective
join keys than the `d + 1` segments that exact matching would need.
"""

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.batches import list_offsets, map_slices, apply_arrow_udf
from logtimeline.llm.forests import spanning_forest_edges
from logtimeline.llm.frames import (
    DOCUMENT_KEY,
    group_into_blocks,
    select_with_document_key,
    unpack_row,
    pack_row,
)
from logtimeline.llm.words import WordBatch
from logtimeline.operators.components import connected_components
from logtimeline.workspace import delete_materialized, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_FINGERPRINTS = 1024

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a SimHash: a long with the bits set in more than half of the XXH64 shingle hashes.

    Shingles are space-joined, ASCII-lowercased and weighted by frequency. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has the fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_arrow_udf(fingerprint_fn, "fingerprint long", text).fingerprint


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the lowest id in its group.

    Groups are connected components of fingerprints within Hamming distance `max_distance`. All
    texts with no words are duplicates of each other. Duplicate rows are preserved, and other
    columns are ignored. `component_id` is null only if every id in the group is null. Empty input
    returns an empty DataFrame.
    """
    members = _with_roots(docs.select("doc_id", "text"), shingle_words, max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest id is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily.
    """
    members = _with_roots(
        select_with_document_key(docs, "text"), shingle_words, max_distance
    )
    representatives = members.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    distinct_docs = select_with_document_key(docs, pack_row()).dropDuplicates(
        DOCUMENT_KEY
    )
    return unpack_row(
        distinct_docs.join(
            materialize(representatives.select("first.*")), DOCUMENT_KEY, "left_semi"
        )
    )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the smallest in its connected component.

    Fingerprints that share a segment are grouped into blocks of about `block_size`. A task compares
    at most two blocks at a time and emits a spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocks = materialize(
        _segment_blocks(fingerprints, max_distance // 2 + 1, block_size)
    )
    pairs = _neighbouring_block_pairs(blocks, max_distance)
    for side in ("left", "right"):
        members = blocks.select(
            F.col("id").alias(side), F.col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(members, side)
    edges = map_slices(
        pairs.select("left_members", "right_members"),
        partial(_find_fingerprint_edges, max_distance=max_distance),
        "one long, other long",
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    delete_materialized(blocks)
    return components


def _with_roots(texts: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = materialize(
        texts.withColumn("fingerprint", simhash("text", shingle_words)).drop("text")
    )
    joined = fingerprints.join(
        fingerprint_components(fingerprints, max_distance), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _segment_blocks(
    fingerprints: DataFrame, n_segments: int, block_size: int
) -> DataFrame:
    """Build blocks by segment `mask` and `value`, with the bitwise AND and OR of their members."""
    bounds = [64 * segment // n_segments for segment in range(n_segments + 1)]
    masks = F.array(
        *(
            _signed_long_literal((1 << end) - (1 << start))
            for start, end in pairwise(bounds)
        )
    )
    segmented = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(masks))
        .withColumn("value", F.expr("fingerprint & mask"))
    )
    blocks = group_into_blocks(
        segmented, ["mask", "value"], "fingerprint", F.lit(1 / block_size)
    )
    return blocks.withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "size": F.size("members"),
            "in_all": F.expr(
                "aggregate(members, -1L, (bits, member) -> bits & member)"
            ),
            "in_any": F.expr("aggregate(members, 0L, (bits, member) -> bits | member)"),
        }
    )


def _neighbouring_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the `left` and `right` ids of blocks whose segments differ in at most one bit."""
    single_bit_masks = F.array(*(_signed_long_literal(1 << bit) for bit in range(64)))
    variants = (
        blocks.withColumn("wildcard", F.explode(single_bit_masks))
        .filter("mask & wildcard != 0")
        .withColumn("variant", F.expr("value & ~wildcard"))
    )
    # Count the bits in which all members of one block differ from all members of the other. For
    # singleton blocks this is the exact Hamming distance, so the join prunes most false positives.
    distance_lower_bound = F.bit_count(
        F.expr("(a.in_all & ~b.in_any) | (b.in_all & ~a.in_any)")
    )

    def join_blocks(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        joined = left.alias("a").join(right.alias("b"), list(join_keys))
        return joined.filter(distance_lower_bound <= max_distance).selectExpr(
            "a.id left", "b.id right"
        )

    is_bit_set = F.expr("value & wildcard != 0")
    split_blocks = blocks.filter("blocks > 1")
    return (
        join_blocks(
            variants.filter(~is_bit_set),
            variants.filter(is_bit_set),
            "variant",
            "wildcard",
        )
        .union(
            join_blocks(split_blocks, split_blocks, "value", "mask").filter(
                F.col("left") < F.col("right")
            )
        )
        .union(blocks.filter("size > 1").select("id", "id"))
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list:
    words = WordBatch(pc.ascii_lower(texts))
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row in np.flatnonzero(words.counts):
        start, end = words.bounds[row : row + 2]
        length = min(shingle_words, end - start)
        shingle_starts = np.arange(start, end - length + 1)
        bit_counts = np.zeros(64, np.int64)
        for offset in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
            batch_starts = shingle_starts[offset : offset + _SHINGLE_BATCH_SIZE]
            hashes = map(
                xxhash.xxh64_digest,
                words.phrases(batch_starts, batch_starts + length),
                repeat(_SEED),
            )
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(shingle_starts)
    return [np.packbits(fingerprint_bits).view(">i8").astype(np.int64)]


def _find_fingerprint_edges(
    lefts: pa.Array, rights: pa.Array, max_distance: int
) -> np.ndarray:
    def to_numpy_blocks(list_array: pa.Array) -> list[np.ndarray]:
        return np.split(
            list_array.flatten().to_numpy().view(np.uint64),
            list_offsets(list_array)[1:-1],
        )

    edges = set()
    for left, right in zip(to_numpy_blocks(lefts), to_numpy_blocks(rights)):
        edges.update(_edges_between_blocks(left, right, max_distance))
    return np.array(list(edges), np.uint64).reshape(-1, 2).T.astype(np.int64, order="C")


def _edges_between_blocks(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> list[tuple]:
    distances = np.bitwise_count(left[:, None] ^ right)
    adjacency = (distances <= max_distance) & (distances > 0)
    nodes = np.union1d(left[adjacency.any(axis=1)], right[adjacency.any(axis=0)])

    def is_within_distance(index: int, other_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_count(nodes[index] ^ nodes[other_indices]) <= max_distance

    return [
        (nodes[src], nodes[dst])
        for src, dst in spanning_forest_edges(len(nodes), is_within_distance)
    ]

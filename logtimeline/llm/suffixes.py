"""Exact passage deduplication using a sparse suffix array.

Only suffixes that start at a minimiser (an *anchor*) are indexed. Every window of `min_words`
words selects its anchor by content alone, so two occurrences of a passage index the same suffixes
and no match is missed. Each suffix needs only its *context*: the span covered by the windows that
selected it. Longer matches are chains of overlapping contexts.

The suffix array is partitioned by the words at the anchor. Contexts are deduplicated before
sorting, so boilerplate shared by millions of documents takes a single entry.
"""

from functools import partial
from operator import ne

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.batches import map_slices
from logtimeline.llm.frames import (
    DOCUMENT_KEY,
    select_with_document_key,
    rank_range_aggregates,
)
from logtimeline.llm.spans import (
    remove_duplicate_spans,
    group_duplicate_spans,
    with_span_words,
)
from logtimeline.llm.words import WordBatch, dense_ids
from logtimeline.workspace import delete_materialized, materialize

MIN_WORDS = 50
ANCHOR_WORDS = 16
SUFFIXES_IN_MEMORY = 10_000

_SUFFIX_SCHEMA = """doc_rank long, text_hash long, anchor long, digest binary, start int, end int,
    lead int, slide int"""
_MATCH_SCHEMA = "digest binary, skipped int, length int, first_rank long"


def deduplicate_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    suffixes_in_memory: int = SUFFIXES_IN_MEMORY,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a lower id.

    Words are compared exactly, ignoring the whitespace between them. `anchor_words` and
    `suffixes_in_memory` affect only performance: longer anchors match less often by chance, but
    index more suffixes.

    Returns:
        One row per input row, with the columns of `remove_duplicate_spans`. Null, empty and short
        texts are unchanged, and a fully removed text becomes empty. Rows with the same id,
        identical or not, count as one document, and repetition within a document is not removed.
        Null ids sort last. Empty input produces empty output.
    """
    if not 0 < anchor_words < min_words:
        raise ValueError("anchor_words must be positive and less than min_words")
    candidates = _suffixes_at_shared_anchors(docs, min_words, anchor_words)
    matches = _matches(candidates, docs, min_words, anchor_words, suffixes_in_memory)
    start = F.col("start") + F.col("skipped")
    bounds = {"start": start, "end": start + F.col("length") + F.col("slide")}
    duplicate_spans = group_duplicate_spans(
        candidates.join(matches, "digest").withColumns(bounds)
    )
    delete_materialized(candidates, matches)
    return remove_duplicate_spans(docs, duplicate_spans, min_words)


def _suffixes_at_shared_anchors(
    docs: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return the contexts of anchors that occur in at least two documents.

    `lead` is the number of words before the anchor. Consecutive identical contexts are collapsed
    into one row, with `slide` giving the word offset from the first occurrence to the last.
    """
    extract = partial(
        _extract_anchor_suffixes, min_words=min_words, anchor_words=anchor_words
    )
    suffixes = materialize(
        map_slices(select_with_document_key(docs, "text"), extract, _SUFFIX_SCHEMA)
    )
    anchors = suffixes.groupBy("anchor").agg(
        *rank_range_aggregates("doc_rank", "doc_rank")
    )
    shared_anchors = materialize(
        anchors.filter("first_rank < last_rank").select("anchor")
    )
    candidates = materialize(suffixes.join(shared_anchors, "anchor", "left_semi"))
    delete_materialized(suffixes, shared_anchors)
    return candidates


def _matches(
    suffixes: DataFrame, docs: DataFrame, min_words: int, anchor_words: int, limit: int
) -> DataFrame:
    """Find context spans shared by multiple documents, with the rank of the first such document.

    Words are fetched only for anchors with more than one distinct context.
    """
    example = F.first(F.struct(*DOCUMENT_KEY, "start", "end", "lead")).alias("example")
    deduplicated = suffixes.groupBy("anchor", "digest").agg(
        *rank_range_aggregates("doc_rank", "doc_rank"), example
    )
    contexts = materialize(deduplicated.select("*", "example.*").drop("example"))
    bucket_sizes = materialize(contexts.groupBy("anchor").count().filter("count > 1"))
    candidates = materialize(
        with_span_words(contexts.join(bucket_sizes, "anchor"), docs)
    )

    entry = F.struct("digest", "words", "lead", "first_rank", "last_rank")
    buckets = (
        candidates.filter(F.col("count") <= limit)
        .groupBy("anchor")
        .agg(F.collect_list(entry).alias("entries"))
    )
    compare = partial(
        _compare_neighbours, min_words=min_words, anchor_words=anchor_words
    )
    bucket_matches = map_slices(buckets.select("entries"), compare, _MATCH_SCHEMA)
    full_matches = contexts.filter("first_rank < last_rank").selectExpr(
        "digest", "0", "end - start", "first_rank"
    )
    skewed_matches = _match_skewed_anchors(
        candidates.filter(F.col("count") > limit), min_words
    )
    matches = materialize(bucket_matches.union(full_matches).union(skewed_matches))
    delete_materialized(contexts, bucket_sizes, candidates)
    return matches


def _match_skewed_anchors(contexts: DataFrame, min_words: int) -> DataFrame:
    """Find matches for skewed anchors, which have too many suffixes for one task.

    Each context is exploded into all of its windows, which are partitioned by window hash. Windows
    with the same key are identical, so an aggregation replaces the sort.
    """
    words, skipped = F.col("words"), F.col("skipped")
    window = F.array_join(F.slice(words, skipped + 1, min_words), " ")
    windows = (
        contexts.withColumn("words", F.split(words.cast("string"), " "))
        .withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), F.size(words) - min_words))
        )
        .withColumn("window", F.unhex(F.sha2(window, 256)))
    )
    windows = materialize(
        windows.select("window", "digest", "skipped", "first_rank", "last_rank")
    )
    window_ranks = windows.groupBy("window").agg(*rank_range_aggregates())
    shared_windows = materialize(window_ranks.filter("first_rank < last_rank"))
    matches = windows.select("window", "digest", "skipped").join(
        shared_windows, "window"
    )
    return matches.select("digest", "skipped", F.lit(min_words), "first_rank")


def _extract_anchor_suffixes(
    ranks: pa.Array,
    hashes: pa.Array,
    texts: pa.Array,
    min_words: int,
    anchor_words: int,
) -> list:
    words = WordBatch(texts)
    anchors, starts, ends = words.minimisers(min_words, anchor_words)
    rows, local_starts = words.locate(starts)
    anchor_hashes = words.window_hashes(anchor_words)[anchors].view(np.int64)
    digests = list(map(xxhash.xxh3_128_digest, words.phrases(starts, ends)))

    # Collapse consecutive duplicates: in highly repetitive text, every window selects its own
    # anchor, but all have the same context.
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = np.fromiter(map(ne, digests, digests[1:]), bool) | (
        rows[1:] != rows[:-1]
    )
    first = np.flatnonzero(is_boundary[:-1])
    last = np.flatnonzero(is_boundary[1:])
    return [
        ranks.take(rows[first]),
        hashes.take(rows[first]),
        anchor_hashes[first],
        [digests[index] for index in first],
        local_starts[first],
        (local_starts + ends - starts)[first],
        (anchors - starts)[first],
        starts[last] - starts[first],
    ]


def _compare_neighbours(buckets: pa.Array, min_words: int, anchor_words: int) -> list:
    """Find the windows shared by different contexts of the same anchor.

    Two contexts share the window starting `left_len` words before their anchors if they match for
    that many words to the left, and for the rest of the window to the right. In each direction,
    contexts with a common prefix are adjacent in sorted order.
    """
    digests, texts, *numeric_columns = buckets.flatten().flatten()
    leads, first_ranks, last_ranks = (column.to_numpy() for column in numeric_columns)
    words = WordBatch(texts)
    max_lead = min_words - anchor_words
    word_ids = words.window_ids(1)
    anchors = words.bounds[:-1] + leads
    tails = words.counts - leads
    right_runs = _SortedRuns(word_ids, anchors, tails, min_words, step=1)
    left_runs = _SortedRuns(word_ids, anchors - 1, leads, max_lead, step=-1)

    # One row per context and one column per window, left to right, padded by one at each end.
    is_shared = np.zeros((len(texts), max_lead + 3), bool)
    window_ranks = np.zeros(is_shared.shape, np.int64)
    for left_len in range(max_lead + 1):
        right_len = min_words - left_len
        rows = np.flatnonzero((leads >= left_len) & (tails >= right_len))
        group_ids = dense_ids(
            (left_runs.classes(left_len) * len(texts) + right_runs.classes(right_len))[
                rows
            ]
        )
        min_ranks = np.full(len(rows), first_ranks.max())
        max_ranks = np.full(len(rows), last_ranks.min())
        np.minimum.at(min_ranks, group_ids, first_ranks[rows])
        np.maximum.at(max_ranks, group_ids, last_ranks[rows])
        min_ranks = min_ranks[group_ids]
        max_ranks = max_ranks[group_ids]
        in_full_match = (min_ranks == first_ranks[rows]) & (
            first_ranks[rows] < last_ranks[rows]
        )
        is_shared[rows, leads[rows] - left_len + 1] = (
            min_ranks < max_ranks
        ) & ~in_full_match
        window_ranks[rows, leads[rows] - left_len + 1] = min_ranks

    is_boundary = np.diff(is_shared) | (window_ranks[:, 1:] != window_ranks[:, :-1])
    rows, starts = np.nonzero(is_boundary & is_shared[:, 1:])
    _, ends = np.nonzero(is_boundary & is_shared[:, :-1])
    return [
        digests.take(rows),
        starts,
        ends - starts + min_words - 1,
        window_ranks[rows, starts + 1],
    ]


class _SortedRuns:
    """Sorted word sequences, read in one direction, with a longest common prefix (LCP) array."""

    def __init__(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        width: int,
        step: int,
    ):
        offsets = np.arange(width)
        runs = word_ids.take(starts[:, None] + step * offsets, mode="clip").astype(
            np.int32
        )
        runs[offsets >= lengths[:, None]] = -1
        order = np.argsort(runs.view(f"V{runs.itemsize * width}").ravel())
        prefix_matches = np.logical_and.accumulate(
            runs[order[1:]] == runs[order[:-1]], axis=1
        )
        self._shared = np.concatenate([[width], prefix_matches.sum(axis=1)])
        self._places = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return a group id per sequence, shared by those with the same first `length` words."""
        return np.cumsum(self._shared < length)[self._places]

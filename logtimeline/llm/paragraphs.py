"""Paragraph-level near-duplicate removal across documents.

Each line is treated as a paragraph. Paragraphs are first deduplicated exactly, then MinHash LSH
generates candidate pairs, exact Jaccard similarity verifies them, and connected components form
the clusters.

Paragraph similarity misses a passage copied into the middle of a longer paragraph, so excerpts
selected by minimisers are also treated as paragraphs. They join a cluster only by exact match.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.batches import map_slices, concat_ranges
from logtimeline.llm.frames import (
    DOCUMENT_KEY,
    group_into_blocks,
    select_with_document_key,
    rank_range_aggregates,
)
from logtimeline.llm.minhash import band_keys, similar_members, tune_bands
from logtimeline.llm.spans import (
    remove_duplicate_spans,
    group_duplicate_spans,
    with_span_words,
)
from logtimeline.llm.words import WordBatch
from logtimeline.operators.components import connected_components
from logtimeline.workspace import delete_materialized, materialize

_DIGEST_COLUMNS = ["high", "low"]
_PARAGRAPH_SCHEMA = (
    "doc_rank long, text_hash long, start int, end int, high long, low long"
)


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings for paragraph deduplication.

    Attributes:
        similarity: minimum Jaccard similarity between two paragraphs' sets of shingles, each
            `shingle_words` words long.
        recall: probability that a pair exactly at the threshold becomes a candidate. It rises
            steeply above the threshold.
        min_words: minimum length of a run of duplicate paragraphs to remove, so that isolated
            headings and sign-offs are kept. Also the excerpt length.
        passage_words: any duplicate passage of this length is guaranteed to contain an excerpt.
        block_words, block_paragraphs: approximate size of the blocks a bucket is split into. A task
            compares at most two blocks at a time. These do not affect the results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    min_words: int = 30
    passage_words: int = 50
    block_words: int = 500_000
    block_paragraphs: int = 4_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word, and similarity must be above 0 and at most 1"
            )
        if not 0 < self.min_words <= self.passage_words:
            raise ValueError("min_words must be positive and at most passage_words")


def deduplicate_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove near-duplicate paragraphs from all but the lowest-id document in each cluster.

    Returns:
        One row per input row, with the columns of `remove_duplicate_spans`. Null, empty and short
        texts are unchanged, and a fully removed text becomes empty. Rows that share an id, whether
        identical or not, count as one document, and duplicates within a document are kept. Null
        ids sort last. Empty input returns an empty DataFrame.
    """
    cluster_ranks = _cluster_ranks(docs, rules)
    spans = materialize(
        map_slices(
            select_with_document_key(docs, "text"),
            partial(_extract_paragraphs, rules=rules),
            _PARAGRAPH_SCHEMA,
        )
    )
    digest_ranks = cluster_ranks.union(
        spans.select(*_DIGEST_COLUMNS, "doc_rank", "doc_rank")
    )
    duplicate_digests = materialize(
        digest_ranks.groupBy(*_DIGEST_COLUMNS)
        .agg(*rank_range_aggregates())
        .filter("first_rank < last_rank")
    )
    duplicate_spans = group_duplicate_spans(
        spans.join(duplicate_digests, _DIGEST_COLUMNS)
    )
    delete_materialized(cluster_ranks, spans, duplicate_digests)
    return remove_duplicate_spans(docs, duplicate_spans, rules.min_words)


def _cluster_ranks(docs: DataFrame, rules: ParagraphDedupConfig) -> DataFrame:
    """Return each LSH candidate's digest with the first and last document rank of its cluster."""
    paragraphs = materialize(_distinct_paragraphs(docs, rules))
    postings = paragraphs.select("node", "length", F.explode("bands").alias("bucket"))
    blocks = materialize(
        group_into_blocks(
            postings, ["bucket"], "node", _block_load(rules), min_members=2
        )
    )
    colliding = paragraphs.drop("bands").join(
        _explode_members(blocks), "node", "left_semi"
    )
    candidates = materialize(with_span_words(colliding, docs))
    delete_materialized(paragraphs)

    roots = materialize(
        connected_components(_verify_candidate_pairs(blocks, candidates, rules))
    )
    split_blocks = blocks.filter("blocks > 1")
    if not split_blocks.isEmpty():
        tiles = _unresolved_block_pairs(
            split_blocks, _with_root(candidates, roots), rules
        )
        roots = materialize(
            connected_components(
                roots.union(_verify_candidate_pairs(tiles, candidates, rules))
            )
        )

    members = _with_root(candidates, roots)
    clusters = materialize(members.groupBy("root").agg(*rank_range_aggregates()))
    ranks = materialize(
        members.select("root", *_DIGEST_COLUMNS).join(clusters, "root").drop("root")
    )
    delete_materialized(blocks, candidates, roots, clusters)
    return ranks


def _distinct_paragraphs(docs: DataFrame, rules: ParagraphDedupConfig) -> DataFrame:
    """Return one occurrence per distinct paragraph, with a `node` id and document rank range."""
    extract_fn = partial(_extract_banded_paragraphs, rules=rules)
    occurrences = map_slices(
        select_with_document_key(docs, "text"),
        extract_fn,
        f"{_PARAGRAPH_SCHEMA}, bands array<long>",
    )
    representative = F.first(F.struct(*DOCUMENT_KEY, "start", "end", "bands")).alias(
        "example"
    )
    return (
        occurrences.groupBy(*_DIGEST_COLUMNS)
        .agg(representative, *rank_range_aggregates("doc_rank", "doc_rank"))
        .select(*_DIGEST_COLUMNS, "first_rank", "last_rank", "example.*")
        .withColumns(
            {"length": F.expr("end - start"), "node": F.monotonically_increasing_id()}
        )
    )


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, rules: ParagraphDedupConfig
) -> DataFrame:
    """Return edges between similar `members` of each tile. Duplicate tiles are compared once."""
    members = _explode_members(
        tiles.select("members").distinct().withColumn("tile", F.xxhash64("members"))
    )
    tiles_with_words = (
        members.join(candidates, "node")
        .groupBy("tile")
        .agg(F.collect_list(F.struct("node", "words")).alias("members"))
    )
    verify_fn = partial(
        similar_members, shingle_words=rules.shingle_words, similarity=rules.similarity
    )
    return map_slices(
        tiles_with_words.select("members"), verify_fn, "one long, other long"
    )


def _unresolved_block_pairs(
    split_blocks: DataFrame, nodes: DataFrame, rules: ParagraphDedupConfig
) -> DataFrame:
    """Return the block pairs from split buckets that could still merge two clusters.

    Each band splits a large group of near-duplicates differently, so within-block comparisons have
    usually merged it into one cluster already. Only the nodes outside a bucket's largest cluster
    need to be compared with the rest of the bucket.
    """
    members = materialize(
        _explode_members(split_blocks)
        .join(nodes, "node")
        .select("bucket", "node", "root", "length")
    )
    cluster_sizes = members.groupBy("bucket", "root").count()
    largest_clusters = materialize(
        cluster_sizes.groupBy("bucket").agg(F.max_by("root", "count").alias("largest"))
    )
    flagged_members = members.join(largest_clusters, "bucket").withColumn(
        "is_stray", F.expr("root != largest")
    )
    blocks = materialize(
        group_into_blocks(
            flagged_members, ["bucket", "is_stray"], "node", _block_load(rules)
        )
    )
    return (
        blocks.filter("is_stray")
        .alias("a")
        .join(blocks.alias("b"), "bucket")
        .filter("NOT b.is_stray OR a.block <= b.block")
        .select(F.array_union("a.members", "b.members").alias("members"))
    )


def _explode_members(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("node", F.explode("members")).drop("members")


def _with_root(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    return candidates.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _block_load(rules: ParagraphDedupConfig) -> Column:
    return F.greatest(
        F.col("length") / rules.block_words, F.lit(1 / rules.block_paragraphs)
    )


def _extract_banded_paragraphs(
    ranks: pa.Array, hashes: pa.Array, texts: pa.Array, rules: ParagraphDedupConfig
) -> list:
    words = WordBatch(texts)
    starts, ends = words.lines()
    has_shingle = ends - starts >= rules.shingle_words
    starts = starts[has_shingle]
    ends = ends[has_shingle]
    shingle_counts = ends - starts - rules.shingle_words + 1
    shingles = words.window_hashes(rules.shingle_words)[
        concat_ranges(starts, shingle_counts)
    ]
    keys = band_keys(
        shingles, shingle_counts, tune_bands(rules.similarity, rules.recall)
    )
    bands = pa.ListArray.from_arrays(
        np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
    )
    return [*_build_paragraph_columns(ranks, hashes, words, starts, ends), bands]


def _extract_paragraphs(
    ranks: pa.Array, hashes: pa.Array, texts: pa.Array, rules: ParagraphDedupConfig
) -> list:
    words = WordBatch(texts)
    excerpt_starts, _, _ = words.minimisers(rules.passage_words, rules.min_words)
    starts, ends = np.hstack(
        [words.lines(), [excerpt_starts, excerpt_starts + rules.min_words]]
    )
    return _build_paragraph_columns(ranks, hashes, words, starts, ends)


def _build_paragraph_columns(
    ranks: pa.Array,
    hashes: pa.Array,
    words: WordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list:
    rows, offsets = words.locate(starts)
    digests = b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, ends)))
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    return [
        ranks.take(rows),
        hashes.take(rows),
        offsets,
        offsets + ends - starts,
        high,
        low,
    ]

import random
from dataclasses import replace

import numpy as np
import pytest

from logtimeline.llm.minhash import band_keys, tune_bands
from logtimeline.llm.paragraphs import ParagraphDedupConfig, deduplicate_paragraphs
from tests.comparison import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

# Texts in the tests that use this config are too short to produce passage excerpts.
PARAGRAPHS_ONLY = ParagraphDedupConfig(passage_words=1000)


def reference_removed_spans(input_rows):
    lines = {line for _, text in input_rows for line in text.split("\n")}
    shingles = {
        line: set(plain.windows(split_words(line), 5)) or {line} for line in lines
    }

    def is_similar(left, right):
        return 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        )

    clusters = plain.find_connected_components(lines, is_similar)
    first_doc_by_cluster = {}
    for doc_id, text in sorted(input_rows):
        removed_positions, start = set(), 0
        for line in text.split("\n"):
            end = start + len(split_words(line))
            if first_doc_by_cluster.setdefault(min(clusters[line]), doc_id) < doc_id:
                removed_positions.update(range(start, end))
            start = end
        yield doc_id, plain.find_consecutive_runs(removed_positions, 30)


def collect_removed_spans(spark, input_rows, rules):
    result_df = deduplicate_paragraphs(make_documents(spark, input_rows), rules)
    return sorted(result_df.select("doc_id", "removed_spans").collect())


def test_tuned_lsh_bands_reach_target_recall():
    banding = tune_bands(0.8, 0.999)
    assert banding == (14, 4)
    shingles = np.random.default_rng(1).integers(0, 1 << 64, (4000, 50), np.uint64)
    left_keys = band_keys(shingles[:, :45].ravel(), np.full(4000, 45), banding)
    right_keys = band_keys(shingles[:, 5:].ravel(), np.full(4000, 45), banding)
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**4, abs=0.01)
    assert (left_keys == right_keys).any(axis=1).mean() > 0.997
    with pytest.raises(ValueError):
        tune_bands(0.01, 0.999)


@pytest.mark.parametrize("block_paragraphs", [4000, 2])
def test_clusters_match_all_pairs_comparison(spark, block_paragraphs):
    rng = random.Random(4)
    lines = [
        generate_text(seed, length)
        for seed, length in enumerate([3, 12, 25, 49, 60, 90, 140])
    ]
    for seed in range(130):
        lines.append(
            apply_random_edits(rng.choice(lines), seed, rng.choice([1, 1, 2, 4]))
        )
    input_rows = [(doc_id, "\n".join(rng.choices(lines, k=3))) for doc_id in range(70)]
    config = replace(PARAGRAPHS_ONLY, block_paragraphs=block_paragraphs)
    assert collect_removed_spans(spark, input_rows, config) == list(
        reference_removed_spans(input_rows)
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a, words_b = ([f"{letter}{i}" for i in range(54)] for letter in "ab")
    texts = map(" ".join, [words_a, words_a[:44], words_b, words_b[:43]])
    expected = [(0, []), (1, [(0, 44)]), (2, []), (3, [])]
    assert (
        collect_removed_spans(spark, list(enumerate(texts)), PARAGRAPHS_ONLY)
        == expected
    )


def test_removes_duplicate_passages_and_keeps_isolated_short_lines(spark):
    footer = generate_text("footer", 14)
    passage = generate_text("pasted", 50)
    passage_rows = [
        (n, f"{generate_text(n, 90 + n)} {passage} {generate_text(-n - 1, 80)}")
        for n in range(10)
    ]
    footer_rows = [(n, f"{generate_text(n, 100)}\n{footer}") for n in range(10, 20)]
    spans_by_doc = dict(
        collect_removed_spans(spark, passage_rows + footer_rows, ParagraphDedupConfig())
    )
    assert [doc_id for doc_id, spans in spans_by_doc.items() if spans] == list(
        range(1, 10)
    )
    assert all(
        90 + n <= start < end <= 140 + n
        for n in spans_by_doc
        for start, end in spans_by_doc[n]
    )


def test_edge_case_rows_are_deduplicated_only_against_earlier_ids(spark):
    result_df = deduplicate_paragraphs(make_documents(spark, make_edge_case_rows()))
    later_duplicate = (None, generate_text("twice", 70))
    expected = [
        (None, "", 70) if row == later_duplicate else (*row, 0)
        for row in make_edge_case_rows()
    ]
    assert_same_rows(rows(result_df, "doc_id", "text", "removed_words"), expected)
    assert_passed_through(result_df, "n_words")


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_paragraphs(make_documents(spark, [])).isEmpty()

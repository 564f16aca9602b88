import random
from collections import defaultdict

import pytest

from logtimeline.llm.suffixes import deduplicate_passages
from tests.comparison import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def assert_matches_brute_force(result_df, input_rows, length):
    doc_ranks_by_ngram = defaultdict(set)
    for doc_id, text in input_rows:
        for ngram in plain.windows(split_words(text), length):
            doc_ranks_by_ngram[ngram].add(plain.rank(doc_id))
    expected = []
    for doc_id, text in input_rows:
        words, shared, removed = split_words(text), set(), set()
        for start, ngram in enumerate(plain.windows(words, length)):
            if len(doc_ranks_by_ngram[ngram]) > 1:
                shared.update(range(start, start + length))
            if min(doc_ranks_by_ngram[ngram]) < plain.rank(doc_id):
                removed.update(range(start, start + length))
        remaining = [
            word for position, word in enumerate(words) if position not in removed
        ]
        expected.append(
            (
                doc_id,
                remaining,
                len(words),
                len(shared),
                len(removed),
                plain.find_consecutive_runs(removed),
            )
        )
    actual = [
        (
            r.doc_id,
            split_words(r.text),
            r.n_words,
            r.shared_words,
            r.removed_words,
            r.removed_spans,
        )
        for r in result_df.collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("anchor_words", "in_memory"), [(3, 10_000), (1, 10_000), (4, 25), (9, 1)]
)
def test_matches_brute_force_on_highly_repetitive_text(spark, anchor_words, in_memory):
    rng = random.Random(anchor_words)
    word_lists = [
        rng.choices(["a", "b", "a\x01"], [5, 4, 1], k=rng.randrange(60))
        for _ in range(90)
    ]
    for words in word_lists[::3]:
        position = rng.randint(0, len(words))
        words[position:position] = rng.choices(
            "ab", k=rng.randint(1, 4)
        ) * rng.randrange(4, 25)
    input_rows = list(enumerate(map(" ".join, word_lists)))
    result_df = deduplicate_passages(
        make_documents(spark, input_rows), 10, anchor_words, in_memory
    )
    assert_matches_brute_force(result_df, input_rows, 10)


def test_finds_duplicate_passages_at_any_offset_with_edge_case_rows(spark):
    passage = generate_text("passage", 120).split()
    tail = generate_text("long", 160_000).split()[-80:]
    texts = [
        f"{generate_text(n, n)} {' '.join(passage[n : 2 * n + 40])} {generate_text(-n, 9)}"
        for n in range(30)
    ]
    input_rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (2000, "\n".join(tail)),
        (2001, "again " * 55),
    ]
    result_df = deduplicate_passages(make_documents(spark, input_rows))
    assert_matches_brute_force(result_df, input_rows, 50)
    assert_passed_through(result_df, "n_words")


def test_preserves_whitespace_outside_removed_spans(spark):
    cases = [
        (" a b c\n", " a b c\n"),
        ("\tx  y a b c z\n", "\tx  y z\n"),
        ("p a\nb c q", "p\nq"),
        ("a b c r  s a b c ", "r  s"),
        ("a  b\tc", ""),
        ("a b", "a b"),
        (None, None),
    ]
    docs_df = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = rows(deduplicate_passages(docs_df, 3, 2), "doc_id", "text")
    assert [text for _, text in actual] == [expected for _, expected in cases]


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_passages(make_documents(spark, [])).isEmpty()

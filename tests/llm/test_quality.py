import random
from collections import Counter

import pytest

from logtimeline.llm.quality import score_quality, train_quality_model
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def generate_labelled_text(doc_id):
    """Return (text, quality label), corrupting every third text in one of two ways."""
    text = generate_text(doc_id, 60 + doc_id % 90)
    if doc_id % 3:
        return text, 1
    return (
        text.upper().replace(" ", "!! ") if doc_id % 2 else text.replace(" ", " | ")
    ), 0


@pytest.fixture(scope="module")
def untrained(spark):
    return train_quality_model(
        make_documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )


def test_metrics_match_reference_implementation(spark, untrained):
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(unique_words[:49]),
        " ".join(unique_words),
        " ".join(unique_words[:25] + ["x"] * 25),
        " ".join(unique_words[:24] + ["x"] * 26),
        "a b c\na b c\n\n\n \n \na b c \n<a> #1 * $ % & |",
        "a b c",
        "a b c",
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    scored_df = score_quality(make_documents(spark, input_rows), untrained)
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in input_rows]
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    expected_with_kept_flag = [(*row, not row[-1]) for row in expected]
    assert_same_rows(
        rows(scored_df, "doc_id", *METRIC_COLUMNS, "kept"), expected_with_kept_flag
    )
    assert_passed_through(scored_df, "kept", "n_words")
    assert score_quality(make_documents(spark, []), untrained).isEmpty()


def test_classifies_held_out_documents_by_quality(spark):
    docs_df = make_documents(
        spark,
        [(n, generate_labelled_text(n)[0]) for n in range(500)] + make_edge_case_rows(),
    )
    clean_labels = [(n, generate_labelled_text(n)[1]) for n in range(300)]
    noisy_labels = [
        (None, 1),
        (5, None),
        (7, 0),
        (8, 1),
        (9, 4),
        (1000, 1),
        (1020, 1),
        (99_999, 0),
    ]
    scored_df = score_quality(
        docs_df,
        train_quality_model(
            docs_df, table(spark, LABELS_SCHEMA, clean_labels + noisy_labels), 250
        ),
    )
    held_out_rows = rows(
        scored_df.filter("doc_id BETWEEN 300 AND 499"), "doc_id", "kept", "tier"
    )
    assert [kept for _, kept, _ in held_out_rows] == [
        n % 3 > 0 for n in range(300, 500)
    ]
    assert all(kept == (tier != "low") for _, kept, tier in held_out_rows)


def test_probabilities_are_calibrated_to_positive_label_rate(spark):
    rng = random.Random(1)
    docs_df = make_documents(
        spark, [(n, generate_labelled_text(n)[0]) for n in range(1800)]
    )
    noisy_labels = [
        (n, generate_labelled_text(n)[1] ^ (rng.random() < 0.2)) for n in range(1500)
    ]
    scored_df = score_quality(
        docs_df,
        train_quality_model(docs_df, table(spark, LABELS_SCHEMA, noisy_labels), 1500),
    )
    held_out_df = scored_df.filter("doc_id >= 1500").selectExpr(
        "doc_id % 3 > 0 good", "probability"
    )
    mean_probabilities = dict(rows(held_out_df.groupBy("good").avg("probability")))
    assert mean_probabilities == pytest.approx({False: 0.2, True: 0.8}, abs=0.08)


def test_all_negative_labels_reject_every_document(spark):
    docs_df = make_documents(spark, [(n, generate_text(n, 60)) for n in range(12)])
    model = train_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, [(n, 0) for n in range(8)])
    )
    assert set(rows(score_quality(docs_df, model), "base_failed", "kept")) == {
        (False, False)
    }

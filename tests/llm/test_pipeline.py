from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpora import (
    assert_passed_through,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text("passage", 60)
CLEAN, JUNK = range(60), range(60, 90)
COPY, NEAR_COPY, FIRST_PASTE, LATER_PASTE, ONLY_PASTE = range(100, 105)


def round_trip_parquet(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def write_corpus(spark, corpus_dir, input_rows):
    sources = ["a", "b", "c", None]
    docs = [
        (n, text, None, sources[(n or 0) % 4], text and len(text) or None)
        for n, text in input_rows
    ]
    labels = [(n, int(n in CLEAN)) for n, _ in input_rows if n in range(0, 90, 2)]
    round_trip_parquet(
        table(spark, "doc_id long, quality int", labels), corpus_dir / "labels.parquet"
    )
    return round_trip_parquet(
        with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, docs)),
        corpus_dir / "documents.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {n: generate_text(n, 2000 if n == 1 else 100 + n) for n in CLEAN}
    texts |= {n: generate_text(n, 100).replace(" ", "### ") for n in JUNK}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: apply_random_edits(texts[1], 1),
        ONLY_PASTE: PASSAGE,
    }
    texts |= {
        n: f"{generate_text(n, 80)} {PASSAGE} {generate_text(-n, 80)}"
        for n in (FIRST_PASTE, LATER_PASTE)
    }
    results = [write_corpus(spark, tmp_path, list(texts.items()))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            round_trip_parquet(
                stage(spark, results[-1], str(tmp_path)), tmp_path / name
            )
        )
    input_df, filtered_df, doc_deduped_df, span_deduped_df, mixed_df, packed_df = (
        results
    )

    assert dict(rows(filtered_df, "doc_id", "text")) == {
        n: texts[n] for n in texts if n not in JUNK
    }
    assert rows(doc_deduped_df, "doc_id") == [
        (n,) for n in (*CLEAN, FIRST_PASTE, LATER_PASTE, ONLY_PASTE)
    ]
    texts[LATER_PASTE] = texts[LATER_PASTE].replace(f" {PASSAGE}", "")
    retained_ids = (*CLEAN, FIRST_PASTE, LATER_PASTE)
    assert rows(span_deduped_df, "doc_id", "text", "n_chars") == [
        (n, texts[n], len(texts[n])) for n in retained_ids
    ]
    sample_counts = Counter(rows(mixed_df, "doc_id"))
    assert set(sample_counts.values()) == {1, 2}
    assert Counter(rows(packed_df.filter("start = 0"), "doc_id")) == sample_counts
    for result_df in (filtered_df, doc_deduped_df, span_deduped_df, mixed_df):
        assert result_df.dtypes == input_df.dtypes
        assert_passed_through(result_df)
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == rows(packed_df)


@pytest.mark.parametrize(
    ("name", "count"),
    [("quality_rules", 8), ("simhash_near_dedup", 10), ("suffix_array_dedup", 14)],
)
def test_filtering_stages_handle_edge_case_rows(spark, tmp_path, name, count):
    docs_df = write_corpus(spark, tmp_path, make_edge_case_rows())
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect())
        == count
    )


def test_mixing_and_packing_handle_edge_case_rows(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, make_edge_case_rows())
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    assert set(rows(mixed_df, "doc_id", "text")) == {
        row for row in make_edge_case_rows() if (row[1] or "").strip()
    }
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert rows(packed_df.filter("start = 0"), "doc_id") == rows(docs_df, "doc_id")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

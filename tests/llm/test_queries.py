"""Tests for the predefined queries, run against the sample corpus."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logtimeline.llm import queries
from tests.comparison import assert_same_rows, rows
from tests.llm import plain
from tests.llm.corpora import make_edge_case_rows

TABLES = ("documents", "labels", "embeddings")


@pytest.fixture(scope="module")
def corpus(data_dir, tmp_path_factory) -> str:
    """Combine the smallest sample corpus with edge-case rows and return the path."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    short_docs = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if len(text or "") < 10_000
    ]
    edge_case_records = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in short_docs],
        "labels": [{"doc_id": None, "quality": 1}, {"doc_id": 1000}],
        "embeddings": [
            {"vec_id": 1000},
            {"vec_id": 1020, "embedding": [float("nan")] * 64},
        ],
    }
    for name in TABLES:
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(edge_case_records[name], sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def sql(corpus, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(corpus, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.quality_verdicts, "quality_measures"),
        (queries.license_findings, "license_markers"),
        (queries.nearest_embeddings, "nearest_embeddings"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, name):
    columns, expected = sql(corpus, queries.load_reference_sql(name))
    assert expected
    assert_same_rows(rows(query(spark, corpus), *columns), expected)


def test_predicts_language_of_held_out_documents(spark, corpus):
    ground_truth = dict(
        sql(corpus, "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL")[1]
    )
    predictions_df = queries.predicted_languages(spark, corpus).where("held_out")
    matches = [
        ground_truth[n] == lang
        for n, lang in rows(predictions_df, "doc_id", "lang_pred")
        if n in ground_truth
    ]
    assert len(matches) > 30 and sum(matches) >= 0.95 * len(matches)


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, corpus):
    _, docs = sql(corpus, "SELECT doc_id, text FROM documents")
    expected = [(doc_id, f"{plain.fingerprint(text):016x}") for doc_id, text in docs]
    assert_same_rows(
        rows(queries.near_duplicates(spark, corpus), "doc_id", "fingerprint"), expected
    )


def test_source_weights_cycle_through_five_two_one(spark, corpus):
    targets_df = (
        queries.curriculum_mix(spark, corpus)
        .select("source", "source_size", "target")
        .distinct()
    )
    null_source, *named_sources = rows(targets_df)
    sources = [
        (*row[1:], (5, 2, 1)[n % 3])
        for n, row in enumerate([*named_sources, null_source])
    ]
    rate = max(target / weight for _, target, weight in sources)
    assert all(
        target == pytest.approx(min(2 * size, rate * w)) for size, target, w in sources
    )
    assert sum(row[1] for row in sources) == pytest.approx(
        1.5 * sum(row[0] for row in sources)
    )


@pytest.mark.parametrize(
    "query",
    [queries.sharded_documents, queries.license_findings, queries.curriculum_mix],
)
def test_query_plan_has_no_python_operators_or_nested_loop_joins(
    spark, corpus, capsys, query
):
    query(spark, corpus).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )

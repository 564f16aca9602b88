"""Builders for small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.llm.batches import ddl_to_arrow_schema

# Column names used by the operators, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "row words spans start end doc_rank text_hash size draw queue root fingerprint slot label "
    "length section place hash id kept margin notices n_words positions position epoch weights"
).split()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).coalesce(3)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in [*CLASHING_COLUMNS, "a.b c"]})


def assert_passed_through(df: DataFrame, *overwritten_columns: str) -> None:
    assert len(set(df.columns)) == len(df.columns)
    first_row = df.first()
    assert all(
        first_row[name] == "own"
        for name in {*CLASHING_COLUMNS, "a.b c"} - set(overwritten_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = [
        "ka",
        "lo",
        "mi",
        "ner",
        "su",
        "té",
        "ba",
        "do",
        "ring",
        "ve",
        "sha",
        "pu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int = 1) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with nulls, empty and very long texts, unusual characters, duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "no break   wide\x1cseparator \x00 nul \U0001f600 İK ΣΑΣ é ́",
        "\n\n" + generate_text("framed", 60).replace(" ", " \t", 7) + "\r\n",
        "again " * 400,
        generate_text("long", 160_000),
    ]
    duplicate_row = (first_id + 20, generate_text("twice", 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text("same id", 70)),
        (None, generate_text("no id", 70)),
        (None, duplicate_row[1]),
        (None, None),
        (-(1 << 62), generate_text("least id", 70)),
    ]

"""Queries that run the corpus operators with production settings, given a session and a corpus.

A corpus is a directory with the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality) and `embeddings` (vec_id, embedding).
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtimeline.llm.frames import nested_literal
from logtimeline.llm.language import (
    UNDETERMINED,
    identify_language,
    train_language_dictionaries,
)
from logtimeline.llm.license_templates import FAMILY_MARKERS
from logtimeline.llm.licenses import build_license_index, scan_licenses
from logtimeline.llm.mixing import schedule_documents, build_training_order, word_count
from logtimeline.llm.packing import bucket_sequences, tokenize_and_chunk
from logtimeline.llm.paragraphs import deduplicate_paragraphs
from logtimeline.llm.quality import score_quality, train_quality_model
from logtimeline.llm.search import exact_top_k, quantize
from logtimeline.llm.sharding import assign_shards, build_lookup_table
from logtimeline.llm.simhash import find_near_duplicate_groups
from logtimeline.llm.suffixes import deduplicate_passages
from logtimeline.llm.tokens import WordEncoder
from logtimeline.workspace import materialize

SHARDS = 256
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
# Weights at the start and end of training, assigned to sources round-robin. They average 5, 2, 1.
CURRICULUM = [[6.5, 3.5], [1.0, 3.0], [0.5, 1.5]]


def sharded_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document a lookup table slot and one of 256 equally weighted shards."""
    lookup_table = build_lookup_table(f"shard-{index:03}" for index in range(SHARDS))
    return assign_shards(read_table(spark, corpus, "documents"), lookup_table)


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters and classifier."""
    docs = _read_texts(spark, corpus)
    model = train_quality_model(docs, read_table(spark, corpus, "labels"))
    return score_quality(docs, model).drop("text")


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's licence labels and top score. `base` columns cover family markers."""
    docs = _read_texts(spark, corpus)
    scanned = scan_licenses(docs, build_license_index(docs))
    markers = F.filter(
        "notices",
        lambda notice: notice.verbatim & (notice.template < len(FAMILY_MARKERS)),
    )

    def format_labels(column: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{column}.label")), ",")

    return scanned.withColumn("markers", markers).select(
        "doc_id",
        "n_words",
        F.size("markers").cast("long").alias("n_base"),
        F.array_min("markers.start").alias("first_word"),
        F.array_max("markers.start").alias("last_word"),
        format_labels("markers").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def texts_without_repeated_paragraphs(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove paragraphs that have a near-duplicate in an earlier document."""
    return deduplicate_paragraphs(_read_texts(spark, corpus))


def texts_without_repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return deduplicate_passages(_read_texts(spark, corpus))


def predicted_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on 75% of the documents.

    `score` is the margin over the runner-up, and `rejected` flags margins too small to be reliable.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, corpus, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"),
        train_language_dictionaries(docs.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_language").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, corpus))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return exact_top_k(vectors, queries, k=20)


def packed_sequences(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return training sequences with token id checksums. Each is a single chunk at offset 0."""
    chunks = document_chunks(_read_texts(spark, corpus), tokenizer_dir)
    sequences = bucket_sequences(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )
    return sequences.select(*sequence_columns())


def curriculum_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words the mix takes from each document, in order of first use."""
    docs = read_table(spark, corpus, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    scheduled = schedule_documents(
        sizes, source_schedules(sizes), MIX_BUDGET, MIX_EPOCHS, F.col("size")
    )
    first_uses = build_training_order(scheduled, keep_unused=True).filter(
        "epoch IS NULL OR epoch = 0"
    )
    return first_uses.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "position"
    )


def source_schedules(docs: DataFrame) -> DataFrame:
    """Assign `CURRICULUM` schedules round-robin to sources in code point order, with null last."""
    row_number = F.row_number().over(
        Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
    )
    weights = nested_literal(CURRICULUM, "array<array<double>>")[
        (row_number - 1) % len(CURRICULUM)
    ]
    return docs.select("source").distinct().withColumn("weights", weights)


def document_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk a stored table in order. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    encoder = WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return tokenize_and_chunk(docs, encoder, END_OF_DOCUMENT_ID, by_file=True)


def sequence_columns() -> list[Column | str]:
    """Return the columns of a sequence manifest."""
    offset = F.lit(0).cast("long").alias("offset")
    return [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        offset,
        "batch",
    ]


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load an independent DuckDB reference query, which reads views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _read_texts(spark: SparkSession, corpus: str) -> DataFrame:
    return read_table(spark, corpus, "documents").select("doc_id", "text")

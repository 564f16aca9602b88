"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Results are materialized between stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.llm import queries
from logtimeline.llm.frames import unpack_row, pack_row
from logtimeline.llm.mixing import schedule_documents, build_training_order
from logtimeline.llm.packing import bucket_sequences
from logtimeline.llm.quality import score_quality, train_quality_model
from logtimeline.llm.simhash import drop_near_duplicates
from logtimeline.llm.suffixes import deduplicate_passages
from logtimeline.workspace import delete_materialized, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using the quality rules and a classifier trained on the corpus labels.

    Null, empty and short texts are dropped. Duplicate rows are all kept or all dropped.
    """
    model = train_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return _restore_columns(
        score_quality(_pack_row_with_inputs(docs), model).filter("kept")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row (nulls last) of each cluster linked by SimHash distance <= 4."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, updating `n_chars` where needed.

    Documents with every word removed are dropped. Those with no words or no removals are unchanged.
    """
    deduped = deduplicate_passages(_pack_row_with_inputs(docs))
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return _restore_columns(
        deduped.filter(is_unchanged | F.expr("removed_words < n_words")),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per use in the curriculum (at most twice), in training order.

    Documents with no words are dropped. Null is treated as a separate source.
    """
    schedules = queries.source_schedules(docs)
    scheduled = schedule_documents(
        _pack_row_with_inputs(docs), schedules, queries.MIX_BUDGET, queries.MIX_EPOCHS
    )
    return _restore_columns(build_training_order(scheduled))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences of token ids, numbered in the order of the materialized mix.

    A document used twice is packed twice. A null text yields only the end-of-document token.
    """
    sequences = bucket_sequences(queries.document_chunks(docs))
    with_checksums = sequences.withColumn("ids_crc32", F.crc32("token_ids"))
    return with_checksums.select(*queries.sequence_columns(), "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's `documents` table. Empty input gives empty output."""
    docs = source = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous is not source:
            delete_materialized(previous)
    return docs


def _pack_row_with_inputs(docs: DataFrame) -> DataFrame:
    """Select operator inputs and pack the row into a struct to avoid column name collisions."""
    packed_row = pack_row().withField("text", F.lit(None).cast("string")).alias("row")
    return docs.select("doc_id", "text", "source", packed_row)


def _restore_columns(df: DataFrame, **overrides) -> DataFrame:
    return unpack_row(df, text=F.col("text"), **overrides)

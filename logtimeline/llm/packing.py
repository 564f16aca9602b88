"""Pack documents into training sequences with power-of-two lengths.

Implements Pouransari et al., "Dataset Decomposition" (2024). A document of 5,000 tokens is split
into sequences of 4096, 512, 256, 128 and 8. Sequences never need padding or cross document
boundaries, and each batch is drawn from a single length bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.llm.batches import ddl_to_arrow_schema, lengths_to_offsets, slice_batch
from logtimeline.llm.frames import nested_literal
from logtimeline.llm.tokens import TOKEN_TYPE, Encoder
from logtimeline.workspace import materialize

MAX_TOKENS = 4096
BATCH_TOKENS = 1 << 19

_SLICE_BYTES = 4 << 20
_CHUNK_SCHEMA = """doc_id long, start long, length long, doc_tokens long, token_ids binary,
    section struct<file: string, offset: long, task: int>, place long"""


def tokenize_and_chunk(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    max_tokens: int = MAX_TOKENS,
    by_file: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into power-of-two chunks, longest first.

    Args:
        by_file: order documents by file name and offset, preserving a sorted table's write order.
            Requires a plain file scan. If false, documents keep the DataFrame's order.

    Returns:
        One row per chunk: `doc_id`; its `start` offset within the document's `doc_tokens`; its
        `length`; its `token_ids` as little-endian uint32 values; and two ordering columns for
        `bucket_sequences`. Null or empty text produces one chunk containing only `end_id`. Each row
        is chunked independently, including duplicates and rows with a null id. Other columns are
        ignored, and empty input produces empty output.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError("max_tokens must be a power of two")
    arrow_schema = ddl_to_arrow_schema(_CHUNK_SCHEMA)
    # Workers reuse broadcast values across tasks, which preserves the encoder's cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_cache.value.setdefault("encoder", encoder).encode
        lengths = max_tokens >> np.arange(max_tokens.bit_length())
        bucket_counts = np.zeros(len(lengths), np.int64)
        for batch in batches:
            for part in slice_batch(batch, _SLICE_BYTES):
                ids, offsets = encode(part["text"])
                ids = np.insert(ids, offsets[1:], end_id)
                doc_tokens = np.diff(offsets) + 1
                row_indices, buckets = _power_of_two_chunks(doc_tokens, lengths)
                chunk_offsets = lengths_to_offsets(lengths[buckets])
                columns = [
                    part["doc_id"].take(row_indices),
                    chunk_offsets[:-1] - lengths_to_offsets(doc_tokens)[row_indices],
                    lengths[buckets],
                    doc_tokens[row_indices],
                    _binary_slices(ids, chunk_offsets),
                    part["section"].take(row_indices),
                    bucket_counts[buckets] + _cumulative_counts(buckets),
                ]
                bucket_counts += np.bincount(buckets, minlength=len(lengths))
                yield pa.record_batch(columns, schema=arrow_schema)

    texts = docs.select(F.col("doc_id").cast("long"), "text", _input_split_key(by_file))
    return texts.toDF("doc_id", "text", "section").mapInArrow(
        chunk_documents, _CHUNK_SCHEMA
    )


def bucket_sequences(chunks: DataFrame, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign each chunk from `tokenize_and_chunk` a sequence id and a batch in its length bucket.

    Adds a zero-based `sequence_id`, numbered across buckets from longest to shortest, and `batch`,
    numbered within each bucket. Every batch except a bucket's last holds `batch_tokens` tokens, or
    one sequence if that is longer. Document order is preserved within each bucket. Only the counts
    per task and bucket are sorted, not the chunks themselves.
    """
    chunks = materialize(chunks)
    split_stats = materialize(
        chunks.groupBy("length", "section").agg(
            F.count("*").alias("n"), F.min("place").alias("first")
        )
    )
    first_ids, total = {}, 0
    for length, count in sorted(
        split_stats.groupBy("length").sum("n").collect(), reverse=True
    ):
        first_ids[length], total = total, total + count

    running_count = F.sum("n").over(Window.partitionBy("length").orderBy("section"))
    offset = running_count - F.col("n") - F.col("first")
    split_offsets = materialize(
        split_stats.select("length", "section", offset.alias("shift"))
    )
    index_in_bucket = F.col("place") + F.col("shift")
    first_id = nested_literal(first_ids, "map<string, long>")[
        F.col("length").cast("string")
    ]
    sequences_per_batch = F.greatest(F.floor(batch_tokens / F.col("length")), F.lit(1))
    return chunks.join(split_offsets, ["length", "section"]).select(
        *chunks.drop("section", "place").columns,
        (first_id + index_in_bucket).alias("sequence_id"),
        F.call_function("div", index_in_bucket, sequences_per_batch).alias("batch"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet to a new path, partitioned by length. Each batch is sorted within one file."""
    batches = sequences.repartition("length", "batch").sortWithinPartitions(
        "length", "sequence_id"
    )
    batches.write.partitionBy("length").parquet(path)


def _input_split_key(by_file: bool) -> Column:
    """Identify the split that a task reads sequentially, with a key that sorts in input order."""
    return F.struct(
        (F.input_file_name() if by_file else F.lit("")).alias("file"),
        (F.input_file_block_start() if by_file else F.lit(0).cast("long")).alias(
            "offset"
        ),
        F.spark_partition_id().alias("task"),
    )


def _power_of_two_chunks(
    doc_tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length bucket index of each chunk, in order."""
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    return np.divmod(np.repeat(np.arange(counts.size), counts.ravel()), len(lengths))


def _cumulative_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    return np.argsort(order) - np.searchsorted(values[order], values)


def _binary_slices(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * TOKEN_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

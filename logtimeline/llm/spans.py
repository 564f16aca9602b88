"""Extract and remove word spans. A span is a zero-based word range from `start` to `end`."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.batches import list_offsets, map_slices, apply_arrow_udf
from logtimeline.llm.frames import (
    DOCUMENT_KEY,
    expand_struct,
    select_with_document_key,
    unpack_row,
    pack_row,
)
from logtimeline.llm.words import WordBatch
from logtimeline.workspace import materialize

_SPAN_REMOVAL_FIELDS = {
    "text": "binary",
    "n_words": "long",
    "shared_words": "long",
    "removed_words": "long",
    "removed_spans": "array<struct<start: int, end: int>>",
}


def with_span_words(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each span's `words`, joined by single spaces. Spans must include the document key."""
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("*")).alias("spans")
    )
    texts = (
        select_with_document_key(docs, "text")
        .dropDuplicates(DOCUMENT_KEY)
        .join(spans_by_doc, DOCUMENT_KEY)
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*spans.dtypes, ("words", "binary")]
    )
    return map_slices(texts.select("text", "spans"), _extract_span_words, schema)


def group_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Group spans by document and materialize the result.

    Each span must include its document key and `first_rank`, the lowest rank of any document
    containing it. Returns one row per document, even if the document has duplicate rows.
    """
    span = F.struct(
        "start", "end", (F.col("doc_rank") > F.col("first_rank")).alias("is_later")
    )
    return materialize(
        spans.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("spans"))
    )


def remove_duplicate_spans(
    docs: DataFrame, duplicate_spans: DataFrame, min_words: int
) -> DataFrame:
    """Remove each duplicate span from every document except the first that contains it.

    Args:
        duplicate_spans: output of `group_duplicate_spans`.
        min_words: minimum span length, applied after merging adjacent and overlapping spans.

    Returns:
        Every row of `docs`, with the remaining `text`, the original `n_words`, `shared_words`
        (count also found in another document), `removed_words` (count also found in an earlier
        document) and `removed_spans`. A span removed mid-text is replaced by a newline if the
        removed range contained one, otherwise by a space.
    """
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SPAN_REMOVAL_FIELDS.items()
    )
    removal = apply_arrow_udf(
        partial(_remove_spans_from_batch, min_words=min_words),
        schema,
        "row.text",
        "spans",
    )
    joined = select_with_document_key(docs, pack_row()).join(
        duplicate_spans, DOCUMENT_KEY, "left"
    )
    output_columns = {name: F.col(name) for name in _SPAN_REMOVAL_FIELDS}
    output_columns["text"] = F.coalesce(F.col("text").cast("string"), "row.text")
    return unpack_row(joined.select("row", expand_struct(removal)), **output_columns)


def _extract_span_words(texts: pa.Array, spans: pa.Array) -> list:
    words = WordBatch(texts)
    flat_spans = spans.flatten()
    text_offsets = np.repeat(words.bounds[:-1], np.diff(list_offsets(spans)))
    starts, ends = (
        text_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    return [*flat_spans.flatten(), words.phrases(starts, ends)]


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array, min_words: int) -> list:
    """Compute the output fields of `remove_duplicate_spans`, with null for unchanged texts."""
    words = WordBatch(texts)
    offsets = list_offsets(spans)
    starts, ends, is_later = (
        field.to_numpy(False) for field in spans.flatten().flatten()
    )
    shared_words, removed_words = np.zeros((2, len(texts)), np.int64)
    cleaned_texts = [None] * len(texts)
    removed_spans = [[]] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        span_indices = np.arange(offsets[row], offsets[row + 1])
        later_indices = span_indices[is_later[span_indices]]
        shared = _merged(starts[span_indices], ends[span_indices], min_words)
        removed = removed_spans[row] = _merged(
            starts[later_indices], ends[later_indices], min_words
        )
        shared_words[row] = sum(end - start for start, end in shared)
        removed_words[row] = sum(end - start for start, end in removed)
        if removed:
            cleaned_texts[row] = _remove_spans_from_text(
                words.texts[row], *words.byte_offsets(row), removed
            )
    return [cleaned_texts, words.counts, shared_words, removed_words, removed_spans]


def _merged(
    starts: np.ndarray, ends: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    intervals = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return [(start, end) for start, end in intervals if end - start >= min_words]


def _remove_spans_from_text(
    text: bytes, word_starts: np.ndarray, word_ends: np.ndarray, spans: list[tuple]
) -> bytes:
    parts, cursor = [], 0
    for start, end in spans:
        gap_start = word_ends[start - 1] if start else 0
        parts.append(text[cursor:gap_start])
        cursor = word_starts[end] if end < len(word_starts) else len(text)
        if start and end < len(word_starts):
            parts.append(b"\n" if b"\n" in text[gap_start:cursor] else b" ")
    return b"".join([*parts, text[cursor:]])

"""Compression-based language identification using one Zstandard dictionary per language."""

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.batches import as_bytes, apply_arrow_udf
from logtimeline.llm.frames import expand_struct, unpack_row, pack_row
from logtimeline.workspace import delete_materialized, materialize

UNDETERMINED = "und"
# Cap the number of languages because every task holds all dictionaries in memory.
MAX_LANGUAGES = 256

# Compress in chunks so that a long text's own history does not outweigh the dictionary.
_CHUNK_BYTES = 2048
_ASCII_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def train_language_dictionaries(
    docs: DataFrame, texts_per_language: int = 512, characters_per_text: int = 256
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang` from sampled text.

    The sample is the middle `characters_per_text` of up to `texts_per_language` distinct texts.
    Each language's texts are hashed into that many slots, and the text with the minimum hash in
    each slot is selected. Rows with a null language or no letters are ignored.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.xxhash64("text").alias("draw"))
    slot = F.pmod("draw", F.lit(texts_per_language)).alias("slot")
    min_hashes = materialize(
        labelled.groupBy("lang", slot).agg(F.min("draw").alias("draw"))
    )
    if min_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} languages")

    start = (F.greatest(F.length("text") - characters_per_text, F.lit(0)) / 2).cast(
        "int"
    ) + 1
    middle = F.substring("text", start, characters_per_text).cast("binary")
    samples = labelled.join(F.broadcast(min_hashes), ["lang", "draw"]).select(
        "lang", "slot", middle
    )
    excerpts = defaultdict(list)
    for language, _, excerpt in sorted(samples.distinct().collect()):
        excerpts[language].append(_normalize_text(excerpt))
    delete_materialized(min_hashes)
    return {language: b" ".join(parts) for language, parts in excerpts.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Label each document with the language whose dictionary compresses its full text best.

    Only the `text` column is used. Case, digits and ASCII punctuation are ignored.

    Returns:
        One row per input row, including duplicates, with the columns below. Empty input produces
        empty output.

        - `best_language`: the language with the smallest compressed size, with ties broken by
          name. It is `und` if the text is null or has no letters, or if there are no dictionaries.
        - `margin`: the relative size reduction over the runner-up, from 0 to 1. A single language
          is compared against a blank dictionary.
        - `language`: `best_language`, or `und` if the margin is below `min_margin`.
    """
    classify = partial(_classify, codecs=_LazyCompressors(dictionaries))
    predictions = apply_arrow_udf(
        classify, "best_language string, margin double", "text"
    )
    best_language = F.col("best_language")
    margin = F.col("margin")
    return unpack_row(
        docs.select(pack_row(), expand_struct(predictions)),
        best_language=best_language,
        margin=margin,
        language=F.when(margin >= min_margin, best_language).otherwise(UNDETERMINED),
    )


class _LazyCompressors:
    """Per-language compressors, created on first use in a task because they cannot be pickled."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.languages = sorted(dictionaries)
        samples = [dictionaries[language] for language in self.languages]
        if len(samples) < 2:
            samples.append(b"")
        # Pad the samples to equal length so that all compressors use the same parameters.
        self._samples = [sample.rjust(max(map(len, samples))) for sample in samples]

    def sizes(self, text: bytes) -> list[int]:
        """Return the compressed size of `text` with each dictionary."""
        chunks = [
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        return [
            sum(map(len, map(codec.compress, chunks))) for codec in self._compressors
        ]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_build_compressor(sample) for sample in self._samples]


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_CHUNK_BYTES, dict_size=len(sample), min_match=4
    )
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _classify(texts: pa.Array, codecs: _LazyCompressors) -> list:
    languages = [UNDETERMINED] * len(texts)
    margins = np.zeros(len(texts))
    for i, text in enumerate(map(_normalize_text, as_bytes(texts))):
        if text and codecs.languages:
            sizes = codecs.sizes(b" " + text + b" ")
            best_idx = sizes.index(min(sizes[: len(codecs.languages)]))
            min_size = sizes.pop(best_idx)
            languages[i], margins[i] = codecs.languages[best_idx], max(
                1 - min_size / min(sizes), 0
            )
    return [languages, margins]


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and join its words with single spaces; empty if it has no letters."""
    lowered = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, lowered)):
        return b""
    return b" ".join(lowered.encode().translate(_ASCII_LETTERS_ONLY).split())

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logtimeline.llm import tokens
from logtimeline.llm.packing import bucket_sequences, tokenize_and_chunk, write_buckets
from logtimeline.llm.tokens import Encoder, WordEncoder
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_text

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(get_tokenizer_path(WORD_BPE))


@pytest.mark.parametrize(
    ("kind", "name"), [(WordEncoder, WORD_BPE), (Encoder, BYTE_BPE)]
)
def test_encoders_match_reference_tokenizer(monkeypatch, kind, name):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 100)
    texts = [text for _, text in make_edge_case_rows()] + [
        "It's 12 o'clock , 's<|endoftext|>x   \x85"
    ]
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder_under_test = kind(get_tokenizer_path(name))
    for batch in (texts, texts[:3], texts[3:6], texts[4:7]):
        ids, offsets = encoder_under_test.encode(pa.array(batch, pa.string()))
        expected = [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cached_token_ids_are_independent_of_context(encoder):
    rng = random.Random(6)
    fragments = [
        *"aBéÉßÿ×'.,!<|>7 \n\u0301\xa0",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(5000)]
    reference_encoder = Encoder(get_tokenizer_path(WORD_BPE))
    for actual, expected in zip(
        encoder.encode(pa.array(texts)), reference_encoder.encode(pa.array(texts))
    ):
        assert np.array_equal(actual, expected)


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError):
        WordEncoder(get_tokenizer_path(BYTE_BPE))


def test_documents_are_split_into_power_of_two_chunks(spark, encoder):
    input_rows = [
        (num_tokens, "a " * (num_tokens - 1))
        for num_tokens in (1, 2, 4095, 4096, 4097, 8192)
    ] + make_edge_case_rows()
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    expected = []
    for doc_id, text in input_rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(4096, 1 << (len(ids) - start).bit_length() - 1)
            token_bytes = np.array(ids[start : start + length], "<u4").tobytes()
            expected.append((doc_id, start, length, len(ids), token_bytes))
            start += length
    sequences_df = bucket_sequences(
        tokenize_and_chunk(make_documents(spark, input_rows), encoder, end_id=2)
    )
    assert_same_rows(
        rows(sequences_df, "doc_id", "start", "length", "doc_tokens", "token_ids"),
        expected,
    )
    sequence_lengths = rows(sequences_df, "sequence_id", "length")
    assert sequence_lengths == list(
        enumerate(sorted((row[2] for row in expected), reverse=True))
    )


def test_batches_are_full_and_preserve_file_order(spark, encoder, tmp_path):
    docs_df = make_documents(
        spark, [(n, generate_text(n, n % 37 + n // 4)) for n in range(200)]
    )
    docs_df.repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(f"{tmp_path}/in")
    chunks_df = tokenize_and_chunk(
        spark.read.parquet(f"{tmp_path}/in"), encoder, 2, max_tokens=64, by_file=True
    )
    write_buckets(bucket_sequences(chunks_df, batch_tokens=32), f"{tmp_path}/out")
    output_rows = rows(
        spark.read.parquet(f"{tmp_path}/out"),
        "sequence_id",
        "length",
        "batch",
        "doc_id",
        "start",
    )
    for length in (1, 2, 4, 8, 16, 32, 64):
        bucket = [row[2:] for row in output_rows if row[1] == length]
        assert [row[1:] for row in bucket] == sorted(row[1:] for row in bucket)
        *full_batch_sizes, last_batch_size = Counter(
            batch for batch, _, _ in bucket
        ).values()
        assert (
            set(full_batch_sizes) == {max(32 // length, 1)}
            and last_batch_size <= full_batch_sizes[0]
        )


def test_empty_corpus_returns_no_sequences(spark, encoder):
    assert bucket_sequences(
        tokenize_and_chunk(make_documents(spark, []), encoder, 2)
    ).isEmpty()
    with pytest.raises(ValueError):
        tokenize_and_chunk(make_documents(spark, []), encoder, 2, max_tokens=1000)

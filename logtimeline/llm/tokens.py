"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import re
from collections.abc import Iterable, Iterator
from copy import deepcopy
from functools import cached_property
from itertools import batched, chain, islice, pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from logtimeline.llm.batches import as_bytes, list_offsets, lengths_to_offsets
from logtimeline.llm.words import WordBatch

TOKEN_TYPE = np.dtype("<u4")

_CACHED_WORDS = 600_000
_WORD_BATCH_SIZE = 256
# Latin-1 letters, and a pattern matching UTF-8 words made up of them.
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD_PATTERN = re.compile(rb"(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++")
_WORD_TERMINATORS = (punctuation + " ").encode()
_PROBE_TEXT = f"One  TWO,\tthree's\n\n4 {_LATIN_LETTERS} é, \r\n" + " end".join(
    punctuation
)


class Encoder:
    """Encodes whole texts without adding special tokens. Executors need no tokenizer file."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text("utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        strings = [text.decode(errors="replace") for text in as_bytes(texts)]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_TYPE
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(Encoder):
    """Caching encoder for case-insensitive tokenizers that encode each word independently.

    Produces the same ids as `Encoder`, several times faster. The tokenizer must drop whitespace
    and split words from trailing punctuation. A text's ids are then the concatenation of its
    words' ids, so each task encodes a word once and caches the result. Words of Latin letters need
    no pre-tokenization and are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._known: dict[bytes, bytes] = {}
        encoder_copy = deepcopy(self)
        added_tokens = [
            token.content
            for token in encoder_copy._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        if not np.array_equal(
            encoder_copy.encode(probe)[0], Encoder.encode(encoder_copy, probe)[0]
        ):
            raise ValueError(
                "This tokenizer encodes case or white space; it needs a plain Encoder"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch(texts)
        if len(self._known) > _CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = dict(islice(self._known.items(), _CACHED_WORDS // 2))
        packed_ids = list(map(self._known.get, words.vocabulary))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses, self._learn([words.vocabulary[i] for i in cache_misses])
        ):
            packed_ids[index] = ids

        offsets = (
            lengths_to_offsets(np.fromiter(map(len, packed_ids), np.int64))
            // TOKEN_TYPE.itemsize
        )
        ids_by_word = pa.LargeListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), TOKEN_TYPE)
        )
        ids_by_position = ids_by_word.take(words.window_ids(1))
        return (
            ids_by_position.flatten().to_numpy(),
            list_offsets(ids_by_position)[words.bounds],
        )

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Encode and cache new words, returning their packed ids. Each word must end in a space."""
        cache = self._known
        word_parts = {}
        fallback_words = set()
        for word in words:
            stem = word.rstrip(_WORD_TERMINATORS)
            if stem.isalpha() or _LATIN_WORD_PATTERN.fullmatch(stem):
                word_parts[word] = stem.lower() + b" ", word[len(stem) :]
            else:
                fallback_words.add(word)
        uncached_stems = {stem for stem, _ in word_parts.values() if stem not in cache}
        fallback_words.update({suffix for _, suffix in word_parts.values()})
        cache.update(_encode_words(self._model, uncached_stems, self._spellings))
        cache.update(_encode_words(self._tokenizer, fallback_words, {}))
        cache.update(
            {
                word: cache[stem] + cache[suffix]
                for word, (stem, suffix) in word_parts.items()
            }
        )
        return [cache[word] for word in words]

    @cached_property
    def _model(self) -> Tokenizer:
        return Tokenizer(self._tokenizer.model)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each Latin letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_letter(letter: str) -> str:
            letter = normalizer.normalize_str(letter) if normalizer else letter
            pieces = (
                pre_tokenizer.pre_tokenize_str(letter)
                if pre_tokenizer
                else [(letter, None)]
            )
            return "".join(piece for piece, _ in pieces)

        return {ord(letter): preprocess_letter(letter) for letter in _LATIN_LETTERS}


def _encode_words(
    tokenizer: Tokenizer, words: Iterable[bytes], translation_table: dict[int, str]
) -> Iterator[tuple[bytes, bytes]]:
    for batch in batched(words, _WORD_BATCH_SIZE):
        strings = (
            b"".join(batch)
            .decode(errors="replace")
            .translate(translation_table)
            .split(" ")[:-1]
        )
        encoding = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        packed_ids = np.array(encoding.ids, TOKEN_TYPE).tobytes()
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
        byte_ranges = pairwise((offsets * TOKEN_TYPE.itemsize).tolist())
        yield from zip(batch, [packed_ids[start:end] for start, end in byte_ranges])

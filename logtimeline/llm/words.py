"""Represent the words in a batch of texts as flat arrays for vectorized NumPy operations."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from logtimeline.llm.batches import as_bytes, concat_ranges, lengths_to_offsets

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """A batch of texts split into words. Positions are word indices across the whole batch.

    Attributes:
        texts: the UTF-8 encoded texts.
        bounds: word offsets; text `i` covers positions `bounds[i]` to `bounds[i + 1]` (exclusive).
        counts: the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        self.texts = as_bytes(texts)
        self._data = np.frombuffer(b"\n".join([*self.texts, b""]), np.uint8)
        self._blank = (self._data == 32) | ((self._data >= 9) & (self._data <= 13))
        word_boundaries = np.flatnonzero(np.diff(self._blank, prepend=True))
        self._starts = word_boundaries[0::2]
        self._ends = word_boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.repeat(np.arange(len(self.counts)), self.counts)[positions]
        return text_indices, positions - self.bounds[text_indices]

    def byte_offsets(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word within one text."""
        word_slice = slice(*self.bounds[text_index : text_index + 2])
        text_start = self._text_starts[text_index]
        return (
            self._starts[word_slice] - text_start,
            self._ends[word_slice] - text_start,
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end word positions of each non-blank line."""
        line_breaks = np.searchsorted(self._starts, np.flatnonzero(self._data == 10))
        line_bounds = np.union1d([0], line_breaks)
        return line_bounds[:-1], line_bounds[1:]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each `[start, end)` range, joined by single spaces."""
        normalized, offsets = self._spaced
        byte_starts = offsets[starts]
        byte_ends = np.maximum(offsets[ends] - 1, byte_starts)
        return [
            normalized[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all `length`-word windows that fit within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def window_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the next `length` words at each position, stable across tasks."""
        padded = np.pad(self._hashes, (0, length))
        hashes = self._hashes.copy()
        for shift in range(1, length):
            hashes *= _ODD_MULTIPLIER
            hashes += padded[shift : shift + len(self)]
        return hashes

    def window_ids(self, length: int) -> np.ndarray:
        """Return an id per position; ids are equal if and only if the next `length` words match."""
        word_ids = ids = self._encoded.indices.to_numpy().astype(np.int64)
        padded = np.pad(word_ids, (0, length))
        for shift in range(1, length):
            ids = dense_ids(ids * len(self) + padded[shift : shift + len(self)])
        return ids

    def minimisers(
        self, window_size: int, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select each window's minimiser: the leftmost `length`-word n-gram with the lowest hash.

        Windows are `window_size` words long. Identical windows select the same relative offset,
        wherever they occur.

        Returns:
            The minimiser positions and, for each, the start and end of the windows selecting it.
        """
        min_keys = np.pad(self.window_hashes(length) >> 32 << 32, (0, window_size))
        min_keys |= np.arange(len(min_keys), dtype=np.uint64)
        num_covered = 1
        num_candidates = window_size - length + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            num_covered += step
        starts = self.window_starts(window_size)
        positions = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
        first = np.flatnonzero(np.diff(positions, prepend=-1))
        last = np.flatnonzero(np.diff(positions, append=-1))
        return positions[first], starts[first], starts[last] + window_size

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by one space, and their byte offsets."""
        keep_mask = ~self._blank
        keep_mask[self._ends] = True
        normalized = self._data[keep_mask]
        offsets = lengths_to_offsets(self._ends - self._starts + 1)
        normalized[offsets[1:] - 1] = 32
        return normalized.tobytes(), offsets

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        normalized, offsets = self._spaced
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()

    @cached_property
    def vocabulary(self) -> list[bytes]:
        """The distinct words, each with a trailing space, indexed by `window_ids(1)`."""
        return as_bytes(self._encoded.dictionary)

    @cached_property
    def _hashes(self) -> np.ndarray:
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64
        )
        return vocabulary_hashes[self.window_ids(1)]


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as consecutive integer ids starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

"""MinHash LSH banding for paragraphs, with exact Jaccard verification of candidate pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from logtimeline.llm.batches import list_offsets, concat_ranges, lengths_to_offsets
from logtimeline.llm.forests import spanning_forest_edges
from logtimeline.llm.words import WordBatch


class Banding(NamedTuple):
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(similarity: float, recall: float, max_hashes: int = 64) -> Banding:
    """Find the longest bands (fewest false positives) that achieve `recall` at `similarity`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach recall {recall} at similarity {similarity}"
    )


def band_keys(shingles: np.ndarray, counts: np.ndarray, banding: Banding) -> np.ndarray:
    """Compute one row of band keys per set. Set `i` is the next `counts[i]` shingle hashes."""
    starts = lengths_to_offsets(counts)[:-1]
    keys = np.zeros((banding.bands, len(counts)), np.uint64)
    mixed_hashes = shingles ^ (shingles >> 29)
    for band, row in np.ndindex(*banding):
        multiplier = np.uint64(xxhash.xxh64_intdigest(f"{band} {row}".encode()) | 1)
        keys[band] += np.minimum.reduceat(mixed_hashes * multiplier, starts)
    return keys.T.astype(np.int64, order="C")


def similar_members(
    tiles: pa.Array, shingle_words: int, similarity: float
) -> list[np.ndarray]:
    """Return spanning forest edges between tile members that meet the Jaccard threshold.

    A tile is a list of (node, words). Shingles are compared by their words, not by their hashes.
    """
    nodes, texts = tiles.flatten().flatten()
    sets = _ShingleSets(WordBatch(texts), shingle_words)
    offsets = list_offsets(tiles)
    edges = []
    for start, count in zip(offsets[:-1].tolist(), np.diff(offsets).tolist()):
        edges += sets.links(np.arange(start, start + count), similarity)
    return list(nodes.to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T])


class _ShingleSets:
    def __init__(self, words: WordBatch, shingle_words: int):
        starts = words.window_starts(shingle_words)
        text_ids, _ = words.locate(starts)
        pairs = np.sort(text_ids * len(words) + words.window_ids(shingle_words)[starts])
        set_ids, self._shingles = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(words)
        )
        self._sizes = np.bincount(set_ids, minlength=len(words.counts))
        self._starts = lengths_to_offsets(self._sizes)
        self._marked = np.zeros(len(words), bool)

    def links(self, members: np.ndarray, similarity: float) -> list[tuple[int, int]]:
        def is_similar(i: int, candidates: np.ndarray) -> np.ndarray:
            return self._jaccard(members[i], members[candidates]) >= similarity

        edges = spanning_forest_edges(len(members), is_similar)
        return [(members[src], members[dst]) for src, dst in edges]

    def _jaccard(self, i: int, candidates: np.ndarray) -> np.ndarray:
        query = self._shingles[self._starts[i] : self._starts[i + 1]]
        sizes = self._sizes[candidates]
        self._marked[query] = True
        hits = self._marked[
            self._shingles[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marked[query] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes)[:-1], dtype=np.int32
        )
        return intersection_sizes / (len(query) + sizes - intersection_sizes)

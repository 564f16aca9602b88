"""Naive reference implementations used to verify the operators."""

import math
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations, groupby

import xxhash

from tests.llm.corpora import split_words


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def windows(words: list[str], length: int) -> list[str]:
    return [
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]


def find_consecutive_runs(
    positions: set[int], min_length: int = 1
) -> list[tuple[int, int]]:
    """Return the [start, end) range of each run of at least `min_length` consecutive positions."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = ([position for _, position in run] for _, run in grouped)
    return [(run[0], run[-1] + 1) for run in runs if len(run) >= min_length]


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = windows(words, min(4, len(words))) if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )

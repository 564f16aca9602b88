"""Spanning forests that connect the nodes of a block with the minimum number of edges."""

from collections.abc import Callable, Iterator

import numpy as np


def spanning_forest_edges(
    num_nodes: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield fewer than `num_nodes` edges that preserve the graph's connected components.

    `is_adjacent` tests one node against an array of nodes. Nodes that are already connected are
    never compared, so a block of mutual near-duplicates takes one pass instead of one per node.
    """
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        frontier = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while frontier and len(unvisited):
            node = frontier.pop()
            mask = is_adjacent(node, unvisited)
            neighbors, unvisited = unvisited[mask].tolist(), unvisited[~mask]
            frontier += neighbors
            yield from ((node, neighbor) for neighbor in neighbors)

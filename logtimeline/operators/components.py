"""Connected components for graphs of any size and diameter.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), so the iteration count is logarithmic in path length. Between
iterations, each task runs union-find on its own partition's edges, much like a combiner.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.operators.row_streams import map_row_stream
from logtimeline.workspace import delete_materialized, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, edges_in_memory: int = 500_000) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two string columns or two integer columns. Roots have no row of their own.
    """
    node_type = edges.dtypes[0][1]

    def merge_within_partitions(edge_df: DataFrame, edge_count: int) -> DataFrame:
        # Larger partitions allow more edges to be merged locally.
        coalesced = edge_df.distinct().coalesce(edge_count // edges_in_memory + 1)
        merge_edges = partial(_merge_edges_in_memory, limit=edges_in_memory)
        return materialize(
            map_row_stream(
                coalesced, merge_edges, f"node {node_type}, root {node_type}"
            )
        )

    edges = materialize(edges)
    links = merge_within_partitions(edges, edges.count())
    delete_materialized(edges)
    while not _is_star_forest(links):
        large_star_links = materialize(_large_star(links))
        previous = links
        links = merge_within_partitions(
            _small_star(large_star_links), large_star_links.count()
        )
        delete_materialized(previous, large_star_links)
    return links.distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = links.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return links.join(_min_neighbours(links), "node").select(
        relinked_node.alias("node"), "least"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as linked to itself."""
    with_self_loops = links.union(links.select("root", "root"))
    root_checks = with_self_loops.groupBy("node").agg(
        (F.min("root") != F.max("root")).alias("several")
    )
    return root_checks.filter("several").isEmpty()


def _merge_edges_in_memory(edges: Iterable[tuple], limit: int) -> Iterator[tuple]:
    """Run union-find per batch of `limit` edges, linking each node to its component's minimum."""
    edges = iter(edges)
    while batch := list(islice(edges, limit)):
        parents = {}
        for edge in batch:
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        for node in parents:
            yield node, _find_root(parents, node)


def _find_root(parents: dict, node: str | int) -> str | int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parents[node]
    return node

"""PageRank and shortest paths in each site's graph of links from `source` to `target` pages.

Both are iterative, with one join and one aggregation per iteration. Each iteration reads the
previous one only once, so several are chained in one plan before the result is checkpointed and
the stopping condition is checked.
"""

import sys
from itertools import accumulate, combinations_with_replacement, count

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.sources.tables import BatchId, Table
from logtimeline.workspace import delete_materialized, materialize, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITERATIONS_PER_CHECKPOINT = 10

_PAGE_KEY = ["site", "page"]
_WRITER_ID = "search"
# Iterates quickly become nearly collinear. Ridge regularization keeps their extrapolation weights,
# and therefore the rounding errors, small.
_RIDGE = 1e-10
# An elimination pass costs as much as a few iterations, so it is only worthwhile if it removes
# more than one page per this many edges.
_EDGES_PER_ELIMINATED_PAGE = 20


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    steps_per_write: int = ITERATIONS_PER_CHECKPOINT,
) -> DataFrame:
    """Compute the PageRank `score` of each `site` and `page` from distinct links with a `weight`.

    Dangling pages (those without outgoing links) distribute their score evenly to all pages. A
    site's scores sum to 1, with a total error of at most `tolerance`.

    One random walk starts at every page and follows links until damping or a dangling page ends
    it. The scores are the visit counts normalized at the end, so no iteration needs a site total.

    Low-degree pages are first eliminated from the equations, which is exact. Only the remaining
    pages are iterated on, and back substitution then recovers the visits of the eliminated pages.
    """
    links = links.select("site", "source", "target", "weight")
    endpoints = links.unpivot(["site", "weight"], ["source", "target"], "end", "page")
    out_weight = F.sum(F.when(F.col("end") == "source", F.col("weight"))).alias("sent")
    pages = materialize(
        endpoints.groupBy(*_PAGE_KEY)
        .agg(out_weight)
        .withColumn("id", F.monotonically_increasing_id())
    )
    link_edges = (
        links.join(pages.withColumnRenamed("page", "source"), ["site", "source"])
        .join(
            pages.selectExpr("site", "page AS target", "id AS next_id"),
            ["site", "target"],
        )
        .select("id", "next_id", damping * F.col("weight") / F.col("sent"), F.lit(0.0))
    )
    # Each page has one self-loop, which also stores the number of walks that start there.
    self_loops = pages.selectExpr(
        "id", "id AS next_id", "0D AS share", "1D AS starting"
    )
    edges, layers = _eliminate_sparse_pages(
        materialize(_merged(self_loops, link_edges))
    )

    visits = _iterate_until_converged(edges, pages, damping, tolerance, steps_per_write)
    for layer in reversed(layers):
        inflow = F.sum(F.expr("starting + share * coalesce(visits, 0)")).alias("visits")
        by_target = layer.join(visits, "id", "left").groupBy(
            F.col("next_id").alias("id")
        )
        visits = visits.union(materialize(by_target.agg(inflow)))
    page_visits = materialize(pages.join(visits, "id").select(*_PAGE_KEY, "visits"))
    delete_materialized(pages, edges, *layers)
    totals = materialize(
        page_visits.groupBy("site").agg(F.sum("visits").alias("total"))
    )
    return page_visits.join(totals, "site").selectExpr(
        *_PAGE_KEY, "visits / total AS score"
    )


def shortest_paths(
    links: DataFrame, start_page: str, steps_per_write: int = ITERATIONS_PER_CHECKPOINT
) -> DataFrame:
    """Find the other pages reachable from each site's `start_page` by breadth-first search.

    Links must be distinct. `depth` is the shortest path length, and `via_page` is the
    lexicographically smallest predecessor on a shortest path. Each checkpoint appends only the
    newly discovered pages.
    """
    links = links.selectExpr("site", "source AS page", "target").filter(
        F.col("target") != start_page
    )
    visited = Table(links.sparkSession, scratch_path(links.sparkSession, "reached"))
    roots = links.filter(F.col("page") == start_page).select(*_PAGE_KEY).distinct()
    discovered = roots.withColumns(
        {"depth": F.lit(0), "via_page": F.lit(None).cast("string")}
    )
    unexplored_links = links
    for start_depth in count(0, steps_per_write):
        end_depth = start_depth + steps_per_write
        for depth in range(start_depth, end_depth):
            discovered = _expand_frontier(discovered, unexplored_links, depth)
        visited.append(
            discovered.filter(F.col("depth") > start_depth),
            BatchId(_WRITER_ID, end_depth),
        )
        discovered = visited.read_last_batch(_WRITER_ID).filter(
            F.col("depth") == end_depth
        )
        if discovered.isEmpty():
            return visited.read()
        visited_targets = visited.read().selectExpr("site", "page AS target")
        unexplored_links = links.join(visited_targets, ["site", "target"], "left_anti")


def _merged(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("share", "starting"))
    return edges.union(new_edges).groupBy("id", "next_id").agg(*sums)


def _eliminate_sparse_pages(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Replace low-degree pages with bypass edges until another pass is not worth its cost.

    Returns the remaining edges, and one layer per pass with the edges into the pages it eliminated.
    """
    layers = []
    while True:
        sparse_pages = _select_pages_to_eliminate(edges, seed=len(layers))
        if sparse_pages.count() * _EDGES_PER_ELIMINATED_PAGE <= edges.count():
            delete_materialized(sparse_pages)
            return edges, layers
        # Force a sort-merge join: ids compress so well that Spark would broadcast millions of them.
        eliminated = sparse_pages.hint("merge")
        eliminated_targets = eliminated.withColumnRenamed("id", "next_id")
        layer = materialize(
            edges.join(eliminated_targets, "next_id").selectExpr(
                "id",
                "next_id",
                "share * stays AS share",
                "starting * stays AS starting",
            )
        )
        out_edges = edges.filter("id != next_id").selectExpr(
            "id AS next_id", "next_id AS exit_id", "share AS exit_share"
        )
        # Walks that started at an eliminated page now start at its successors.
        bypass_edges = layer.join(out_edges, "next_id").selectExpr(
            "if(id = next_id, exit_id, id) AS id",
            "exit_id",
            "if(id = next_id, 0D, share * exit_share) AS share",
            "starting * exit_share AS starting",
        )
        remaining_edges = edges.join(eliminated_targets, "next_id", "left_anti").join(
            eliminated, "id", "left_anti"
        )
        previous_edges = edges
        edges = materialize(
            _merged(remaining_edges.select(*edges.columns), bypass_edges)
        )
        delete_materialized(previous_edges, sparse_pages)
        layers.append(layer)


def _select_pages_to_eliminate(edges: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of pages whose elimination does not increase the edge count.

    `stays` is the expected number of visits per arrival at a page, accounting for its self-loop.
    """
    endpoints = edges.selectExpr(
        "id = next_id AS is_loop",
        "share",
        "posexplode(array(id, next_id)) AS (side, id)",
    )
    degrees = endpoints.groupBy("id").agg(
        F.expr("count_if(side = 0 AND NOT is_loop) AS outward"),
        F.expr("count_if(side = 1 AND NOT is_loop) AS inward"),
        F.expr("1 / (1 - max(if(is_loop, share, 0D))) AS stays"),
    )
    candidates = materialize(
        degrees.filter("inward * outward <= inward + outward").selectExpr(
            "id", "stays", "inward * outward AS cost"
        )
    )
    # The hash breaks ties uniformly, so each pass eliminates about a third of the pages in a chain.
    priorities = candidates.select(
        "id", F.struct("cost", F.hash("id", F.lit(seed)), "id").alias("turn")
    )
    deferred_pages = (
        edges.filter("id != next_id")
        .join(priorities.toDF("next_id", "next_turn").hint("merge"), "next_id")
        .join(priorities.hint("merge"), "id")
        .select(F.greatest("turn", "next_turn")["id"].alias("id"))
    )
    sparse_pages = materialize(
        candidates.join(deferred_pages, "id", "left_anti").select("id", "stays")
    )
    delete_materialized(candidates)
    return sparse_pages


def _iterate_until_converged(
    edges: DataFrame,
    pages: DataFrame,
    damping: float,
    tolerance: float,
    steps_per_write: int,
) -> DataFrame:
    """Iterate to convergence and return the `visits` of each `id` in `edges`.

    On cycles the residual decays only at the damping rate. To converge faster, after each
    checkpoint a site restarts from a linear combination of its latest iterates in which the
    residuals cancel out (reduced rank extrapolation). The remaining residual bounds the error,
    including that of the eliminated pages.
    """
    residual_columns = [
        f"arrived_{iteration}" for iteration in range(steps_per_write + 1)
    ]
    exceeds_tolerance = 2 * damping / (1 - damping) * F.col(
        "under_way"
    ) > tolerance * F.col("total")
    self_loops = edges.filter("id = next_id").join(pages, "id")
    state = materialize(
        self_loops.selectExpr(
            "id", "site", "starting AS arriving", "starting AS visits"
        )
    )
    previous_checkpoints = (state,)
    while True:
        iterates = materialize(_propagate_visits(state, edges, residual_columns))
        delete_materialized(*previous_checkpoints)
        site_weights = _fit_extrapolation_weights(iterates, residual_columns)
        state = _extrapolate_iterates(iterates, site_weights, residual_columns)
        previous_checkpoints = (iterates, site_weights)
        if site_weights.filter(exceeds_tolerance).isEmpty():
            return state.select("id", "visits")


def _propagate_visits(
    state: DataFrame, edges: DataFrame, residual_columns: list[str]
) -> DataFrame:
    """Return each page's `visits` so far and its residual (newly arriving visits) per iteration.

    The first of the `residual_columns` holds the current residual.
    """
    edges = edges.withColumn("kept", F.expr("double(id = next_id)"))
    residuals = state.select("id", F.col("arriving").alias(residual_columns[0]))
    for iteration, column in enumerate(residual_columns[1:], 1):
        previous_residuals = (
            F.expr(f"sum({name} * kept) AS {name}")
            for name in residual_columns[:iteration]
        )
        next_residual = F.expr(
            f"sum({residual_columns[iteration - 1]} * share) AS {column}"
        )
        by_target = residuals.join(edges, "id").groupBy(F.col("next_id").alias("id"))
        residuals = by_target.agg(*previous_residuals, next_residual)
    return residuals.join(state.select("id", "site", "visits"), "id")


def _extrapolate_iterates(
    iterates: DataFrame, site_weights: DataFrame, residual_columns: list[str]
) -> DataFrame:
    """Combine the iterates' `arriving` and `visits` using a site's `factors`, which sum to 1."""
    residual_terms = [
        f"factors[{index}] * {column}" for index, column in enumerate(residual_columns)
    ]
    partial_sums = accumulate(residual_columns[1:], "{} + {}".format)
    visit_terms = [
        "visits",
        *(
            f"factors[{index}] * ({partial_sum})"
            for index, partial_sum in enumerate(partial_sums, 1)
        ),
    ]
    return iterates.join(site_weights, "site").withColumns(
        {
            "arriving": F.expr(" + ".join(residual_terms)),
            "visits": F.expr(" + ".join(visit_terms)),
        }
    )


def _fit_extrapolation_weights(
    iterates: DataFrame, residual_columns: list[str]
) -> DataFrame:
    """Return each site's weights (`factors`), L1 residual (`under_way`) and `total` visits.

    A site falls back to its last iterate unless the fitted weights give a smaller residual. On any
    graph, the residual therefore decays at least as fast as the damping rate.
    """
    dot_products = (
        F.expr(f"sum({a} * {b})")
        for a, b in combinations_with_replacement(residual_columns, 2)
    )
    solve_udf = F.udf(_solve_min_norm_weights, "array<double>", useArrow=False)
    site_products = iterates.groupBy("site").agg(
        F.array(*dot_products).alias("products")
    )
    fitted_weights = materialize(
        site_products.select(
            "site", solve_udf("products", F.lit(len(residual_columns))).alias("factors")
        )
    )

    last_visits = F.expr(" + ".join(["visits", *residual_columns[1:]]))
    site_metrics = (
        _extrapolate_iterates(
            iterates.withColumn("last_visits", last_visits),
            fitted_weights,
            residual_columns,
        )
        .groupBy("site")
        .agg(
            F.sum(F.abs("arriving")).alias("under_way"),
            F.sum("visits").alias("total"),
            F.sum(F.abs(residual_columns[-1])).alias("last_under_way"),
            F.sum("last_visits").alias("last_total"),
        )
        .withColumn(
            "last_factors",
            F.lit(
                [float(column == residual_columns[-1]) for column in residual_columns]
            ),
        )
    )
    reduces_residual = F.col("under_way") < F.col("last_under_way")
    selected_columns = (
        F.when(reduces_residual, F.col(name))
        .otherwise(F.col(f"last_{name}"))
        .alias(name)
        for name in ("factors", "under_way", "total")
    )
    site_weights = materialize(
        site_metrics.join(fitted_weights, "site").select("site", *selected_columns)
    )
    delete_materialized(fitted_weights)
    return site_weights


def _solve_min_norm_weights(products: list[float], size: int) -> list[float] | None:
    """Solve for the weights, summing to 1, of the minimum-norm combination of `size` vectors.

    `products` holds their dot products, as the upper triangle of the Gram matrix. Returns None if
    any vector is numerically zero, as there is then no residual left to cancel.
    """
    gram = np.empty((size, size))
    rows, columns = np.triu_indices(size)
    gram[rows, columns] = gram[columns, rows] = products
    if gram.diagonal().min() < np.finfo(float).tiny:
        return None
    norms = np.sqrt(gram.diagonal())
    cosines = gram / np.outer(norms, norms)
    scales = norms.min() / norms
    weights = scales * np.linalg.solve(cosines + _RIDGE * np.eye(size), scales)
    return (weights / weights.sum()).tolist()


def _expand_frontier(discovered: DataFrame, links: DataFrame, depth: int) -> DataFrame:
    """Add the successors of the pages at `depth`, keeping the shortest path to each page."""
    join_condition = F.expr(f"a.site = b.site AND a.page = b.page AND depth = {depth}")
    paths = F.expr(
        """array(
            named_struct('reached', a.page, 'path', (depth, via_page)),
            named_struct('reached', target, 'path', (depth + 1 AS depth, a.page AS via_page)))"""
    )
    return (
        discovered.alias("a")
        .join(links.alias("b"), join_condition, "left")
        .select("a.site", F.inline(paths))
        .filter(F.col("reached").isNotNull())
        .groupBy("site", F.col("reached").alias("page"))
        .agg(F.min("path").alias("path"))
        .select(*_PAGE_KEY, "path.*")
    )

"""Tests comparing the operators that split large groups with sequential reference implementations.

Block sizes and limits are set low enough that every group spans many blocks.
"""

import math
from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtimeline.functions.clock import SECOND
from logtimeline.operators.components import connected_components
from logtimeline.operators.page_graphs import page_rank, shortest_paths
from logtimeline.operators.pairing import pair_delays
from logtimeline.operators.percentiles import exact_percentiles
from logtimeline.operators.running import with_running_aggregates
from logtimeline.queries import traffic
from tests.builders import make_df
from tests.comparison import assert_same_rows, rows, fetch_sql_rows

LINKS_SCHEMA = "site string, source string, target string, weight bigint"


def reference_percentile(values, percent):
    return (
        sorted(values)[math.ceil(percent * len(values) / 100) - 1] if values else None
    )


def reference_greedy_delays(requests, responses):
    unmatched_responses = sorted(responses)
    delays = []
    for request_us in sorted(requests):
        response_us = next(
            (ts for ts in unmatched_responses if 0 <= ts - request_us <= 10**7), None
        )
        if response_us is not None:
            unmatched_responses.remove(response_us)
            delays.append(response_us - request_us)
    return delays


def reference_merged_groups(groups):
    merged = []
    for group in map(set, groups):
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged


def group_by_site(links):
    links_by_site = defaultdict(list)
    for site, *link in links:
        links_by_site[site].append(link)
    return links_by_site.items()


def reference_pagerank(links, damping=0.85):
    for site, edges in group_by_site(links):
        pages = sorted({page for edge in edges for page in edge[:2]})
        adjacency = np.zeros((len(pages), len(pages)))
        for source, target, weight in edges:
            adjacency[pages.index(target), pages.index(source)] = weight
        adjacency[:, adjacency.sum(axis=0) == 0] = 1
        coefficients = np.eye(len(pages)) - damping * adjacency / adjacency.sum(axis=0)
        scores = np.linalg.solve(
            coefficients, np.full(len(pages), (1 - damping) / len(pages))
        )
        yield from ((site, page, float(score)) for page, score in zip(pages, scores))


def reference_shortest_paths(links):
    for site, edges in group_by_site(links):
        shortest = {"index": (0, "")}
        for _ in edges:
            for source, target, *_ in edges:
                if source in shortest:
                    candidate = (shortest[source][0] + 1, source)
                    shortest[target] = min(shortest.get(target, candidate), candidate)
        yield from (
            (site, page, *path) for page, path in shortest.items() if page != "index"
        )


def test_running_totals_carry_across_blocks(spark):
    rng = Random(1)
    values = [
        (key, section, position, rng.choice([None, *range(-9, 9)]))
        for key in "ab"
        for section in range(3)
        for position in sorted(rng.sample(range(-20, 40), 25))
    ]
    expected = []
    for key in "ab":
        group = [row for row in values if row[0] == key]
        for index, row in enumerate(group):
            preceding = [other[3] for other in group[:index] if other[3] is not None]
            expected.append((*row, sum(preceding), max(preceding, default=None)))
    df = make_df(spark, "key string, section int, position bigint, n bigint", values)
    n = F.col("n")
    result_df = with_running_aggregates(
        df, ["key"], ["section", "position"], {"sum": n}, {"max": n}, 4
    )
    assert rows(result_df, *df.columns, "sum", "max") == expected


def test_percentiles_are_exact(spark):
    rng = Random(2)
    values = [
        (size, int(10 ** rng.uniform(0, rng.choice([2, 18]))) - 1, rng.randint(1, 3))
        for size in (1, 2, 20, 500)
        for _ in range(size)
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 50, 95, 100)}
    groups = defaultdict(list)
    for size, value, weight in values:
        groups[size] += [value] * weight
    df = make_df(spark, "size int, value bigint, weight bigint", values)
    assert rows(
        exact_percentiles(df, ["size"], "value", percentiles, F.col("weight"))
    ) == [
        (
            size,
            *(reference_percentile(group, percent) for percent in percentiles.values()),
        )
        for size, group in groups.items()
    ]


@pytest.mark.parametrize("block_seconds", [11, 25])
def test_blockwise_pairing_matches_sequential_fifo(spark, block_seconds):
    rng = Random(block_seconds)
    event_counts = []
    expected = Counter()
    for page in map(str, range(60)):
        gaps = rng.choices(
            [1, 10**6, 10**6, 2 * 10**6 - 1, rng.choice([1, 10**7])], k=150
        )
        gaps = [gap + (int(page) % 3 == 0) * rng.choice([0, 10**7]) for gap in gaps]
        max_requests = rng.randint(1, 4)
        max_responses = rng.randint(1, 4)
        requests, responses = [], []
        for ts in accumulate(gaps, initial=10**15):
            n_requests = rng.randint(0, max_requests)
            n_responses = rng.randint(0, max_responses)
            event_counts.append(("", page, ts, n_requests, n_responses))
            requests += [ts] * n_requests
            responses += [ts] * n_responses
        expected.update(
            (page, delay) for delay in reference_greedy_delays(requests, responses)
        )
    ddl = "site string, page string, stamp_us bigint, requests bigint, responses bigint"
    pairs_df = pair_delays(
        make_df(spark, ddl, event_counts), block=block_seconds * SECOND
    )
    actual = rows(pairs_df.groupBy("page", "delay_us").sum("pairs"))
    assert {(page, delay): n for page, delay, n in actual} == expected


@pytest.mark.parametrize("edges_in_memory", [1, 1000])
def test_connected_components_handles_long_chains(spark, edges_in_memory):
    rng = Random(4)
    chain = [f"c{node_id}" for node_id in rng.sample(range(40), 40)]
    edges = list(zip(chain, chain[1:])) + [("loop", "loop")]
    edges += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(40)]
    groups = reference_merged_groups(edges)
    expected = [(node, min(group)) for group in groups for node in group - {min(group)}]
    result_df = connected_components(
        make_df(spark, "a string, b string", edges), edges_in_memory
    )
    assert rows(result_df) == sorted(expected)


def test_pagerank_matches_linear_system_solution(spark):
    rng = Random(5)
    edges = {(rng.choice("abcdef"), rng.choice("bcdefgh")) for _ in range(25)}
    links = [("large", *edge, rng.randint(1, 5)) for edge in sorted(edges)]
    links.append(("small", "a", "b", 1))
    result_df = page_rank(
        make_df(spark, LINKS_SCHEMA, links),
        damping=0.2,
        tolerance=1e-9,
        steps_per_write=4,
    )
    assert_same_rows(rows(result_df), list(reference_pagerank(links, damping=0.2)))


def assert_ranks_within(actual_rows, links, tolerance):
    errors = Counter()
    for actual, expected in zip(
        actual_rows, sorted(reference_pagerank(links)), strict=True
    ):
        assert actual[:2] == expected[:2]
        errors[actual[0]] += abs(actual[2] - expected[2])
    assert all(error <= tolerance for error in errors.values()), errors


def test_pagerank_converges_in_few_jobs_on_periodic_graph(spark):
    edges = [*product("abc", "xyz"), *product("xyz", "mnop"), *product("mnop", "abc")]
    links = [("oak", *edge, weight) for weight, edge in enumerate(edges, 1)]
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "ranks")
    try:
        actual = rows(page_rank(make_df(spark, LINKS_SCHEMA, links)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_ranks_within(actual, links, 1e-11)
    # With damping alone, this graph needs over 150 iterations (at least one job each) to converge.
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("ranks")) < 150


def test_pagerank_is_exact_on_sparse_graph_despite_loose_tolerance(spark):
    edges = [(str(page // 3), str(page)) for page in range(1, 40)]
    links = [("oak", *edge, 3) for edge in edges] + [
        ("oak", b, a, 1) for a, b in edges[::2]
    ]
    result_df = page_rank(make_df(spark, LINKS_SCHEMA, links), tolerance=0.5)
    assert_ranks_within(rows(result_df), links, 1e-14)


def test_pagerank_meets_tolerance_across_graph_topologies(spark):
    rng = Random(6)
    topologies = {
        "chain": [(page, page + 1) for page in range(60)],
        "ring": [(page, (page + 1) % 23) for page in range(30)],
        "star": [(page, 0) for page in range(1, 200)] + [(0, 1)],
        "tangle": sorted({(rng.randrange(80), rng.randrange(90)) for _ in range(150)}),
        "braid": [
            (page, (page + offset) % 70) for page in range(70) for offset in (1, 2, 3)
        ],
        "even": [(0, 1), (1, 0)],
        "short": [(0, 1)],
    }
    links = [
        (site, str(source), str(target), rng.choice([1, 2, 1000]))
        for site, edges in topologies.items()
        for source, target in edges
    ]
    assert_ranks_within(
        rows(page_rank(make_df(spark, LINKS_SCHEMA, links))), links, 1e-11
    )


@pytest.mark.parametrize("steps_per_write", [1, 3])
def test_shortest_paths_break_ties_by_predecessor_name(spark, steps_per_write):
    edges = "index>b index>a a>c b>c c>d d>a d>index d>e e>e far>e".split()
    links = [("large", *edge.split(">"), 1) for edge in edges] + [
        ("small", "index", "z", 1)
    ]
    result_df = shortest_paths(
        make_df(spark, LINKS_SCHEMA, links), "index", steps_per_write
    )
    assert rows(result_df) == sorted(reference_shortest_paths(links))


def test_archive_paired_latency_matches_reference(spark, archive):
    query = """
        SELECT site, page, coalesce(list(stamp_us) FILTER (status_code IS NOT NULL), []),
            coalesce(list(stamp_us) FILTER (status_code IS NULL), [])
        FROM parsed_traffic GROUP BY ALL"""
    expected = []
    for site, page, requests, responses in fetch_sql_rows(archive, query):
        delays = reference_greedy_delays(requests, responses)
        counts = (
            len(delays),
            len(requests) - len(delays),
            len(responses) - len(delays),
        )
        expected.append(
            (
                site,
                page,
                *counts,
                *(reference_percentile(delays, p) for p in (50, 95, 100)),
            )
        )
    assert rows(traffic.paired_latency_by_page(spark, archive)) == expected


def test_archive_linked_users_match_reference(spark, archive):
    query = """
        SELECT client_ip, list(DISTINCT user_name) FROM parsed_requests
        WHERE user_name IS NOT NULL GROUP BY ALL"""
    users_per_ip = [users for _, users in fetch_sql_rows(archive, query)]
    eligible_groups = [users for users in users_per_ip if len(users) <= 20]
    groups = reference_merged_groups(
        [[user] for users in users_per_ip for user in users] + eligible_groups
    )
    assert len(eligible_groups) < len(users_per_ip)
    assert rows(traffic.link_users_by_address(spark, archive)) == sorted(
        (
            user,
            min(group),
            len(group),
            sum(users[0] in group for users in eligible_groups),
        )
        for group in groups
        for user in group
    )


def test_archive_page_ranks_match_reference(spark, archive):
    query = """
        SELECT site, referring_page, page, count(*) FROM parsed_requests
        WHERE referring_page <> page GROUP BY ALL"""
    links = fetch_sql_rows(archive, query)
    in_weights = Counter()
    out_weights = Counter()
    for site, source, target, weight in links:
        in_weights[site, target] += weight
        out_weights[site, source] += weight
    expected = [
        (site, page, in_weights[site, page], out_weights[site, page], score)
        for site, page, score in reference_pagerank(links)
    ]
    assert_same_rows(rows(traffic.rank_pages_by_referrals(spark, archive)), expected)


def test_archive_page_depths_match_reference(spark, archive):
    query = """
        SELECT DISTINCT site, referring_page, page FROM parsed_requests
        WHERE referring_page IS NOT NULL AND status_code < 400"""
    paths = {
        (site, page): path
        for site, page, *path in reference_shortest_paths(
            fetch_sql_rows(archive, query)
        )
    }
    pages = fetch_sql_rows(
        archive, "SELECT site, page, count(*) FROM parsed_requests GROUP BY ALL"
    )
    assert rows(traffic.page_depth_from_index(spark, archive)) == [
        (
            site,
            page,
            n,
            *paths.get((site, page), (0 if page == "index" else None, None)),
        )
        for site, page, n in pages
    ]

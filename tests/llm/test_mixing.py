import numpy as np
import pytest
from pyspark.sql import functions as F

from logtimeline.llm.mixing import schedule_documents, build_training_order
from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import (
    assert_passed_through,
    make_edge_case_rows,
    table,
    with_clashing_columns,
    split_words,
)


def run_placement(spark, input_rows, schedules, **options):
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string, source string", input_rows)
    )
    return schedule_documents(
        docs_df,
        table(spark, "source string, weights array<double>", schedules),
        **options,
    )


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while uncapped:
        remaining_budget = budget * sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - uncapped
        )
        rate = remaining_budget / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(rate * weights[source], max_epochs * sizes[source])
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if rate * weights[source] > max_epochs * sizes[source]
        }
        uncapped = uncapped - capped if capped else set()
    return targets


@pytest.mark.parametrize("budget", [0, 0.3, 1.2, 5])
def test_excess_budget_of_capped_sources_is_redistributed(spark, budget):
    counts = {
        "big": 200,
        "middling": 60,
        "small": 8,
        None: 30,
        "muted": 10,
        "unplanned": 10,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    input_rows = [(n, "w " * (n % 19), source) for n, source in enumerate(sources)]
    schedules = [
        ("big", [1.0]),
        ("middling", [0.0, 4.0, 0.0]),
        ("small", [9.0, 1.0]),
        (None, [None, 2.0]),
        ("muted", [0.0, -1.0]),
        ("absent", [50.0]),
    ]
    sizes = {
        source: sum(n % 19 for n, _, doc_source in input_rows if doc_source == source)
        for source in counts
    }
    targets = reference_targets(
        sizes, {"big": 1, "middling": 2, "small": 5, None: 1}, budget, 2
    )
    scheduled_rows = run_placement(
        spark, input_rows, schedules, budget=budget
    ).collect()
    for source in counts:
        source_rows = [row for row in scheduled_rows if row.source == source]
        assert len(source_rows) == counts[source]
        assert all(
            (r.source_size, r.target) == pytest.approx((sizes[source], targets[source]))
            for r in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=9
        )
        epoch_counts = {row.taken / row["size"] for row in source_rows if row["size"]}
        assert epoch_counts <= {0, 1} or epoch_counts <= {1, 2}


def test_training_order_follows_weight_schedules(spark):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 6.0, 6.0],
        "steady": [1.0, 1.0],
    }
    input_rows = [(n, "w " * (n % 7 + 1), list(schedules)[n % 3]) for n in range(1500)]
    ordered_rows = build_training_order(
        run_placement(spark, input_rows, list(schedules.items()), budget=1.2)
    ).collect()
    positions = [row.position for row in ordered_rows]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    progress_grid = (np.arange(10_000) + 0.5) / 10_000
    for source, weights in schedules.items():
        source_rows = [row for row in ordered_rows if row.source == source]
        weight_curve = np.interp(
            progress_grid, np.linspace(0, 1, len(weights)), weights
        )
        for progress in (0.1, 0.3, 0.5, 0.8, 1):
            expected_size = (
                source_rows[0].target
                * weight_curve[progress_grid < progress].sum()
                / weight_curve.sum()
            )
            actual_size = sum(
                row["size"] for row in source_rows if row.position < progress
            )
            assert actual_size == pytest.approx(expected_size, abs=4)
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_edge_case_scheduling_is_independent_of_partitioning(spark):
    input_rows = [
        (*row, source) for row in make_edge_case_rows() for source in ("a", None)
    ]
    schedules = [("a", [1.0, 2.0]), (None, [1.0])]
    columns = ("doc_id", "size", "taken", "positions")
    scheduled_df = run_placement(spark, input_rows, schedules, budget=1.5)
    expected = rows(scheduled_df, *columns)
    assert_same_rows(
        [row[:2] for row in expected],
        [(n, len(split_words(text))) for n, text, _ in input_rows],
    )
    assert all(bool(size) == bool(positions) for _, size, _, positions in expected)
    assert_passed_through(
        build_training_order(scheduled_df).withColumn("positions", F.lit("own")),
        "size",
        "position",
        "epoch",
    )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    assert (
        rows(run_placement(session, input_rows[::-1], schedules, budget=1.5), *columns)
        == expected
    )


def test_empty_corpus_or_null_text_yields_no_samples(spark):
    assert build_training_order(run_placement(spark, [], [])).isEmpty()
    scheduled_df = run_placement(spark, [(1, None, "a")], [("a", [1.0])])
    unused_df = build_training_order(scheduled_df, keep_unused=True)
    assert rows(unused_df, "target", "taken", "position") == [(0, 0, None)]

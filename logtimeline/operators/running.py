"""Running aggregates over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_POSITIONS = 1 << 15


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    block_positions: int = BLOCK_POSITIONS,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    A plain window would send a whole directory or topic partition to one task. Instead, each group
    is split into blocks by the last `order` column, an integer position such as a line number or
    an offset. One window runs within each block, and another over the per-block aggregates. The
    input is read twice.

    Args:
        sums: maps each output column to the value to sum. The result is 0 if no rows precede.
        maxima: maps each output column to the value to take the maximum of. The result is null
            if no rows precede.
        ties: tie-breaker columns for rows with the same position.
    """
    sums, maxima = sums or {}, maxima or {}
    *order_prefix, position_column = order
    block_key = [*order_prefix, "block"]
    df = df.withColumn(
        "block", F.call_function("div", position_column, F.lit(block_positions))
    )
    aggregates = {name: F.sum(value) for name, value in sums.items()}
    aggregates |= {name: F.max(value) for name, value in maxima.items()}

    preceding_blocks = _preceding_window(keys, block_key)
    prefix_aggregates = (
        df.groupBy(*keys, *block_key)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {name: _or_zero(F.sum(name).over(preceding_blocks)) for name in sums}
            | {name: F.max(name).over(preceding_blocks) for name in maxima}
        )
    )

    preceding_rows = _preceding_window([*keys, *block_key], [position_column, *ties])
    running_aggregates = {
        name: F.col(name) + _or_zero(aggregates[name].over(preceding_rows))
        for name in sums
    }
    running_aggregates |= {
        name: F.greatest(name, aggregates[name].over(preceding_rows)) for name in maxima
    }
    # The window needs the rows shuffled by block anyway, so the join shares that shuffle.
    joined = df.join(prefix_aggregates.hint("shuffle_hash"), [*keys, *block_key])
    return joined.withColumns(running_aggregates).drop("block")


def _preceding_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))

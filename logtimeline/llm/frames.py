"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.workspace import materialize

# Rows with the same composite key are the same document and always get the same result.
DOCUMENT_KEY = ["doc_rank", "text_hash"]
NULL_RANK = (1 << 63) - 1


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the non-null `DOCUMENT_KEY`, then `columns`. `doc_rank` is `doc_id`, nulls last."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_RANK))
    return docs.select(
        rank.alias("doc_rank"), F.xxhash64("text").alias("text_hash"), *columns
    )


def rank_range_aggregates(
    min_col: str = "first_rank", max_col: str = "last_rank"
) -> list[Column]:
    """Return min and max document rank aggregates, which differ if a group spans documents."""
    return [F.min(min_col).alias("first_rank"), F.max(max_col).alias("last_rank")]


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the `row` struct into top-level columns, replacing or appending `columns`."""
    row = reduce(
        lambda acc, field: acc.withField(*field), columns.items(), F.col("row")
    )
    return packed_df.select(row.alias("row")).select("row.*")


def expand_struct(struct_col: Column) -> Column:
    """Expand a struct into columns. Unlike `.*`, downstream filters do not re-evaluate it."""
    return F.inline(F.array(struct_col))


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def group_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    load: Column,
    min_members: int = 1,
) -> DataFrame:
    """Hash-partition each group's members into enough blocks to keep the collected arrays small.

    Args:
        load: the fraction of a block's capacity that one row uses.
        min_members: the minimum group size. Smaller groups are dropped.

    Returns:
        The keys, the group's number of `blocks`, the `block` index, and its sorted `members`.
    """
    totals = df.groupBy(*keys).agg(
        F.ceil(F.sum(load)).alias("blocks"), F.count("*").alias("n")
    )
    block_counts = materialize(totals.filter(F.col("n") >= min_members).drop("n"))
    return (
        df.join(block_counts, list(keys))
        .withColumn("block", F.pmod(F.xxhash64(member_col, *keys), "blocks"))
        .repartition(*keys, "block")
        .groupBy(*keys, "blocks", "block")
        .agg(F.sort_array(F.collect_list(member_col)).alias("members"))
    )

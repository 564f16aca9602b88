"""Exact percentiles of groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.workspace import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's value at rank ceil(p * n / 100) for each named percentile p (1 to 100).

    Values must be non-negative integers, and a row counts `weight` times. No group is fully
    sorted. A first pass counts the rows in coarse buckets, and a second sorts only the distinct
    values of the buckets that contain a target rank. Bucketing by square root keeps both the
    number of buckets and their width near the square root of the maximum value.
    """
    df = df.select(
        *keys,
        value_column,
        F.floor(F.sqrt(value_column)).alias("bucket"),
        (F.lit(1) if weight is None else weight).alias("n"),
    )
    group_window = Window.partitionBy(*keys)
    buckets = (
        df.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "below": F.sum("n").over(group_window.orderBy("bucket")) - F.col("n"),
                "total": F.sum("n").over(group_window),
            }
        )
    )
    count_below = F.col("below")
    contains_rank = (
        ~_reaches_percentile(count_below, p)
        & _reaches_percentile(count_below + F.col("n"), p)
        for p in percentiles.values()
    )
    target_buckets = materialize(buckets.filter(reduce(or_, contains_rank)).drop("n"))

    bucket_window = Window.partitionBy(*keys, "below").orderBy(value_column)
    ranked = (
        df.join(target_buckets, [*keys, "bucket"])
        .groupBy(*keys, "below", "total", value_column)
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", count_below + F.sum("n").over(bucket_window))
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                F.when(_reaches_percentile(F.col("rank"), p), F.col(value_column))
            ).alias(name)
            for name, p in percentiles.items()
        )
    )


def _reaches_percentile(rank: Column, percentile: int) -> Column:
    return rank * 100 >= F.col("total") * percentile

"""Mix sources into a single training order using time-varying weights.

Training time runs from 0 to 1. The total area under a source's weight schedule determines its
target size, and the area up to a given time determines its cumulative demand. Each source's
documents are ordered by hash, and each document is scheduled at the time when cumulative demand
reaches its midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.llm.frames import unpack_row, pack_row
from logtimeline.llm.words import WORD_PATTERN
from logtimeline.workspace import materialize


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Determine how often and when each document is sampled during training.

    Args:
        schedules: the `weights` of each `source` at evenly spaced times from start to end,
            linearly interpolated. A single weight is a constant schedule. Null or negative weights
            and missing schedules are treated as 0. If a source has multiple schedules, the
            greatest array is used.
        budget: the size of the mix, as a multiple of the total size of all documents.
        max_epochs: the maximum number of times a source or document is used. A source's shortfall
            is redistributed to the other sources by weight.
        size: each document's size, such as a token count column. Defaults to the word count.

    Returns:
        One row per input row, with its `size`; its source's `source_size` and `target`; its
        training `positions`, one per use; and the total size `taken` by those uses. Documents are
        never split, so a source misses its target by at most half a document. A null source is
        treated as a regular source. Documents with null or zero size get no positions. Duplicate
        rows are ordered consecutively within their source, and rows with the same id and size are
        interchangeable. Empty input produces empty output.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    size = F.greatest(
        word_count("text") if size is None else size.cast("long"), F.lit(0)
    )
    # Bucket each source by hash prefix so that no single task processes an entire source.
    prefix_bits = (
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    )
    bucketed = (
        docs.select(pack_row(), _source_join_key(), size.alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
        .withColumn("stretch", F.shiftright("draw", 64 - prefix_bits))
    )
    totals = materialize(
        bucketed.groupBy("queue", "stretch").agg(F.sum("size").alias("size"))
    )
    offset = _cumulative_size_before(["queue"], "stretch").alias("ahead")
    source_plans = _build_source_plans(totals, schedules, budget, max_epochs)
    buckets = materialize(
        totals.select("queue", "stretch", offset).join(source_plans, "queue")
    )

    midpoint = (
        F.col("ahead")
        + _cumulative_size_before(["queue", "stretch"], "draw")
        + F.col("size") / 2
    )
    demands = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    selected = F.filter(
        demands, lambda demand: (demand < F.col("target")) & (F.col("size") > 0)
    )
    return unpack_row(
        bucketed.join(buckets, ["queue", "stretch"]).withColumn("middle", midpoint),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=F.size(selected) * F.col("size"),
        positions=F.transform(
            selected, lambda demand: _inverse_schedule_cdf(demand / F.col("target"))
        ),
    )


def build_training_order(
    scheduled_docs: DataFrame, keep_unused: bool = False
) -> DataFrame:
    """Explode documents into one row per zero-based `epoch`, globally sorted by `position`.

    Ties are broken by ascending `doc_id`. With `keep_unused`, unused documents come last, with null
    `epoch` and `position`.
    """
    explode = F.posexplode_outer if keep_unused else F.posexplode
    epoch_and_position = explode("positions").alias("epoch", "position")
    exploded = scheduled_docs.drop("epoch", "position").select("*", epoch_and_position)
    return exploded.drop("positions").orderBy(F.asc_nulls_last("position"), "doc_id")


def _build_source_plans(
    bucket_totals: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, schedule `weights`, cumulative `areas`, and `target` size."""
    deduped_schedules = schedules.groupBy(_source_join_key()).agg(
        F.max(F.col("weights").cast("array<double>")).alias("given")
    )
    knots = F.sequence(F.lit(0), F.greatest(F.size("given") - 1, F.lit(1)))
    last_idx = F.size("given") - 1
    weights = F.transform(
        knots, lambda i: F.greatest(F.get("given", F.least(i, last_idx)), F.lit(0.0))
    )
    areas = F.expr(
        """aggregate(sequence(1, size(weights) - 1), array(0D),
            (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
    )
    sources = (
        bucket_totals.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(deduped_schedules, "queue", "left")
        .withColumn("weights", weights)
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / (F.size("areas") - 1))
    )

    # Water-filling: sources saturate in order of cap / weight. Each row assumes that all preceding
    # sources are saturated and computes the size per unit weight for the rest. An incorrect
    # assumption underestimates this rate, so take the maximum.
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    window = Window.partitionBy(F.lit(0)).orderBy(F.try_divide(cap, weight), "queue")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    allocated = F.coalesce(F.sum(F.when(weight > 0, cap)).over(preceding), F.lit(0))
    remaining_weight = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding), F.lit(0)
    )
    rate = F.try_divide(
        budget * F.sum("source_size").over(all_rows) - allocated, remaining_weight
    )
    target = F.least(cap, weight * F.coalesce(F.max("rate").over(all_rows), F.lit(0.0)))
    return sources.withColumn("rate", rate).select(
        "queue", "source_size", "weights", "areas", target.alias("target")
    )


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Return the time at which the area under the schedule reaches `quantile` of its total."""
    weights, areas = F.col("weights"), F.col("areas")
    num_segments = F.size(areas) - 1
    area = quantile * F.element_at(areas, -1)
    idx = (
        F.least(
            F.size(F.filter(areas, lambda knot_area: knot_area <= area)), num_segments
        )
        - 1
    )
    weight = weights[idx]
    slope = weights[idx + 1] - weights[idx]
    residual = area - areas[idx]
    # Solve weight * x + slope * x^2 / 2 = residual, in a form that handles a zero slope.
    end_weight = F.sqrt(F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0)))
    return (
        idx + F.coalesce(F.try_divide(2 * residual, weight + end_weight), F.lit(0.0))
    ) / num_segments


def _cumulative_size_before(keys: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("queue")

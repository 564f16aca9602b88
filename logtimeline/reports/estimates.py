"""Approximate aggregations and sampling, for cases where exact results need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import utc_date
from logtimeline.functions.messages import RESPONSES, in_series, payload_text
from logtimeline.functions.text import strip
from logtimeline.operators.traffic import parsed_responses
from logtimeline.sources.topic_store import MESSAGE_KEY
from logtimeline.workspace import delete_materialized, materialize

# 2^14 registers make a sketch of at most 16 KB, with a standard error below 1%.
_SKETCH_BITS = 14
_SIZE_QUANTILES = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Compute the request count and a HyperLogLog `sketch` of client IPs per site and day."""
    return requests.groupBy("site", utc_date(F.col("moment")).alias("log_day")).agg(
        F.count("*").alias("requests"),
        F.hll_sketch_agg("client_ip", _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct clients using only `daily_client_sketches`."""
    week_window = (
        Window.partitionBy("site").orderBy(F.unix_date("log_day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "site",
        "log_day",
        "requests",
        F.hll_sketch_estimate("sketch").alias("clients_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "clients_7d"
        ),
    )


def size_quantiles(requests: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 response sizes per site and method, without interpolation."""
    size = F.col("bytes_sent")
    estimates = F.percentile_approx(
        size, list(_SIZE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        requests.filter(size.isNotNull())
        .groupBy("site", "http_method")
        .agg(
            F.count("*").alias("requests"),
            F.max(size).alias("max_bytes"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(_SIZE_QUANTILES)
            ),
        )
    )


def heavy_hitters(
    requests: DataFrame,
    fields: Sequence[str] = ("client_ip", "uri", "agent"),
    share: float = 0.005,
) -> DataFrame:
    """Find the values of each string field that occur in at least `share` of all requests.

    `freqItems` returns about 1 / `share` candidates per field, with no false negatives. Only those
    are counted individually, so the long tail of rare values is never shuffled.
    """
    projected = materialize(requests.select(*fields))
    candidates = zip(
        fields, projected.stat.freqItems(list(fields), 0.9 * share).first()
    )
    masked = projected.withColumns(
        {
            name: F.when(projected[name].isin(values), projected[name])
            for name, values in candidates
        }
    )
    total = F.sum("estimate").over(Window.partitionBy("field_name"))
    return (
        masked.unpivot([], list(fields), "field_name", "field_value")
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("estimate"))
        .select("field_name", "field_value", total.alias("total_requests"), "estimate")
        .filter(F.col("field_value").isNotNull())
        .filter(F.col("estimate") / F.col("total_requests") >= share)
    )


def level_samples(messages: DataFrame, size: int = 20) -> DataFrame:
    """Sample responses deterministically per topic and level, with a sampling `weight` per row.

    Each message is parsed once. Sampling uses only the message keys, and payloads are joined back
    afterwards for the sampled messages only.
    """
    strata_cols = ["topic", "log_level"]
    message_keys = materialize(
        parsed_responses(messages).select(*MESSAGE_KEY, "log_level")
    )
    key_hash = F.sha2(
        F.concat_ws(":", *(F.col(name).cast("string") for name in MESSAGE_KEY)), 256
    )
    weights = message_keys.groupBy(strata_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    sampled_keys = materialize(
        message_keys.withColumn("ticket", key_hash)
        .withColumn(
            "sample_no",
            F.row_number().over(Window.partitionBy(strata_cols).orderBy("ticket")),
        )
        .filter(F.col("sample_no") <= size)
        .join(weights, strata_cols)
        .drop("ticket")
    )
    delete_materialized(message_keys)
    text = strip(payload_text(F.col("payload"))).alias("line_text")
    payloads = messages.filter(in_series(RESPONSES)).select(*MESSAGE_KEY, "payload")
    samples = payloads.join(sampled_keys, list(MESSAGE_KEY))
    return samples.select(
        *strata_cols, "sample_no", "partition_no", "msg_offset", text, "weight"
    )

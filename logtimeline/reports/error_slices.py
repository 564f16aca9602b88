"""Find the combinations of request fields where each day's server errors are concentrated."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import utc_date
from logtimeline.workspace import materialize

SLICE_FIELDS = ("site", "page", "http_method", "protocol", "agent", "client_ip")


def find_high_error_slices(
    requests: DataFrame,
    fields: Sequence[str] = SLICE_FIELDS,
    min_errors: int = 5,
    min_error_pct: int = 10,
    min_risk_ratio: int = 3,
) -> DataFrame:
    """Find the minimal slices of each day's `parsed_requests` with an elevated server error rate.

    A slice constrains some of the string fields and leaves the others null. It qualifies if it has
    at least `min_errors` errors, `min_error_pct` percent of the day's errors, and `min_risk_ratio`
    times the error rate of the day's remaining requests.

    At most 100 / `min_error_pct` values per field can reach that share. All others are set to null
    before the cube, which keeps it small regardless of page and client IP cardinality.
    """
    errors = F.col("server_errors")
    request_count = F.col("requests")
    sum_exprs = (
        F.sum(request_count).alias("requests"),
        F.sum(errors).alias("server_errors"),
    )
    has_min_support = (errors >= min_errors) & (
        100 * errors >= min_error_pct * F.col("day_errors")
    )
    combinations = materialize(
        requests.withColumn("agent", F.coalesce("agent", F.lit("-")))
        .groupBy(utc_date(F.col("moment")).alias("log_day"), *fields)
        .agg(
            F.count("*").alias("requests"),
            F.count_if("is_server_error").alias("server_errors"),
        )
    )
    daily_totals = materialize(
        combinations.groupBy("log_day")
        .agg(*sum_exprs)
        .toDF("log_day", "day_requests", "day_errors")
    )
    frequent_values = materialize(
        combinations.filter(errors > 0)
        .unpivot(
            ["log_day", "requests", "server_errors"], list(fields), "field", "value"
        )
        .groupBy("log_day", "field", "value")
        .agg(*sum_exprs)
        .join(daily_totals, "log_day")
        .filter(has_min_support)
        .groupBy("log_day")
        .agg(F.collect_list(F.concat_ws("=", "field", "value")).alias("large"))
    )

    def null_if_infrequent(name: str) -> Column:
        is_frequent = F.array_contains("large", F.concat(F.lit(f"{name}="), name))
        return F.when(is_frequent, F.col(name)).alias(name)

    is_valid_slice = reduce(
        and_, (F.col(name).isNotNull() | (F.grouping(name) == 1) for name in fields)
    )
    other_requests = (F.col("day_requests") - request_count).cast("decimal(19)")
    other_errors = (F.col("day_errors") - errors).cast("decimal(19)")
    candidate_slices = (
        combinations.join(frequent_values, "log_day")
        .groupBy("log_day", *map(null_if_infrequent, fields))
        .agg(*sum_exprs)
        .cube("log_day", *fields)
        .agg(*sum_exprs, is_valid_slice.alias("is_slice"))
        .join(daily_totals, "log_day")
        .filter(F.col("is_slice") & has_min_support & (other_requests > 0))
        .filter(
            errors * other_requests >= min_risk_ratio * other_errors * request_count
        )
    )
    return _keep_minimal_slices(candidate_slices, fields).select(
        "log_day",
        *fields,
        request_count,
        errors,
        (errors / F.col("day_errors")).alias("error_share"),
        F.try_divide(
            errors / request_count, other_errors.cast("double") / other_requests
        ).alias("risk_ratio"),
    )


def _keep_minimal_slices(slices: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop slices subsumed by a more general slice of the same day. Assumes few slices per day."""
    current_slice = F.struct(*fields)

    def is_more_general(other: Column) -> Column:
        matches = (
            other[name].isNull() | other[name].eqNullSafe(F.col(name))
            for name in fields
        )
        return reduce(and_, matches, other != current_slice)

    with_peers = slices.withColumn(
        "others", F.collect_list(current_slice).over(Window.partitionBy("log_day"))
    )
    return with_peers.filter(~F.exists("others", is_more_general))

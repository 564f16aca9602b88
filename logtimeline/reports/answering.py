"""Application responsiveness reports. All reports take the output of `parsed_traffic`."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    bucket_number,
    floor_time,
    to_micros,
    utc_date,
)
from logtimeline.operators.matching import RESPONSE_TOLERANCE
from logtimeline.operators.pairing import pair_delays
from logtimeline.operators.percentiles import exact_percentiles
from logtimeline.operators.traffic import traffic_counts
from logtimeline.workspace import materialize

# Standard log levels, in ascending order of severity.
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")


def page_balance(traffic: DataFrame) -> DataFrame:
    """Compare requests and responses per site, day and page to find missing or failed responses."""
    day = utc_date(F.col("moment")).alias("log_day")
    return (
        traffic.groupBy("site", day, "page")
        .agg(*traffic_counts())
        .withColumn("shortfall", F.col("requests") - F.col("responses"))
        .withColumn("answer_ratio", F.try_divide("responses", "requests"))
    )


def hourly_statuses_and_levels(traffic: DataFrame) -> DataFrame:
    """Count requests by status class and responses by log level, per site and hour."""
    status = F.col("status_code")
    level = F.col("log_level")
    conditions = {
        f"status_{n}xx": status.between(n * 100, n * 100 + 99) for n in (2, 3, 4, 5)
    }
    conditions["status_other"] = ~status.between(200, 599)
    conditions |= {f"level_{name.lower()}": level == name for name in LOG_LEVELS}
    conditions["level_other"] = ~level.isin(*LOG_LEVELS)
    hour = floor_time(F.col("moment"), HOUR).alias("hour_start")
    return traffic.groupBy("site", hour).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def paired_latency(
    traffic: DataFrame, tolerance: timedelta = RESPONSE_TOLERANCE
) -> DataFrame:
    """Compute per-page latency percentiles and unmatched counts using one-to-one matching."""
    page_key = ["site", "page"]
    counts = traffic.groupBy(*page_key, "stamp_us").agg(*traffic_counts())
    counts_by_ts = materialize(
        counts.select(*page_key, "stamp_us", "requests", "responses")
    )
    pair_count = F.sum("pairs").alias("pairs")
    delays = materialize(
        pair_delays(counts_by_ts, tolerance)
        .groupBy(*page_key, "delay_us")
        .agg(pair_count)
    )
    percentile_spec = {"p50_us": 50, "p95_us": 95, "max_us": 100}
    percentiles = exact_percentiles(
        delays, page_key, "delay_us", percentile_spec, F.col("pairs")
    )
    totals = (
        counts_by_ts.unionByName(delays, allowMissingColumns=True)
        .fillna(0)
        .groupBy(page_key)
        .agg(
            pair_count,
            (F.sum("requests") - F.sum("pairs")).alias("unanswered"),
            (F.sum("responses") - F.sum("pairs")).alias("unclaimed"),
        )
    )
    return totals.join(percentiles, page_key, "left")


def silent_periods(
    traffic: DataFrame,
    as_of: datetime,
    gap_threshold: timedelta = 10 * MINUTE,
    min_requests: int = 3,
) -> DataFrame:
    """Find gaps after a response in which a site received requests but logged no responses.

    A gap must exceed `gap_threshold`, so it cannot fit in one time bucket of that size. Only each
    bucket's first and last response matter, so the windows sort buckets rather than messages.
    """
    event_ts = F.col("stamp_us")
    counts = traffic.groupBy("site", "stamp_us").agg(*traffic_counts()).drop("failures")
    counts_by_ts = materialize(counts).withColumn(
        "slot", bucket_number(event_ts, gap_threshold)
    )

    response_ts = F.when(F.col("responses") > 0, event_ts)
    preceding_window = Window.partitionBy("site").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = materialize(
        counts_by_ts.groupBy("site", "slot")
        .agg(F.min(response_ts).alias("first"), F.max(response_ts).alias("last"))
        .withColumn("before", F.max("last").over(preceding_window.orderBy("slot")))
        .withColumn(
            "after", F.min("first").over(preceding_window.orderBy(F.desc("slot")))
        )
    )

    first_response = F.col("first")
    last_response = F.col("last")
    gap_start = F.when(event_ts > last_response, last_response).otherwise(
        F.col("before")
    )
    next_response = F.when(event_ts < first_response, first_response).otherwise(
        F.col("after")
    )
    gap_end = F.coalesce(next_response, F.lit(to_micros(as_of)))
    between_responses = first_response.isNull() | ~event_ts.between(
        first_response, last_response
    )
    return (
        counts_by_ts.filter(F.col("requests") > 0)
        .join(buckets, ["site", "slot"])
        .filter(
            between_responses
            & (event_ts < gap_end)
            & (gap_end - gap_start > to_micros(gap_threshold))
        )
        .groupBy(
            "site",
            F.timestamp_micros(gap_start).alias("silent_from"),
            F.timestamp_micros(gap_end).alias("silent_until"),
            next_response.isNull().alias("ongoing"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("server_errors").alias("server_errors"),
        )
        .filter(F.col("requests") >= min_requests)
    )


def lag_correlation(
    traffic: DataFrame, as_of: datetime, span: timedelta = 30 * DAY, max_lag: int = 10
) -> DataFrame:
    """Correlate request counts at minute t with response counts at t + lag, per site and lag.

    Empty minutes count as zeros. They do not affect the sums, so no rows are generated for them.
    """
    start_us = to_micros(as_of - span)
    num_minutes = span // MINUTE
    minute = F.col("minute")
    lag = F.col("lag_minutes")
    minute_counts = (
        traffic.filter(F.col("stamp_us").between(start_us, to_micros(as_of) - 1))
        .groupBy(
            "site", bucket_number(F.col("stamp_us") - start_us, MINUTE).alias("minute")
        )
        .agg(*traffic_counts())
    )
    lag_window = (
        Window.partitionBy("site").orderBy(minute).rangeBetween(-max_lag, max_lag)
    )
    response_map = F.map_from_entries(
        F.collect_list(F.struct(minute, "responses")).over(lag_window)
    )
    lagged = minute_counts.withColumn("nearby", response_map).withColumn(
        "lag_minutes", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    )

    pair_count = (num_minutes - F.abs(lag)).cast("bigint")
    x = F.when((minute + lag).between(0, num_minutes - 1), F.col("requests")).otherwise(
        0.0
    )
    y = F.when(
        (minute - lag).between(0, num_minutes - 1), F.col("responses")
    ).otherwise(0.0)
    shifted_y = F.coalesce(F.try_element_at("nearby", minute + lag), F.lit(0))

    def scaled_stddev(values: Column) -> Column:
        has_variance = F.sum(values) != pair_count * F.max(values)
        return F.when(
            has_variance,
            F.sqrt(pair_count * F.sum(values * values) - F.sum(values) ** 2),
        )

    scaled_cov = pair_count * F.sum(x * shifted_y) - F.sum(x) * F.sum(y)
    return lagged.groupBy("site", lag).agg(
        pair_count.alias("pairs"),
        F.try_divide(scaled_cov, scaled_stddev(x) * scaled_stddev(y)).alias(
            "correlation"
        ),
    )

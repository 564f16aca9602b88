"""Reports on incidents, failure signatures, availability and authentication failures."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.app_lines import detail_signature
from logtimeline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    bucket_number,
    floor_time,
    to_micros,
)
from logtimeline.operators.series import fill_gaps, number_runs
from logtimeline.operators.traffic import traffic_counts
from logtimeline.workspace import materialize

AVAILABILITY_HOURS = {
    "availability_1h": 1,
    "availability_24h": 24,
    "availability_7d": 168,
}


def detect_incidents(
    traffic: DataFrame,
    window: timedelta = 5 * MINUTE,
    min_failures: int = 3,
    min_failure_pct: int = 20,
) -> DataFrame:
    """Merge consecutive high-failure windows into incidents, with top page and affected clients."""
    window_no = F.col("window_no")
    failures = F.col("failures")
    partial_counts = materialize(
        traffic.filter(~F.col("is_request") | F.col("is_server_error"))
        .withColumn("window_no", bucket_number(F.col("stamp_us"), window))
        .withColumn("page", F.when(F.col("is_failure"), F.col("page")))
        .groupBy("site", "window_no", "page", "client_ip")
        .agg(*traffic_counts())
    )
    total_responses, total_failures, total_errors = (
        F.sum(name).alias(name) for name in ("responses", "failures", "server_errors")
    )
    failing_windows = (
        partial_counts.groupBy("site", "window_no")
        .agg(total_responses, total_failures)
        .filter(
            (failures >= min_failures)
            & (failures * 100 >= F.col("responses") * min_failure_pct)
        )
    )
    run_window = Window.partitionBy("site", "run")
    incident_bounds = number_runs(failing_windows, ["site"], "window_no").select(
        "site",
        "window_no",
        F.timestamp_micros(F.min(window_no).over(run_window) * to_micros(window)).alias(
            "started_at"
        ),
        F.timestamp_micros(
            (F.max(window_no).over(run_window) + 1) * to_micros(window)
        ).alias("ended_at"),
    )
    incident_key = ["site", "started_at", "ended_at"]
    return (
        partial_counts.join(materialize(incident_bounds), ["site", "window_no"])
        .groupBy(*incident_key, "page", "client_ip")
        .agg(total_responses, total_failures, total_errors)
        .groupBy(incident_key)
        .agg(
            total_responses,
            total_failures,
            F.min_by("page", F.struct(-failures, "page")).alias("top_page"),
            total_errors,
            F.count("client_ip").alias("clients_hit"),
        )
    )


def group_failures_by_signature(
    failures: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Aggregate `parsed_failures` to one row per site and error message signature."""
    return failures.groupBy(
        "site", detail_signature(F.col("detail")).alias("signature")
    ).agg(
        F.count("*").alias("failures"),
        F.count_distinct("page").alias("pages"),
        F.min("moment").alias("first_seen"),
        F.max("moment").alias("last_seen"),
        F.count_if(F.col("stamp_us") >= to_micros(as_of - lookback)).alias("recent"),
        F.min(F.struct("stamp_us", "detail"))["detail"].alias("example"),
    )


def compute_availability(requests: DataFrame) -> DataFrame:
    """Compute the rolling share of requests without a server error, per site and hour."""
    hourly_counts = requests.groupBy(
        "site", floor_time(F.col("moment"), HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if("is_server_error").alias("server_errors"),
    )
    served = F.col("requests") - F.col("server_errors")
    availability_cols = {}
    for name, num_hours in AVAILABILITY_HOURS.items():
        window = (
            Window.partitionBy("site")
            .orderBy("hour_start")
            .rowsBetween(1 - num_hours, 0)
        )
        availability_cols[name] = F.try_divide(
            F.sum(served).over(window), F.sum("requests").over(window)
        )
    return fill_gaps(hourly_counts, HOUR, ["site"], at="hour_start").withColumns(
        availability_cols
    )


def detect_auth_failure_bursts(
    auth_failures: DataFrame, window: timedelta = MINUTE, min_failures: int = 10
) -> DataFrame:
    """Find client IPs with at least `min_failures` auth failures within any sliding window.

    Time is split into buckets of the window's length, so a window covers the rest of one bucket
    and the start of the next. One running sum per bucket gives the count for every window that
    starts in it, regardless of the client's request rate.
    """
    failure_counts = materialize(
        auth_failures.groupBy("client_ip", "site", "stamp_us").count()
    )
    event_ts = F.col("stamp_us")
    count = F.col("count")
    boundary_events = F.array(
        F.struct(
            event_ts.alias("start"), count.alias("leaving"), F.lit(0).alias("entering")
        ),
        F.struct(
            (event_ts - to_micros(window)).alias("start"),
            F.lit(0).alias("leaving"),
            count.alias("entering"),
        ),
    )
    bucket_window = Window.partitionBy("client_ip", "block")
    preceding_window = bucket_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    net_change = F.sum(F.col("entering") - F.col("leaving")).over(preceding_window)
    peaks = (
        failure_counts.select("client_ip", F.inline(boundary_events))
        .groupBy("client_ip", "start")
        .agg(F.sum("leaving").alias("leaving"), F.sum("entering").alias("entering"))
        .withColumn("block", bucket_number(F.col("start"), window))
        .withColumn(
            "size",
            F.sum("leaving").over(bucket_window) + F.coalesce(net_change, F.lit(0)),
        )
        .filter((F.col("leaving") > 0) & (F.col("size") >= min_failures))
        .groupBy("client_ip")
        .agg(
            F.max("size").alias("peak"),
            F.timestamp_micros(F.max_by("start", F.expr("(size, -start)"))).alias(
                "peak_start"
            ),
        )
    )
    totals = failure_counts.groupBy("client_ip").agg(
        F.sum(count).alias("refusals"),
        F.count_distinct("site").alias("sites"),
        F.timestamp_micros(F.min(event_ts)).alias("first_refused_at"),
        F.timestamp_micros(F.max(event_ts)).alias("last_refused_at"),
    )
    return peaks.join(totals, "client_ip")

"""Traffic volume reports: anomaly detection, weekly load profiles, top pages and subtotals."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    bucket_number,
    floor_time,
    hour_of_week,
    timestamp_literal,
    to_micros,
    utc_date,
)
from logtimeline.operators.series import fill_gaps
from logtimeline.operators.traffic import total_bytes
from logtimeline.workspace import materialize


def hourly_anomalies(
    messages: DataFrame, first_hour: datetime, last_hour: datetime, threshold: float = 5
) -> DataFrame:
    """Score each topic's hourly message count against the same hour of the previous seven days.

    Uses the median and median absolute deviation so that one outlier day cannot skew the baseline.
    """
    in_range = F.col("stamp_us").between(
        to_micros(first_hour - WEEK), to_micros(last_hour + HOUR) - 1
    )
    hour_start = F.when(
        in_range, floor_time(F.timestamp_micros("stamp_us"), HOUR)
    ).alias("hour_start")
    counts = messages.groupBy("topic", hour_start).agg(F.count("*").alias("n"))
    # Pad both ends with zero counts so every topic spans the full range, even with no messages in it.
    boundary_points = (
        F.struct(timestamp_literal(bound), F.lit(0))
        for bound in (first_hour - WEEK, last_hour)
    )
    point_schema = "struct<hour_start timestamp, n bigint>"
    points = F.array(
        F.struct("hour_start", "n"),
        *(point.cast(point_schema) for point in boundary_points)
    )
    padded_counts = counts.select("topic", F.inline(points)).dropna()

    topic_window = Window.partitionBy("topic").orderBy("hour_start")
    baseline = F.col("baseline")
    score = F.col("score")
    deviations = F.array(*(F.abs(F.col("week")[day] - baseline) for day in range(7)))
    verdict = F.when(score > threshold, "spike").when(score < -threshold, "drop")
    return (
        fill_gaps(padded_counts, HOUR, ["topic"], at="hour_start")
        .withColumn(
            "week",
            F.array(*(F.lag("n", 24 * day).over(topic_window) for day in range(1, 8))),
        )
        .filter(F.col("hour_start") >= timestamp_literal(first_hour))
        .withColumn("baseline", F.sort_array("week")[3])
        .withColumn("spread", F.sort_array(deviations)[3])
        .withColumn("score", (F.col("n") - baseline) / F.greatest("spread", F.lit(1)))
        .withColumn("verdict", verdict.otherwise("normal"))
        .drop("week")
    )


def weekly_profile(messages: DataFrame, start: datetime, weeks: int = 4) -> DataFrame:
    """Return each topic's mean and peak load for all 168 hours of the week, for capacity planning."""
    stamp_us = F.col("stamp_us")
    week_hour = F.col("slot")
    hourly_load = (
        messages.filter(
            stamp_us.between(to_micros(start), to_micros(start + weeks * WEEK) - 1)
        )
        .groupBy("topic", (stamp_us - stamp_us % to_micros(SECOND)).alias("stamp_us"))
        .agg(F.count("*").alias("n"))
        .groupBy(
            "topic",
            hour_of_week(stamp_us).alias("slot"),
            bucket_number(stamp_us, MINUTE),
        )
        .agg(F.sum("n").alias("n"), F.max("n").alias("peak_per_second"))
        .groupBy("topic", week_hour)
        .agg(
            F.struct(
                F.sum("n").alias("messages"),
                (F.sum("n") / (weeks * 60)).alias("mean_per_minute"),
                F.max("n").alias("peak_per_minute"),
                F.max("peak_per_second").alias("peak_per_second"),
            ).alias("load")
        )
    )
    return (
        hourly_load.groupBy("topic")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(week_hour, "load"))).alias(
                "week"
            )
        )
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK // HOUR - 1))))
        .withColumn("load", F.try_element_at("week", week_hour))
        .select(
            "topic",
            (F.floor(week_hour / 24) + 1).cast("int").alias("weekday_no"),
            (week_hour % 24).alias("hour_no"),
            "load.*",
        )
        .fillna(0)
    )


def top_pages(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most requested pages per site and day, with their share of total requests."""
    group_keys = ["site", "log_day"]
    page_stats = materialize(
        requests.groupBy(
            "site", utc_date(F.col("moment")).alias("log_day"), "page"
        ).agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_ip").alias("clients"),
            total_bytes(),
        )
    )
    # Aggregate totals separately: a window sum would stop Spark applying the limit before the shuffle.
    totals = page_stats.groupBy(group_keys).agg(F.sum("requests").alias("all_requests"))
    rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(F.desc("requests"), "page")
    )
    return (
        page_stats.withColumn("page_rank", rank)
        .filter(F.col("page_rank") <= k)
        .join(totals, group_keys)
        .withColumn("traffic_share", F.col("requests") / F.col("all_requests"))
        .select(
            *group_keys,
            "page_rank",
            "page",
            "requests",
            "clients",
            "total_bytes",
            "traffic_share"
        )
    )


def compute_subtotals(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes, clients and users over a cube of site, method and status class."""
    dimensions = ["site", "http_method", "status_class"]
    status_class = F.concat(
        F.floor(F.col("status_code") / 100).cast("string"), F.lit("xx")
    )
    # Pre-aggregate per client because the cube expands each row 24 times.
    visitor_totals = (
        requests.withColumn("status_class", status_class)
        .groupBy(*dimensions, "client_ip", "user_name")
        .agg(F.count("*").alias("requests"), total_bytes())
    )
    totals = visitor_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
        F.count_distinct("client_ip").alias("clients"),
        F.count_distinct("user_name").alias("users"),
    )
    return totals.fillna("(all)", dimensions).select(
        "rolled_up", *dimensions, "requests", "total_bytes", "clients", "users"
    )

"""Reports on each site's link graph, built from the referrers in `parsed_requests`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.text import evaluate_once
from logtimeline.functions.uris import (
    INTERNAL_REFERRER_PATTERN,
    START_PAGE,
    referring_page,
)
from logtimeline.operators.page_graphs import page_rank, shortest_paths
from logtimeline.workspace import materialize


def page_importance(
    requests: DataFrame, internal_pattern: str = INTERNAL_REFERRER_PATTERN
) -> DataFrame:
    """Score pages by traffic-weighted PageRank to show which failures matter most."""
    edges = materialize(
        requests.withColumn(
            "source", evaluate_once(referring_page(F.col("referrer"), internal_pattern))
        )
        .filter(F.col("source") != F.col("page"))
        .groupBy("site", "source", F.col("page").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    endpoints = edges.unpivot(["site", "weight"], ["source", "target"], "end", "page")
    degrees = endpoints.groupBy("site", "page").agg(
        F.sum(F.when(F.col("end") == "target", F.col("weight")).otherwise(0)).alias(
            "links_in"
        ),
        F.sum(F.when(F.col("end") == "source", F.col("weight")).otherwise(0)).alias(
            "links_out"
        ),
    )
    return degrees.join(page_rank(edges), ["site", "page"])


def page_depths(
    requests: DataFrame, internal_pattern: str = INTERNAL_REFERRER_PATTERN
) -> DataFrame:
    """Return each requested page's click depth from its site's start page, via successful requests."""
    source_page = F.when(
        F.col("status_code") < 400, referring_page(F.col("referrer"), internal_pattern)
    )
    request_counts = materialize(
        requests.groupBy("site", source_page.alias("source"), "page").count()
    )
    edges = request_counts.filter(F.col("source").isNotNull()).withColumnRenamed(
        "page", "target"
    )
    return (
        request_counts.groupBy("site", "page")
        .agg(F.sum("count").alias("requests"))
        .join(shortest_paths(edges, START_PAGE), ["site", "page"], "left")
        .withColumn(
            "depth", F.when(F.col("page") == START_PAGE, 0).otherwise(F.col("depth"))
        )
    )

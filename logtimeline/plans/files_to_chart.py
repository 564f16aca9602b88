"""End-to-end pipeline from log folders, through topics and per-minute counts, to the chart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.plans.ingest import Routes, ingest_logs
from logtimeline.plans.timeline import DEFAULT_PRESET, chart
from logtimeline.sources.topics import read_topic_stream
from logtimeline.streaming.counts import CountsJob


def chart_log_folders(
    spark: SparkSession,
    routes: Routes,
    folder: str,
    as_of: datetime,
    rule: LevelRule | None = DEFAULT_RULE,
    preset: str = DEFAULT_PRESET,
) -> DataFrame:
    """Ingest the log folders, update the per-minute counts, and return the timeline for `preset`.

    All state is stored under `folder`, so later calls publish and count only new lines.
    """
    ingest_logs(spark, routes, folder)
    job = CountsJob(spark, f"{folder}/minutes", as_of, rule)
    job.catch_up(
        read_topic_stream(spark, f"{folder}/topics", checkpoint=job.checkpoint)
    )
    return chart(job.result(), as_of, preset)

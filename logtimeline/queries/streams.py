"""Queries that run the streaming jobs until they have consumed all archived topics."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, timestamp_literal, shift_timestamp
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import (
    ALLOWED_DELAY,
    SERIES,
    arrived_before,
    in_series,
    payload_size,
    payload_text,
)
from logtimeline.operators.filters import retain_recent
from logtimeline.operators.messages import Topics, decode_messages, select_topics
from logtimeline.plans.loading import count_changes, count_table, merge_counts
from logtimeline.plans.maintenance import maintain_store
from logtimeline.queries.settings import ARCHIVE_TIME, REPLAY_WAVES
from logtimeline.sources.archive import (
    read_messages,
    read_table,
    copy_to_scratch_store,
    stream_messages,
)
from logtimeline.sources.tables import BatchId
from logtimeline.sources.topic_store import TopicStore
from logtimeline.sources.topics import read_topic_stream
from logtimeline.streaming.alerts import FailureAlertsJob
from logtimeline.streaming.clients import LastSeenJob
from logtimeline.streaming.consumers import ConsumerGroupsJob
from logtimeline.streaming.counts import (
    ChartFeedJob,
    CountsJob,
    read_counts,
    serve_counts,
)
from logtimeline.streaming.error_links import ErrorLinksJob
from logtimeline.streaming.failure_rate import FailureRateJob
from logtimeline.streaming.mirror import DropRedeliveriesJob, MirrorJob
from logtimeline.streaming.replay import (
    iter_arrival_batches,
    compute_even_cutoffs,
    replay,
)
from logtimeline.streaming.sessions import UserSessionsJob
from logtimeline.workspace import scratch_path


def stream_minute_counts(
    spark: SparkSession,
    archive: str,
    topics: Topics = None,
    as_of: datetime = ARCHIVE_TIME,
    rule: LevelRule | None = DEFAULT_RULE,
    name: str = "minute_counts",
) -> DataFrame:
    """Serve running counts per topic and minute under `name` and return a snapshot."""
    job = CountsJob(spark, scratch_path(spark, "counts"), as_of, rule, name=name)
    job.catch_up(select_topics(stream_messages(spark, archive), topics))
    window_start = shift_timestamp(F.col("range_end"), -MINUTE).alias("window_start")
    return read_counts(spark, name).select(
        "topic", "range_end", window_start, "series", "n"
    )


def stream_counts_restart(
    spark: SparkSession,
    archive: str,
    stop_at: datetime = datetime(2024, 10, 25, 12, tzinfo=UTC),
) -> DataFrame:
    """Compare the stored counts per series and minute before and after a job restart."""
    messages = read_messages(spark, archive).filter(in_series(*SERIES))
    folder = scratch_path(spark, "counts")
    snapshots = []
    for stream in iter_arrival_batches(messages, [stop_at]):
        job = CountsJob(spark, folder, ARCHIVE_TIME, by=["series"])
        job.catch_up(stream)
        snapshots.append(job.result())
    return count_changes(*snapshots).selectExpr(
        "series", "range_end", "n_before AS n_at_stop", "n"
    )


def stream_counts_bounded_state(
    spark: SparkSession, archive: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Count messages per topic and minute, evicting window state after the allowed lateness."""
    folder = scratch_path(spark, "counts")
    job = CountsJob(spark, folder, as_of=None, lateness=ALLOWED_DELAY, by=["topic"])
    return replay(read_messages(spark, archive), job, waves)


def stream_chart_feed(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Run the chart feed job and return the stored points for all four presets."""
    job = ChartFeedJob(spark, scratch_path(spark, "chart"), as_of)
    job.catch_up(stream_messages(spark, archive))
    return job.result()


def stream_chart_on_clock(
    spark: SparkSession,
    archive: str,
    start_up: datetime = datetime(2024, 11, 5, tzinfo=UTC),
    viewed_after_minutes: Sequence[int] = (0, 180, 735, 765, 2160),
) -> DataFrame:
    """Return snapshots of a running dashboard at the given minute offsets from `start_up`."""
    now, snapshots = start_up, []
    job = ChartFeedJob(spark, scratch_path(spark, "chart"), clock=lambda: now)
    view_times = sorted(start_up + minutes * MINUTE for minutes in viewed_after_minutes)
    cutoffs = [view_time + timedelta.resolution for view_time in view_times]
    messages = read_messages(spark, archive).filter(
        in_series(*SERIES) & arrived_before(cutoffs[-1])
    )
    for stream, now in zip(iter_arrival_batches(messages, cutoffs[:-1]), view_times):
        job.catch_up(stream)
        snapshots.append(
            job.view().select(timestamp_literal(now).alias("viewed_at"), "*")
        )
    return reduce(DataFrame.union, snapshots)


def maintain_topic_store(
    spark: SparkSession,
    archive: str,
    as_of: datetime = ARCHIVE_TIME,
    stop_at: datetime = datetime(2024, 10, 6, 15, tzinfo=UTC),
    later_writes: int = 3,
) -> DataFrame:
    """Summarize retained messages read by a lagging and a new consumer across store maintenance."""
    folder = scratch_path(spark, "maintained")
    store = TopicStore(spark, f"{folder}/topics")

    def consume(consumer: str, phase: str) -> DataFrame:
        job = MirrorJob(spark, f"{folder}/{consumer}", target=f"{folder}/{phase}")
        with store.reading(job.checkpoint) as stream:
            job.catch_up(stream)
        return retain_recent(job.result(), as_of).withColumn("reading", F.lit(phase))

    messages = read_messages(spark, archive)
    store.append(messages.filter(arrived_before(stop_at)))
    pre_maintenance = consume("lagging", "before")
    pending = messages.filter(~arrived_before(stop_at))
    for cutoff in compute_even_cutoffs(pending, later_writes):
        store.append(pending.filter(arrived_before(cutoff)))
        pending = pending.filter(~arrived_before(cutoff))
    store.append(pending)

    maintain_store(store, as_of, max_parts=1)
    delivered = pre_maintenance.union(consume("lagging", "resumed")).union(
        consume("new", "fresh")
    )
    store.vacuum()
    return delivered.groupBy("reading", "topic", "partition_no").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(payload_size()).alias("payload_bytes"),
    )


def resume_consumer_groups(
    spark: SparkSession, archive: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Deliver each consumer group's unread messages from its committed offsets across a restart."""
    commits = read_table(spark, archive, "offset_commits")
    job = ConsumerGroupsJob(spark, scratch_path(spark, "consumers"), commits)
    return replay(read_messages(spark, archive), job, waves)


def stream_sliding_failure_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each site's traffic and failure rate in five-minute windows sliding every minute."""
    job = FailureRateJob(spark, scratch_path(spark, "failure-rate"))
    job.catch_up(stream_messages(spark, archive))
    return job.result()


def stream_drop_redeliveries(
    spark: SparkSession, archive: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Deduplicate the topics by dropping redelivered messages."""
    job = DropRedeliveriesJob(spark, scratch_path(spark, "distinct-topics"))
    text = payload_text(F.col("payload")).alias("message_text")
    deduplicated = replay(read_messages(spark, archive), job, waves)
    return deduplicated.select("topic", "stamp_us", text, "partition_no", "msg_offset")


def stream_join_errors_to_failures(
    spark: SparkSession, archive: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Join each server error to the application failures logged shortly after it."""
    job = ErrorLinksJob(spark, scratch_path(spark, "links"))
    replay(read_messages(spark, archive), job, waves)
    return job.settle()


def stream_user_sessions(
    spark: SparkSession, archive: str, waves: int = REPLAY_WAVES
) -> DataFrame:
    """Sessionize authenticated users' activity with a 30-minute inactivity timeout."""
    job = UserSessionsJob(spark, scratch_path(spark, "sessions"))
    return replay(read_messages(spark, archive), job, waves)


def stream_failure_alerts(
    spark: SparkSession,
    archive: str,
    as_of: datetime = ARCHIVE_TIME,
    waves: int = REPLAY_WAVES,
) -> DataFrame:
    """Return one alert per burst of application failures, with the time it cleared."""
    job = FailureAlertsJob(spark, scratch_path(spark, "alerts"))
    replay(read_messages(spark, archive), job, waves)
    return job.settle(as_of)


def stream_client_last_seen(spark: SparkSession, archive: str) -> DataFrame:
    """Return each client's running totals and latest request."""
    job = LastSeenJob(spark, scratch_path(spark, "clients"))
    job.catch_up(stream_messages(spark, archive))
    return job.result()


def mirrored_topics(
    spark: SparkSession, archive: str, topics: Topics = None
) -> DataFrame:
    """Stream topics from a topic store into a mirror and decode its messages as log events."""
    job = MirrorJob(spark, scratch_path(spark, "mirror"))
    job.catch_up(
        read_topic_stream(
            spark, copy_to_scratch_store(spark, archive).folder.path, topics
        )
    )
    return decode_messages(job.result())


def stream_accepted_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Return running counts per topic and minute, limiting application lines to routine levels."""
    job = CountsJob(
        spark, scratch_path(spark, "counts"), ARCHIVE_TIME, level_mode="accept"
    )
    job.catch_up(stream_messages(spark, archive))
    return job.result()


def served_history_counts(
    spark: SparkSession, archive: str, name: str = "history_counts"
) -> DataFrame:
    """Store per-minute counts for the full history, serve them under `name`, and read them back."""
    table = count_table(spark, scratch_path(spark, "counts"))
    merge_counts(read_messages(spark, archive), table, BatchId("history"))
    serve_counts(table, name)
    return read_counts(spark, name)


def served_series_counts(
    spark: SparkSession, archive: str, name: str = "series_counts"
) -> DataFrame:
    """Return a snapshot of running counts per series and minute, without log level filtering."""
    folder = scratch_path(spark, "counts")
    job = CountsJob(spark, folder, ARCHIVE_TIME, rule=None, by=["series"], name=name)
    job.catch_up(stream_messages(spark, archive))
    return read_counts(spark, name)

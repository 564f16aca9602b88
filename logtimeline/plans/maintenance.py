"""Topic maintenance jobs: retention, event time repair, and message validation."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.access_lines import is_access_line
from logtimeline.functions.app_lines import is_app_line
from logtimeline.functions.clock import DAY, SECOND, to_micros, utc_date
from logtimeline.functions.messages import (
    VALID_TIMESTAMP_RANGE_US,
    REQUESTS,
    RESPONSES,
    delivery_delay,
    in_series,
    has_valid_timestamp,
    payload_size,
    payload_text,
)
from logtimeline.functions.text import evaluate_once, strip
from logtimeline.operators.filters import RETENTION_DAYS
from logtimeline.operators.timing import parse_mixed_format_time
from logtimeline.sources.tables import Table
from logtimeline.sources.topic_store import MESSAGE_COLUMNS, MESSAGE_KEY, TopicStore
from logtimeline.workspace import materialize

_PARTITION_KEY = ["topic", "partition_no"]


class MaintenanceResult(NamedTuple):
    """Per-partition retention statistics and disk cleanup totals for a maintenance run."""

    partitions: DataFrame
    freed_bytes: int
    waiting_bytes: int


def maintain_store(
    store: TopicStore, as_of: datetime, days: int = RETENTION_DAYS, max_parts: int = 16
) -> MaintenanceResult:
    """Expire old messages, compact days with more than `max_parts` writes, and vacuum the store.

    Each step takes effect immediately, and rerunning leaves the messages unchanged. `freed_bytes`
    covers only deleted files. `waiting_bytes` covers obsolete files that a lagging consumer may
    still need, plus files from earlier runs, which are left for their owner to delete.
    """
    initial_freed_bytes = store.freed_bytes
    report = enforce_retention(store, as_of, days).withColumnRenamed(
        "freed_bytes", "expired_bytes"
    )
    partition_stats = materialize(report)
    store.compact(max_parts)
    store.vacuum()
    waiting_bytes = sum(
        (store.folder / name).size() for name in store.obsolete_folders()
    )
    return MaintenanceResult(
        partition_stats, store.freed_bytes - initial_freed_bytes, waiting_bytes
    )


def enforce_retention(
    store: TopicStore, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete messages that are `days` old and report retained and expired counts per partition.

    `freed_bytes` is the size of the expired payloads. See `maintain_store` for disk space reclaimed.
    """
    cutoff = as_of - days * DAY
    expired_stats = materialize(
        store.expired(cutoff)
        .groupBy(_PARTITION_KEY)
        .agg(F.count("*").alias("expired"), F.sum(payload_size()).alias("freed_bytes"))
    )
    store.expire(cutoff, found=expired_stats)
    retained_stats = (
        store.read()
        .groupBy(_PARTITION_KEY)
        .agg(
            F.count("*").alias("kept"),
            F.min("msg_offset").alias("first_kept_offset"),
            F.min("stamp_us").alias("oldest_kept_us"),
        )
    )
    metric_cols = ["kept", "expired", "freed_bytes"]
    report = retained_stats.join(expired_stats, _PARTITION_KEY, "full").fillna(
        0, metric_cols
    )
    return report.select(
        *_PARTITION_KEY, *metric_cols, "first_kept_offset", "oldest_kept_us"
    )


def repair_times(messages: DataFrame, target: TopicStore) -> DataFrame:
    """Copy all messages to a new store with corrected timestamps and return the corrections."""
    target.replace(with_repaired_stamps(messages))
    return (
        target.read()
        .filter(F.col("time_source").isNotNull())
        .select(
            *MESSAGE_KEY,
            F.col("old_stamp_us").alias("stamp_us"),
            F.timestamp_micros("stamp_us").alias("event_time"),
            "time_source",
        )
    )


def with_repaired_stamps(messages: DataFrame) -> DataFrame:
    """Correct timestamps that differ from the inferred event time by at least one second.

    The event time sources, in order of precedence, are the logged time if it has a UTC offset
    (`line`), the message timestamp if it is in range as `micros` or `millis`, and the `arrival`
    time. Corrected messages record the source in `time_source` and the original timestamp in
    `old_stamp_us`; both are null for unchanged messages.
    """
    timestamp_us = F.col("stamp_us")
    is_millis = timestamp_us.between(
        VALID_TIMESTAMP_RANGE_US[0] // 1000, VALID_TIMESTAMP_RANGE_US[-1] // 1000
    )

    def build_candidate(source: str, time_us: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), time_us.alias("stamp"))

    best_candidate = (
        F.when(
            F.col("logged_at").isNotNull(),
            build_candidate("line", F.unix_micros("logged_at")),
        )
        .when(has_valid_timestamp(), build_candidate("micros", timestamp_us))
        .when(is_millis, build_candidate("millis", timestamp_us * 1000))
        .otherwise(build_candidate("arrival", F.unix_micros("arrived_at")))
    )
    event_time_us = F.col("best.stamp")
    tolerance_us = to_micros(SECOND) - 1
    needs_repair = ~timestamp_us.between(
        event_time_us - tolerance_us, event_time_us + tolerance_us
    )
    repair_cols = {
        "stamp_us": F.when(needs_repair, event_time_us).otherwise(timestamp_us),
        "old_stamp_us": F.when(needs_repair, timestamp_us),
        "time_source": F.when(needs_repair, F.col("best.source")),
    }
    # A message's time zone is unknown, so lines without a UTC offset get a null `logged_at`.
    parsed = parse_mixed_format_time(
        messages, payload_text(F.col("payload")), zone=F.lit(None)
    )
    repaired = parsed.withColumn("best", best_candidate).withColumns(repair_cols)
    return repaired.select(*MESSAGE_COLUMNS, "old_stamp_us", "time_source")


def validate_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Write invalid messages to `quarantine` and verdict counts per topic and day to `report`.

    Valid counts are computed as total minus quarantined, so payloads are scanned only once.
    """
    spark = messages.sparkSession
    quarantine = Table(spark, f"{folder}/quarantine")
    report = Table(spark, f"{folder}/report")
    quarantine.replace(with_verdicts(messages).filter(F.col("verdict") != "ok"))

    group_cols = ["topic", utc_date(F.col("arrived_at")).alias("arrival_day")]
    totals = messages.groupBy(group_cols).agg(F.count("*").alias("total"))
    invalid_counts = (
        quarantine.read()
        .groupBy(*group_cols, "verdict")
        .agg(F.count("*").alias("messages"))
        .groupBy("topic", "arrival_day")
        .agg(
            F.collect_list(F.struct("verdict", "messages")).alias("faults"),
            F.sum("messages").alias("faulty"),
        )
    )
    valid_count = F.col("total") - F.coalesce("faulty", F.lit(0))
    ok_entry = F.struct(F.lit("ok").alias("verdict"), valid_count.alias("messages"))
    report.replace(
        totals.join(invalid_counts, ["topic", "arrival_day"], "left")
        .select(
            "*",
            F.inline(F.coalesce(F.array_append("faults", ok_entry), F.array(ok_entry))),
        )
        .filter(F.col("messages") > 0)
        .selectExpr(
            "topic",
            "arrival_day",
            "verdict",
            "messages",
            "messages / total AS day_share",
        )
    )
    return report.read()


def with_verdicts(messages: DataFrame) -> DataFrame:
    """Add a `verdict` column with each message's first failed validation check, or `ok`."""
    payload, line = F.col("payload"), F.col("line")
    verdict = (
        F.when(payload.isNull(), "null_payload")
        .when(~F.is_valid_utf8(payload.cast("string")), "bad_encoding")
        .when(line == "", "blank")
        .when(~has_valid_timestamp(), "bad_stamp")
        .when(delivery_delay() < 0, "future_stamp")
        .when(in_series(REQUESTS) & ~is_access_line(line), "malformed")
        .when(in_series(RESPONSES) & ~is_app_line(line), "malformed")
        .otherwise("ok")
    )
    lines = messages.withColumn("line", evaluate_once(strip(payload_text(payload))))
    return lines.withColumn("verdict", verdict).drop("line")

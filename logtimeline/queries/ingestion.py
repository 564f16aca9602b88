"""Queries for incremental ingestion of the archived log directories and its individual steps."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import timestamp_literal
from logtimeline.functions.layouts import format_layout
from logtimeline.operators import log_files
from logtimeline.operators.marks import (
    advance_high_water_mark,
    summarize_ingest,
    is_after_high_water_mark,
)
from logtimeline.operators.messages import encode_messages
from logtimeline.operators.timing import detect_time_layout
from logtimeline.plans.ingest import IngestJob, select_new_lines, read_timestamped_lines
from logtimeline.queries.settings import ARCHIVE_TIME
from logtimeline.reports.file_audits import ingest_losses, ingest_plan
from logtimeline.sources.archive import read_logs, read_table
from logtimeline.workspace import materialize, scratch_path


def ingest_report_and_marks(
    spark: SparkSession, archive: str, idle_mark: datetime | None = ARCHIVE_TIME
) -> DataFrame:
    """Run ingestion and report each directory's published lines and updated high-water mark."""
    return _ingest_from_archived_marks(spark, archive).run(idle_mark)


def ingest_rejected_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Publish new lines and return those quarantined for having no parsable timestamp."""
    job = _ingest_from_archived_marks(spark, archive)
    job.publish()
    return job.rejects.read()


def ingest_resume_after_stop(
    spark: SparkSession,
    archive: str,
    first_run_at: datetime = datetime(2024, 11, 3, tzinfo=UTC),
) -> DataFrame:
    """Return messages from two runs, restarting the second before it saves its high-water marks."""
    job = _ingest_from_archived_marks(spark, archive)
    source = job.source
    earlier_entries = source.entries.filter(
        F.col("modified_at") < timestamp_literal(first_run_at)
    )
    IngestJob(replace(source, entries=earlier_entries), job.folder).run()
    IngestJob(source, job.folder).publish()
    job.run()
    return job.topics.read().selectExpr(
        "run_no",
        "file_id",
        "line_no",
        "dir_id",
        "topic",
        "stamp_us div 1000000 AS epoch_s",
    )


def plan_log_files(spark: SparkSession, archive: str) -> DataFrame:
    """List the directory entries the next ingest run reads or skips, with their read order."""
    return ingest_plan(read_logs(spark, archive), _read_watermarks(spark, archive))


def predict_ingest_losses(spark: SparkSession, archive: str) -> DataFrame:
    """Count new lines per directory the next run would miss or drop due to the high-water mark."""
    return ingest_losses(read_logs(spark, archive), _read_watermarks(spark, archive))


def latest_log_files(spark: SparkSession, archive: str) -> DataFrame:
    """Return each directory's first three log files by name, ignoring its high-water mark."""
    files = log_files.select_latest_log_files(
        log_files.all_log_files(read_logs(spark, archive))
    )
    return files.select("file_id", "dir_id", "file_name")


def replayed_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return the lines the next ingest run reads, with the sort keys that define replay order."""
    source = read_logs(spark, archive)
    files = log_files.files_to_ingest(source, _read_watermarks(spark, archive))
    lines = log_files.read_routed_lines(source, files)
    return lines.select("dir_id", "replay_no", "line_no", "line_text")


def directory_layouts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the timestamp layout the next ingest run detects for each directory."""
    source = read_logs(spark, archive)
    files = materialize(
        log_files.files_to_ingest(source, _read_watermarks(spark, archive))
    )
    layouts = detect_time_layout(source.read_lines(files), files)
    return layouts.withColumn("layout", format_layout(F.col("layout")))


def replayed_line_times(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the timestamp of each line the next ingest run reads, using its directory's layout."""
    return _read_timestamped_lines(spark, archive).select(
        "file_id", "line_no", "logged_at"
    )


def unpublished_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Return lines with a timestamp after their directory's high-water mark."""
    lines = _read_timestamped_lines(spark, archive).filter(is_after_high_water_mark())
    return lines.select("file_id", "line_no", "logged_at", "mark_s")


def pending_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize what the next ingest run would publish from each directory with new lines."""
    lines = select_new_lines(
        materialize(
            _read_timestamped_lines(spark, archive).filter(is_after_high_water_mark())
        )
    )
    return summarize_ingest(encode_messages(lines, "dir_id", "seq", "line_text"))


def pending_watermarks(spark: SparkSession, archive: str) -> DataFrame:
    """Preview each directory's high-water mark before and after the next ingest run."""
    dirs = read_table(spark, archive, "log_dirs")
    summary = dirs.join(pending_summary(spark, archive), "dir_id", "left")
    return advance_high_water_mark(summary, _read_watermarks(spark, archive)).select(
        "dir_id", "old_mark", "new_mark"
    )


def _read_watermarks(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "publish_marks")


def _read_timestamped_lines(spark: SparkSession, archive: str) -> DataFrame:
    source = read_logs(spark, archive)
    files = log_files.files_to_ingest(source, _read_watermarks(spark, archive))
    return read_timestamped_lines(source, materialize(files))


def _ingest_from_archived_marks(spark: SparkSession, archive: str) -> IngestJob:
    job = IngestJob(read_logs(spark, archive), scratch_path(spark, "ingest"))
    job.marks.upsert(_read_watermarks(spark, archive))
    return job

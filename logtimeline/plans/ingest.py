"""Incremental ingest: publish new lines from rotating log files to their directory's topic."""

import warnings
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.file_names import is_log_file
from logtimeline.functions.messages import payload_text
from logtimeline.functions.text import strip
from logtimeline.operators.log_files import (
    FILES_PER_RUN,
    files_to_ingest,
    list_log_files,
    route_topics,
)
from logtimeline.operators.marks import (
    advance_high_water_mark,
    summarize_ingest,
    is_after_high_water_mark,
)
from logtimeline.operators.messages import encode_messages
from logtimeline.operators.running import with_running_aggregates
from logtimeline.operators.timing import (
    detect_time_layout,
    parse_event_time,
    untimed_lines,
)
from logtimeline.sources.file_registry import FileRegistry
from logtimeline.sources.log_folders import open_log_folders, route_table
from logtimeline.sources.log_source import LogSource
from logtimeline.sources.tables import BatchId, KeyedTable, Table
from logtimeline.sources.topic_store import TopicStore
from logtimeline.sources.topics import write_topic
from logtimeline.workspace import delete_materialized, materialize

Routes = Mapping[str, str] | LogSource

_WRITER_ID = "ingest"
_LINE_KEY = ("file_id", "line_no", "dir_id")


def ingest_logs(
    spark: SparkSession,
    routes: Routes,
    folder: str,
    files_per_run: int | None = FILES_PER_RUN,
    idle_mark: datetime | None = None,
    forward_to: str | None = None,
) -> DataFrame:
    """Run the ingest once over live log folders, and return its report.

    `routes` maps folders to topics. For multiple hosts, non-UTC time zones or custom file names,
    pass the `LogSource` that `open_log_folders` builds from a directory table. Fails before writing
    anything if a folder is missing, and warns if a directory's changed files exceed `files_per_run`.
    """
    job = IngestJob(open_routes(spark, routes), folder, files_per_run, forward_to)
    if skipped_count := job.files_left_behind():
        warnings.warn(
            f"{skipped_count} changed log file(s) lie beyond the limit of {files_per_run} per directory, "
            "and the marks may move past their lines. Lift the limit, or follow the files instead.",
            stacklevel=2,
        )
    return job.run(idle_mark)


def open_routes(spark: SparkSession, routes: Routes) -> LogSource:
    """Build a `LogSource` from a folder-to-topic mapping, or return an existing one unchanged."""
    return (
        routes
        if isinstance(routes, LogSource)
        else open_log_folders(route_table(spark, routes))
    )


def watermark_table(dirs: DataFrame, folder: str) -> KeyedTable:
    """Return the table of per-directory high-water marks stored under `folder`."""
    schema = f"dir_id {dirs.schema['dir_id'].dataType.simpleString()}, mark_s double"
    return KeyedTable(dirs.sparkSession, f"{folder}/marks", schema, key=["dir_id"])


def read_timestamped_lines(source: LogSource, files: DataFrame) -> DataFrame:
    """Read the lines of `files` and parse timestamps with each directory's first detected layout."""
    lines = source.read_lines(files)
    layouts = detect_time_layout(lines, files)
    return parse_event_time(route_topics(lines, files).join(layouts, "dir_id", "left"))


def select_new_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return stripped lines after the high-water mark, with a per-directory `seq` in replay order."""
    numbered_lines = with_running_aggregates(
        parsed_lines.filter(is_after_high_water_mark()),
        ["dir_id"],
        ["replay_no", "line_no"],
        {"seq": F.lit(1)},
    )
    return numbered_lines.withColumns(
        {"seq": F.col("seq") + 1, "line_text": strip(F.col("line_text"))}
    )


class IngestJob:
    """Ingests a log source into the `topics`, `rejects` and `marks` tables under `folder`.

    A run first publishes messages, then saves high-water marks derived from the stored messages.
    Both writes use the run's batch ID, so if a run is interrupted between them, the next one
    completes it without data loss or duplicates, even if the files have since grown or rotated.

    If `forward_to` is set to a Kafka address or another store, each run's messages are also sent
    there before the high-water marks advance.
    """

    def __init__(
        self,
        source: LogSource,
        folder: str,
        files_per_run: int | None = FILES_PER_RUN,
        forward_to: str | None = None,
    ):
        spark = source.dirs.sparkSession
        self.source = source
        self.folder = folder
        self.files_per_run = files_per_run
        self.forward_to = forward_to
        self.topics = TopicStore(spark, f"{folder}/topics")
        self.rejects = Table(spark, f"{folder}/rejects")
        self.marks = watermark_table(source.dirs, folder)
        self._last_read = Table(spark, f"{folder}/last_read")

    def run(self, idle_mark: datetime | None = None) -> DataFrame:
        """Publish new lines, unless an interrupted run already did, and save the high-water marks."""
        if self.topics.holds(self._open_run()):
            # Ignore `idle_mark`: a directory idle during the interrupted run may now have new lines.
            return self.save_marks()
        self.publish()
        return self.save_marks(idle_mark)

    def publish(self) -> None:
        """Publish lines after the high-water marks, and store lines with no timestamp as rejects."""
        batch_id = self._open_run()
        source = self._identified_source()
        files = materialize(
            files_to_ingest(source, self.marks.read(), self.files_per_run)
        )
        parsed_lines = materialize(
            read_timestamped_lines(source, files)
            .filter(F.coalesce(is_after_high_water_mark(), F.lit(True)))
            .select(
                *_LINE_KEY,
                "topic",
                "replay_no",
                "mark_s",
                "layout",
                "logged_at",
                "line_text",
            )
        )
        # Every run rereads the active file from the start, so skip rejects that are already stored.
        self.rejects.insert_new(
            untimed_lines(parsed_lines, *_LINE_KEY), [*_LINE_KEY, "line_text"]
        )
        self._last_read.replace(_read_counts(files, parsed_lines))
        new_lines = select_new_lines(parsed_lines).withColumn(
            "run_no", F.lit(batch_id.number)
        )
        headers = ("run_no", "dir_id", "seq", "file_id", "line_no")
        self.topics.append(encode_messages(new_lines, *headers), batch_id)
        delete_materialized(files, parsed_lines)

    def save_marks(self, idle_mark: datetime | None = None) -> DataFrame:
        """Advance the high-water marks past the published messages; return a per-directory report."""
        messages = self.topics.read_last_batch(_WRITER_ID)
        if self.forward_to:
            batch_id = BatchId(self.folder, self._open_run().number)
            write_topic(
                messages.select("topic", "payload", "stamp_us"),
                self.forward_to,
                batch_id,
            )
        publish_stats = summarize_ingest(
            messages.withColumn("line_text", payload_text(F.col("payload")))
        )
        summary = (
            self.source.dirs.select("dir_id", "topic")
            .join(self._last_read.read(), "dir_id", "left")
            .join(publish_stats, "dir_id", "left")
            .fillna(0, ["files_read", "published", "rejected"])
        )
        report = materialize(
            advance_high_water_mark(summary, self.marks.read(), idle_mark).select(
                *("dir_id", "topic", "files_read", "published", "rejected"),
                *(
                    "first_line",
                    "first_epoch",
                    "last_line",
                    "last_epoch",
                    "old_mark",
                    "new_mark",
                ),
            )
        )
        changed_marks = report.filter(F.col("new_mark") != F.col("old_mark"))
        self.marks.upsert(
            changed_marks.withColumnRenamed("new_mark", "mark_s"), self._open_run()
        )
        return report

    def files_left_behind(self) -> int:
        """Count the files modified since their high-water mark that the next run would skip."""
        if self.files_per_run is None:
            return 0
        changed_counts = (
            list_log_files(self.source, self.marks.read()).groupBy("dir_id").count()
        )
        excess = F.greatest(F.col("count") - self.files_per_run, F.lit(0))
        return changed_counts.agg(F.sum(excess)).first()[0] or 0

    def _identified_source(self) -> LogSource:
        """Return the source with stable file IDs, so rejects are deduplicated across rotations."""
        if not self.source.is_live:
            return self.source
        registry = FileRegistry(self.source.dirs.sparkSession, f"{self.folder}/files")
        files = self.source.entries.filter(is_log_file(self.source.pattern))
        return replace(self.source, entries=registry.identify(files))

    def _open_run(self) -> BatchId:
        return BatchId(_WRITER_ID, (self.marks.last_batch(_WRITER_ID) or 0) + 1)


def _read_counts(files: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    rejected = parsed_lines.filter(F.col("logged_at").isNull()).select(
        "dir_id", F.lit(False)
    )
    files_and_rejects = files.select("dir_id", F.lit(True).alias("is_file")).union(
        rejected
    )
    return files_and_rejects.groupBy("dir_id").agg(
        F.count_if("is_file").cast("int").alias("files_read"),
        F.count_if(~F.col("is_file")).alias("rejected"),
    )

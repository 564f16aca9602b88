"""Tail live log files by byte offset, so that no line is lost, duplicated or partially read.

Unlike the high-water mark ingest, this includes late lines and all rotated files, and reads each
byte only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.text import strip
from logtimeline.operators.log_files import all_log_files, route_topics
from logtimeline.operators.messages import encode_messages
from logtimeline.operators.timing import parse_mixed_format_time, untimed_lines
from logtimeline.plans.ingest import Routes, open_routes
from logtimeline.sources.file_registry import FileRegistry
from logtimeline.sources.log_source import LogSource
from logtimeline.sources.tables import BatchId, Table
from logtimeline.sources.topic_store import TopicStore
from logtimeline.workspace import delete_materialized, materialize

_WRITER_ID = "follow"
_LINEAGE_COLUMNS = ("run_no", "dir_id", "file_id", "line_no")
_PROGRESS_SCHEMA = "file_id string, read_bytes bigint, read_lines bigint"


class LogTailer:
    """Tails log files, maintaining the `topics`, `rejects` and per-file `progress` tables.

    The tables are stored under `folder`. A run is committed once its messages are stored. If it is
    interrupted before then, it is retried. If it is interrupted afterwards, the next run completes
    it, even if the files have changed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.topics = TopicStore(spark, f"{folder}/topics")
        self.rejects = Table(spark, f"{folder}/rejects")
        self.progress = Table(spark, f"{folder}/progress", _PROGRESS_SCHEMA)
        self._files = FileRegistry(spark, f"{folder}/files")
        self._next_rejects = Table(spark, f"{folder}/next_rejects")
        self._next_progress = Table(spark, f"{folder}/next_progress")

    def run(self, routes: Routes) -> DataFrame:
        """Process all new newline-terminated lines and return their counts per directory.

        A line is `published` if its timestamp parses with the layout inferred from that line, with
        the month in English or in its directory's language. Otherwise it is `rejected`.
        """
        source = open_routes(self.spark, routes)
        if self.topics.holds(self._open_run()):
            self._complete()
        self._publish(source)
        self._complete()
        processed = self.topics.read_last_batch(_WRITER_ID).select("dir_id", "topic")
        processed = processed.unionByName(
            self.rejects.read_last_batch(_WRITER_ID), allowMissingColumns=True
        )
        return processed.groupBy("dir_id", "topic").agg(
            F.count_if(F.col("reason").isNull()).alias("published"),
            F.count("reason").alias("rejected"),
        )

    def _publish(self, source: LogSource) -> None:
        batch_id = self._open_run()
        files = materialize(
            self._files.identify(all_log_files(source))
            .join(self.progress.read(), "file_id", "left")
            .fillna(0, ["read_bytes", "read_lines"])
            .withColumn("file_bytes", F.col("whole_bytes"))
        )
        lines = route_topics(source.read_lines(files), files)
        parsed_lines = materialize(
            parse_mixed_format_time(lines, language=F.col("month_lang"))
            .withColumns(
                {
                    "run_no": F.lit(batch_id.number),
                    "line_text": strip(F.col("line_text")),
                }
            )
            .select(*_LINEAGE_COLUMNS, "topic", "logged_at", "line_text")
        )
        last_lines = parsed_lines.groupBy("file_id").agg(
            F.max("line_no").alias("last_line")
        )
        self._next_progress.replace(
            files.join(last_lines, "file_id", "left").select(
                "file_id",
                F.col("file_bytes").alias("read_bytes"),
                F.coalesce("last_line", "read_lines").alias("read_lines"),
            )
        )
        self._next_rejects.replace(
            untimed_lines(parsed_lines, *_LINEAGE_COLUMNS, "topic")
        )
        self.topics.append(
            encode_messages(parsed_lines.dropna(subset="logged_at"), *_LINEAGE_COLUMNS),
            batch_id,
        )
        delete_materialized(files, parsed_lines)

    def _complete(self) -> None:
        batch_id = self._open_run()
        self.rejects.append(self._next_rejects.read(), batch_id)
        self.progress.replace(self._next_progress.read(), batch_id)
        for table in (self.progress, self._next_progress, self._next_rejects):
            table.vacuum()

    def _open_run(self) -> BatchId:
        return BatchId(_WRITER_ID, (self.progress.last_batch(_WRITER_ID) or 0) + 1)

"""Streaming ingestion of closed log files. No high-water mark is used, so late lines are kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.text import strip
from logtimeline.operators.log_files import directory_routes
from logtimeline.operators.messages import encode_messages, with_message_dimensions
from logtimeline.operators.series import count_per_window
from logtimeline.operators.timing import parse_mixed_format_time, untimed_lines
from logtimeline.sources.tables import BatchId, Table
from logtimeline.sources.topic_store import TopicStore
from logtimeline.streaming.job import StreamJob
from logtimeline.workspace import materialize


def stream_log_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Recursively stream log lines from a landing directory, along with their `file_path`.

    Each file must be added atomically, under a new name of the form `<dir_id>@<anything>`.
    """
    return spark.readStream.text(
        landing_path, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.substring_index("_metadata.file_name", "@", 1).alias("dir_id"),
        "_metadata.file_path",
        F.make_valid_utf8("value").alias("line_text"),
    )


class ClosedFilesJob(StreamJob):
    """Publishes `stream_log_lines` to the `topics` store, parsing timestamps by log format.

    Lines with no parseable timestamp, or from a directory not listed in `dirs`, go to `rejects`.
    """

    def __init__(self, spark: SparkSession, folder: str, dirs: DataFrame):
        super().__init__(spark, folder)
        self.routes = directory_routes(dirs).withColumn(
            "dir_id", F.col("dir_id").cast("string")
        )
        self.topics = TopicStore(spark, f"{folder}/topics", headers="file_path string")
        self.rejects = Table(
            spark,
            f"{folder}/rejects",
            "file_path string, line_text string, reason string",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        parsed = parse_mixed_format_time(
            source.join(materialize(self.routes), "dir_id", "left")
        )
        return parsed.select(
            "topic",
            "file_path",
            "logged_at",
            strip(F.col("line_text")).alias("line_text"),
        )

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        lines = materialize(rows)
        routed = lines.filter(F.col("topic").isNotNull())
        unrouted = lines.filter(F.col("topic").isNull()).select(
            "file_path", "line_text", F.lit("unrouted")
        )
        self.rejects.append(untimed_lines(routed, "file_path").union(unrouted), batch)
        valid_lines = routed.filter(F.col("logged_at").isNotNull())
        self.topics.append(encode_messages(valid_lines, "file_path"), batch)
        return True

    def result(self) -> DataFrame:
        """Return counts of published lines (`n`) and source `files` per topic and minute."""
        file_counts = count_per_window(
            with_message_dimensions(self.topics.read()), by=["topic", "file_path"]
        )
        return file_counts.groupBy("topic", "range_end").agg(
            F.sum("n").alias("n"), F.count("*").alias("files")
        )

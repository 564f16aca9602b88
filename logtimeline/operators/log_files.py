"""Choosing the files to read from watched directories, and routing their lines to topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import known_zone
from logtimeline.functions.file_names import is_log_file
from logtimeline.operators.marks import (
    is_modified_since_high_water_mark,
    with_high_water_marks,
)
from logtimeline.sources.log_source import LogSource
from logtimeline.workspace import materialize

# An incremental ingest reads a directory's live file and its two latest rotations.
FILES_PER_RUN = 3


def directory_routes(dirs: DataFrame) -> DataFrame:
    """Each directory's topic, host, month language and a `host_zone` that is safe to use."""
    zone = known_zone(F.col("host_zone")).alias("host_zone")
    return dirs.select("dir_id", "topic", "host_name", "month_lang", zone)


def all_log_files(source: LogSource) -> DataFrame:
    """The log files of the known directories, each with its directory's route."""
    return source.entries.filter(is_log_file(source.pattern)).join(
        directory_routes(source.dirs), "dir_id"
    )


def list_log_files(source: LogSource, marks: DataFrame) -> DataFrame:
    """The log files that may hold unpublished lines, each with its directory's `mark_s`."""
    return with_high_water_marks(all_log_files(source), marks).filter(
        is_modified_since_high_water_mark()
    )


def select_latest_log_files(
    files: DataFrame, k: int | None = FILES_PER_RUN
) -> DataFrame:
    """Each directory's first `k` files by name, or all of them for None.

    Name order stands in for recency, although it puts rotation `.10` before `.2`.
    """
    if k is None:
        return files
    place = F.row_number().over(
        Window.partitionBy("dir_id").orderBy("file_name", "file_id")
    )
    return files.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def with_replay_order(files: DataFrame) -> DataFrame:
    """Add `replay_no`, which counts a directory's files by descending name: oldest first."""
    order = Window.partitionBy("dir_id").orderBy(F.desc("file_name"), F.desc("file_id"))
    return files.withColumn("replay_no", F.row_number().over(order))


def files_to_ingest(
    source: LogSource, marks: DataFrame, k: int | None = FILES_PER_RUN
) -> DataFrame:
    """The files that an incremental ingest reads, in replay order."""
    return with_replay_order(select_latest_log_files(list_log_files(source, marks), k))


def route_topics(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given files, each with its file's columns, among them the topic."""
    return lines.join(files, "file_id")


def read_routed_lines(source: LogSource, files: DataFrame | None = None) -> DataFrame:
    """Read the given files, or else all log files, and route their lines.

    The file list is measured first, so that the lines are not shuffled while it is small.
    """
    files = materialize(all_log_files(source) if files is None else files)
    return route_topics(source.read_lines(files), files)

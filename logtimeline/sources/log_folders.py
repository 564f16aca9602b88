"""List and read live log folders on the executors.

Spark's text source is unsuitable here: it provides no line numbers, skips files whose name starts
with an underscore, and holds every path in one process. A folder is either an absolute path mounted
on all executors or a URI that `pyarrow.fs` can open, such as `hdfs://` or `s3://`.
"""

import io
import sys
from collections.abc import Iterator, Mapping
from zoneinfo import available_timezones

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtimeline.functions.file_names import LOG_PATTERN, is_rotated_file
from logtimeline.functions.months import month_names
from logtimeline.sources.log_source import LogSource
from logtimeline.workspace import materialize, repartition_for_parallelism

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 8 << 20

_READ_PLAN_COLUMNS = (
    "file_id",
    "folder",
    "listed_as",
    "file_bytes",
    "read_bytes",
    "read_lines",
)
_LISTING_SCHEMA = "dir_path string, file_name string, is_regular boolean, modified_us bigint, file_bytes bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "dir_path": pa.string(),
        "file_name": pa.string(),
        "is_regular": pa.bool_(),
        "modified_us": pa.int64(),
        "file_bytes": pa.int64(),
    }
)


def route_table(
    spark: SparkSession,
    routes: Mapping[str, str],
    zone: str = "UTC",
    language: str = "en",
) -> DataFrame:
    """Build the directory table from a folder-to-topic mapping, using each path as its `dir_id`.

    `language` is `en`, `de` or `pt`, or twelve space-separated month names.
    """
    month_names(language)
    if zone not in available_timezones():
        raise LookupError(f"Unknown time zone {zone!r}")
    rows = [
        (str(path), None, str(path), topic, zone, language)
        for path, topic in routes.items()
    ]
    columns = ("dir_id", "host_name", "dir_path", "topic", "host_zone", "month_lang")
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))


def open_log_folders(dirs: DataFrame, pattern: str = LOG_PATTERN) -> LogSource:
    """Snapshot the folder listings. All later reads stop at the file sizes recorded here."""
    return LogSource(dirs, list_entries(dirs), read_log_lines, pattern, is_live=True)


def list_entries(dirs: DataFrame) -> DataFrame:
    """List each `dir_path` non-recursively, one row per entry. Raise if a folder is missing."""
    folders = repartition_for_parallelism(
        dirs.select("dir_path"), "dir_path"
    ).distinct()
    listing = materialize(folders.mapInArrow(_list_folders, _LISTING_SCHEMA))
    missing = listing.filter(F.col("file_name").isNull()).first()
    if missing:
        raise NotADirectoryError(f"Not a log folder: {missing.dir_path}")
    return listing.join(dirs.select("dir_id", "dir_path"), "dir_path").select(
        F.concat_ws("/", F.col("dir_id").cast("string"), "file_name").alias("file_id"),
        "dir_id",
        "file_name",
        "is_regular",
        F.timestamp_micros("modified_us").alias("modified_at"),
        F.col("dir_path").alias("folder"),
        F.col("file_name").alias("listed_as"),
        "file_bytes",
    )


def read_log_lines(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the listed files into one row per line, with `file_id`, `line_no` and `line_text`.

    Large files are split and read in parallel, after a first pass counts the lines preceding
    each split. Invalid UTF-8 bytes are replaced with U+FFFD. An unterminated last line may be
    partially written, so it is skipped unless the file has been rotated.

    If `files` has `read_bytes` and `read_lines`, reading resumes from those offsets.
    """
    if "read_bytes" not in files.columns:
        files = files.withColumns(
            {"read_bytes": F.lit(0).cast("bigint"), "read_lines": F.lit(0)}
        )
    start_offsets = F.sequence(
        "read_bytes", F.col("file_bytes") - 1, F.lit(split_bytes)
    )
    splits = (
        files.filter(F.col("file_bytes") > F.col("read_bytes"))
        .withColumn("is_closed", is_rotated_file())
        .select(*_READ_PLAN_COLUMNS, "is_closed")
        .withColumn("start", F.explode(start_offsets))
        .withColumn("end", F.least(F.col("start") + split_bytes, "file_bytes"))
    )
    non_final_splits = repartition_for_parallelism(
        splits.filter(F.col("end") < F.col("file_bytes")), "file_id", "start"
    )
    newline_counts = non_final_splits.mapInArrow(
        _count_newlines, "file_id string, start bigint, breaks bigint"
    )
    cumulative_newlines = newline_counts.withColumn(
        "breaks", F.sum("breaks").over(Window.partitionBy("file_id").orderBy("start"))
    )
    splits = splits.join(cumulative_newlines, ["file_id", "start"], "left")
    return repartition_for_parallelism(
        splits, "start", "folder", "listed_as"
    ).mapInArrow(_read_splits, "file_id string, line_no bigint, line_text string")


def open_listed_file(entry: Mapping) -> pa.NativeFile:
    """Open the file at `folder`/`listed_as`. Raise if it is now smaller than `file_bytes`."""
    filesystem, path = fs.FileSystem.from_uri(entry["folder"])
    file = filesystem.open_input_file(f"{path}/{entry['listed_as']}")
    if file.size() < entry["file_bytes"]:
        file.close()
        raise OSError(
            f"{path}/{entry['listed_as']} was rotated or cut after it was listed"
        )
    return file


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in _iter_rows(batches):
        filesystem, path = fs.FileSystem.from_uri(folder["dir_path"])
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            entries = [folder]
        else:
            entries = [
                {
                    **folder,
                    "file_name": entry.base_name,
                    "is_regular": entry.is_file,
                    "modified_us": (entry.mtime_ns or 0) // 1000,
                    "file_bytes": entry.size,
                }
                for entry in filesystem.get_file_info(fs.FileSelector(path))
            ]
        yield pa.RecordBatch.from_pylist(entries, _LISTING_ARROW_SCHEMA)


def _read_split(split: dict, to_line_end: bool) -> bytes:
    with open_listed_file(split) as file:
        file.seek(split["start"])
        content = file.read(split["end"] - split["start"])
        if to_line_end and split["end"] < split["file_bytes"]:
            content += io.BufferedReader(file).readline(
                split["file_bytes"] - split["end"]
            )
        return content


def _count_newlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in _iter_rows(batches):
        newline_count = _read_split(split, to_line_end=False).count(b"\n")
        row = {
            "file_id": split["file_id"],
            "start": split["end"],
            "breaks": newline_count,
        }
        yield pa.RecordBatch.from_pylist([row])


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in _iter_rows(batches):
        text = _read_split(split, to_line_end=True).decode(errors="replace")
        *lines, unterminated = text.replace("\r\n", "\n").split("\n")
        if unterminated and split["is_closed"]:
            lines.append(unterminated)
        first_line_no = split["read_lines"] + 1
        if split["start"] > split["read_bytes"]:
            # Skip the line at the split boundary; the previous split reads it.
            lines = lines[1:]
            first_line_no = first_line_no + split["breaks"] + 1
        yield pa.record_batch(
            {
                "file_id": pa.repeat(split["file_id"], len(lines)),
                "line_no": pa.array(
                    range(first_line_no, first_line_no + len(lines)), pa.int64()
                ),
                "line_text": pa.array(lines, pa.string()),
            }
        )

"""Identity tracking for live log files across runs, as they are appended to and rotated.

A file is identified by a content fingerprint: the length of its complete lines and checksums of
their first and last bytes. A later file with the same bytes at those offsets is the same file.
No inode is needed, so this also works on HDFS and object stores, and with copytruncate rotation.
"""

import sys
import zlib
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from logtimeline.sources.log_folders import open_listed_file
from logtimeline.sources.tables import Table
from logtimeline.workspace import repartition_for_parallelism

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLE_BYTES = 4096
_LISTING_COLUMNS = ("folder", "listed_as", "file_bytes", "modified_us")
_REGISTRY_SCHEMA = (
    "folder string, listed_as string, file_bytes bigint, modified_us bigint, "
    "first_seen_as string, whole_bytes bigint, head_sum bigint, tail_sum bigint"
)


class FileRegistry:
    """Table-backed registry of the files seen in the latest folder listing."""

    def __init__(self, spark: SparkSession, path: str):
        self._known = Table(spark, path, _REGISTRY_SCHEMA)

    def identify(self, files: DataFrame) -> DataFrame:
        """Assign listed files a `file_id` that is stable across renames; unregister deleted files.

        Also adds `whole_bytes`, the length through the last newline. When files share a prefix,
        each matches at most one registered file. A new file that starts with a deleted file's
        entire fingerprinted content is treated as that file.
        """
        listing = files.withColumn("modified_us", F.unix_micros("modified_at")).select(
            *_LISTING_COLUMNS
        )
        all_entries = listing.unionByName(self._known.read(), allowMissingColumns=True)
        folder_entries = (
            repartition_for_parallelism(all_entries, "folder")
            .groupBy("folder")
            .agg(F.collect_set(F.struct("*")))
        )
        identify_partition = partial(
            _identify_files_by_folder,
            listing_no=self._known.version() + 1,
            types=to_arrow_schema(self._known.schema),
        )
        self._known.vacuum()
        self._known.replace(
            folder_entries.drop("folder").mapInArrow(
                identify_partition, _REGISTRY_SCHEMA
            )
        )

        registered = self._known.read().select(
            "folder", "listed_as", "first_seen_as", "whole_bytes"
        )
        file_id = F.concat_ws("/", F.col("dir_id").cast("string"), "first_seen_as")
        identified = files.join(registered, ["folder", "listed_as"]).withColumn(
            "file_id", file_id
        )
        return identified.drop("first_seen_as")


def _identify_files_by_folder(
    batches: Iterator[pa.RecordBatch], listing_no: int, types: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder_entries in batch.column(0):
            entries = sorted(
                folder_entries.as_py(), key=lambda entry: entry["listed_as"]
            )
            listing = {
                entry["listed_as"]: entry
                for entry in entries
                if not entry["first_seen_as"]
            }
            registered = [entry for entry in entries if entry["first_seen_as"]]
            yield pa.RecordBatch.from_pylist(
                list(_identify_files(listing, registered, listing_no)), types
            )


def _identify_files(
    listing: dict[str, dict], registered: list[dict], listing_no: int
) -> Iterator[dict]:
    def read_range(name: str, start: int, end: int) -> bytes:
        with open_listed_file(listing[name]) as file:
            return file.read_at(end - max(start, 0), max(start, 0))

    @cache
    def read_head(name: str) -> bytes:
        return read_range(name, 0, min(_SAMPLE_BYTES, listing[name]["file_bytes"]))

    def compute_tail_checksum(name: str, length: int) -> int:
        return zlib.crc32(read_range(name, length - _SAMPLE_BYTES, length))

    def matches_fingerprint(name: str, previous: dict) -> bool:
        length = previous["whole_bytes"]
        return (
            0 < length <= listing[name]["file_bytes"]
            and zlib.crc32(read_head(name)[:length]) == previous["head_sum"]
            and compute_tail_checksum(name, length) == previous["tail_sum"]
        )

    def build_registry_entry(name: str, first_seen_as: str) -> dict:
        end, length = listing[name]["file_bytes"], 0
        while end > 0 and not length:
            start = max(end - _SAMPLE_BYTES, 0)
            line_end_offset = read_range(name, start, end).rfind(b"\n") + 1
            end = start
            length = line_end_offset and start + line_end_offset
        return listing[name] | {
            "first_seen_as": first_seen_as,
            "whole_bytes": length,
            "head_sum": zlib.crc32(read_head(name)[:length]),
            "tail_sum": compute_tail_checksum(name, length),
        }

    unmatched, changed = dict.fromkeys(listing), []
    for previous in registered:
        current = listing.get(previous["listed_as"])
        if current and all(
            current[field] == previous[field] for field in _LISTING_COLUMNS
        ):
            del unmatched[previous["listed_as"]]
            yield previous
        else:
            changed.append(previous)
    # Match the longest entries first, since a file that matches one also matches its prefixes.
    for previous in sorted(changed, key=lambda entry: -entry["whole_bytes"]):
        oldest_first = sorted(unmatched, key=lambda name: listing[name]["modified_us"])
        name = next(
            (name for name in oldest_first if matches_fingerprint(name, previous)), None
        )
        if name is not None:
            del unmatched[name]
            yield build_registry_entry(name, previous["first_seen_as"])
    for name in unmatched:
        yield build_registry_entry(name, f"{name}#{listing_no}")

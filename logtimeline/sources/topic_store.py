"""Parquet-backed topics, for running without a broker and for low-cost retention."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import DAY, bucket_number, to_micros
from logtimeline.functions.messages import VALID_TIMESTAMP_RANGE_US
from logtimeline.sources.filesystem import Folder
from logtimeline.sources.tables import VERSION_COLUMN, Table

MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, payload binary, stamp_us bigint, "
    "arrived_at timestamp"
)
MESSAGE_KEY = ("topic", "partition_no", "msg_offset")
MESSAGE_COLUMNS = (*MESSAGE_KEY, "payload", "stamp_us", "arrived_at")

# Number of low bits that monotonically_increasing_id() uses for the row number within a task.
_ROW_BITS = 33
_STREAM_START_FILE = "topic_store_start.json"
_CONSUMERS_DIR = "_consumers"
_REWRITES_DIR = "_rewrites"


class TopicStore(Table):
    """A message table partitioned by event day and sorted by topic within each file.

    Appended rows require `topic`, `payload` and `stamp_us`. Extra columns are stored like message
    headers. Rows that already have a partition and offset keep them and are sorted by `sort_by`.
    Otherwise, each write task acts as a topic partition and each write gets its own offset range,
    so positions are unique and increase across writes without any coordination between tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        headers: str | None = None,
        sort_by: Sequence[str] = MESSAGE_KEY,
    ):
        schema = ", ".join(filter(None, (MESSAGE_SCHEMA, headers, "stamp_day bigint")))
        super().__init__(spark, path, schema, partition_by=["stamp_day"])
        self.sort_by = list(sort_by)

    def stream(
        self, checkpoint: str | None = None, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream all existing and future messages exactly once.

        Pass the consuming query's `checkpoint` if it may be restarted after an `expire` or a
        `compact`, so that it can distinguish rewritten messages from new ones. The store then
        also retains the replaced files for that consumer; see `reading`.
        """
        (self._consumer(checkpoint) if checkpoint else self.folder).create()
        schema = f"{MESSAGE_SCHEMA}, rewritten boolean, {VERSION_COLUMN} bigint, stamp_day bigint"
        reader = self.spark.readStream.schema(schema)
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)

        snapshot = self._stream_start(checkpoint)
        first_live_version = F.lit(snapshot["first_whole_version"])
        for day, version in snapshot["first_version_by_day"].items():
            first_live_version = F.when(
                F.col("stamp_day") == int(day), version
            ).otherwise(first_live_version)
        version = F.col(VERSION_COLUMN)
        in_snapshot = version.between(first_live_version, snapshot["version"])
        is_new = (version > snapshot["version"]) & F.col("rewritten").isNull()
        # Prune known rewrites by version. Later ones are filtered out by their `rewritten` flag.
        rewrite_versions = map(int, (self.folder / _REWRITES_DIR).names())
        is_known_rewrite = version.isin(
            [v for v in rewrite_versions if v > snapshot["version"]]
        )
        should_read = ~is_known_rewrite & (in_snapshot | is_new)
        return (
            reader.parquet(self.folder.path)
            .filter(should_read)
            .select(*MESSAGE_COLUMNS)
        )

    @contextmanager
    def reading(self, checkpoint: str) -> Iterator[DataFrame]:
        """Yield a `stream` and record the consumer's progress when the block succeeds.

        The block must consume all currently available messages. Replaced files are retained until
        every consumer's recorded progress is past them, or their day expires.
        """
        version = self.version()
        yield self.stream(checkpoint)
        (self._consumer(checkpoint) / f"{version:010}").create()

    def removable_folders(self) -> list[str]:
        consumers = self.folder / _CONSUMERS_DIR
        consumed_versions = (
            int((consumers / name).last_name("*") or 0) for name in consumers.names()
        )
        min_consumed_version = min(consumed_versions, default=self.version())
        live_days = self.partition_writes()

        def is_needed(partition: str) -> bool:
            version, day = (name.partition("=")[2] for name in partition.split("/"))
            return int(version) > min_consumed_version and day in live_days

        removable = []
        for folder in self.obsolete_folders():
            partitions = self._partitions(folder)
            unneeded = [
                partition for partition in partitions if not is_needed(partition)
            ]
            removable += [folder] if unneeded == partitions else unneeded
        return removable

    def expired(self, cutoff: datetime) -> DataFrame:
        """Return the messages with an event time at or before `cutoff`."""
        candidates = self.read().filter(F.col("stamp_day") <= stamp_day_of(cutoff))
        return candidates.filter(F.col("stamp_us") <= to_micros(cutoff))

    def expire(self, cutoff: datetime, found: DataFrame | None = None) -> bool:
        """Delete the expired messages, and return whether there were any.

        Earlier partitions are dropped entirely, so only the cutoff day is rewritten. Its old files
        are retained while a consumer may still need their unexpired messages. A caller that has
        just aggregated the `expired` messages can pass the result as `found` to avoid another scan.
        """
        if (self.expired(cutoff) if found is None else found).isEmpty():
            return False
        cutoff_day = stamp_day_of(cutoff)
        is_retained = (F.col("stamp_day") == cutoff_day) & (
            F.col("stamp_us") > to_micros(cutoff)
        )
        self._rewrite(lambda day: int(day) <= cutoff_day, is_retained)
        self.vacuum()
        return True

    def compact(self, max_parts: int = 16) -> bool:
        """Compact day partitions with more than `max_parts` writes; return whether there were any.

        The replaced files are retained for streams that have not read them yet.
        """
        fragmented_days = {
            day for day, count in self.partition_writes().items() if count > max_parts
        }
        self._rewrite(lambda day: day in fragmented_days, F.lit(True))
        return bool(fragmented_days)

    def _rewrite(self, day_filter: Callable[[str], bool], row_filter: Column) -> None:
        rewrite_flag = {"rewritten": F.lit(True)}
        version = self.rewrite_partitions(
            day_filter, lambda df: df.filter(row_filter).withColumns(rewrite_flag)
        )
        if version:
            (self.folder / _REWRITES_DIR / f"{version:010}").create()

    def _arrange(self, df: DataFrame) -> DataFrame:
        headers = [name for name in df.columns if name not in MESSAGE_COLUMNS]
        df = super()._arrange(df.withColumn("stamp_day", stamp_day_number()))
        if "msg_offset" in df.columns:
            return df.sortWithinPartitions("stamp_day", *self.sort_by)
        base_offset = (self.version() + 1) << _ROW_BITS
        return df.sortWithinPartitions(
            "stamp_day", "topic", *headers, "stamp_us"
        ).withColumns(
            {
                "partition_no": F.spark_partition_id().cast("bigint"),
                "msg_offset": F.monotonically_increasing_id() % (1 << _ROW_BITS)
                + base_offset,
                "arrived_at": F.current_timestamp(),
            }
        )

    def _consumer(self, checkpoint: str) -> Folder:
        """Return the folder that registers a consumer and tracks the versions it has read."""
        location = Folder(self.spark, checkpoint).absolute().path
        return self.folder / _CONSUMERS_DIR / sha256(location.encode()).hexdigest()[:16]

    def _stream_start(self, checkpoint: str | None) -> dict:
        """Return a stream's initial snapshot: the store version and oldest live version per day."""
        checkpoint_dir = Folder(self.spark, checkpoint) if checkpoint else None
        if checkpoint_dir and (checkpoint_dir / _STREAM_START_FILE).exists():
            return checkpoint_dir.read_json(_STREAM_START_FILE)
        state = self._state()
        snapshot = {
            "version": state.version,
            "first_whole_version": 0,
            "first_version_by_day": {},
        }
        for folder in reversed(state.folders):
            version, *day = (segment.partition("=")[2] for segment in folder.split("/"))
            if day:
                snapshot["first_version_by_day"][day[0]] = int(version)
            else:
                snapshot["first_whole_version"] = int(version)
        if checkpoint_dir:
            checkpoint_dir.write_json(_STREAM_START_FILE, snapshot)
        return snapshot


def stamp_day_of(event_time: datetime) -> int:
    """Return the `stamp_day` partition value for an event time."""
    return min(
        max(to_micros(event_time), VALID_TIMESTAMP_RANGE_US.start),
        VALID_TIMESTAMP_RANGE_US.stop,
    ) // to_micros(DAY)


def stamp_day_number() -> Column:
    """Return the day number of `stamp_us`, clamping invalid values to two boundary partitions."""
    clamped_us = F.least(
        F.greatest("stamp_us", F.lit(VALID_TIMESTAMP_RANGE_US.start)),
        F.lit(VALID_TIMESTAMP_RANGE_US.stop),
    )
    return bucket_number(clamped_us, DAY)

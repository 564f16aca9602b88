"""Parquet tables with atomic, idempotent writes.

Spark writes each change to a hidden staging folder, and a single rename commits it as the next
table version. Like Spark's own streaming checkpoints, this requires a file system with atomic
renames and a single writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtimeline.sources.filesystem import Folder
from logtimeline.workspace import materialize

VERSION_COLUMN = "table_version"
MAX_PARTS = 32
_STATE_FILE = "_state.json"


class BatchId(NamedTuple):
    """Idempotency key for a write. Numbers at or below the writer's last commit are skipped."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _TableState:
    """Metadata for a table version: its schema, live folders and each writer's last batch."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, dict[str, int]] = field(default_factory=dict)

    def holds(self, batch: BatchId | None) -> bool:
        last_batch = self.last_batches.get(batch.writer) if batch else None
        return last_batch is not None and batch.number <= last_batch["number"]


class Table:
    """A versioned Parquet table that supports appends and overwrites.

    With a `schema`, the table reads as empty before its first write. If a batch was already
    committed, the write returns False without evaluating its DataFrame.

    Once the table has `max_parts` parts, an append first compacts the newest ones. A part is
    compacted only when at least as much data has been written after it, so small appends never
    rewrite a large table.
    """

    _format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        partition_by: Sequence[str] = (),
        max_parts: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.max_parts = max_parts
        self.freed_bytes = 0
        self._own_folders: set[str] = set()

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        latest_folder = self.folder.last_name(f"{VERSION_COLUMN}=*")
        return int(_partition_value(latest_folder)) if latest_folder else 0

    def last_batch(self, writer: str) -> int | None:
        """Return the writer's last committed batch number, or None if it has none."""
        return self._state().last_batches.get(writer, {}).get("number")

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether the batch was already committed."""
        return self._state().holds(batch)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self._state()
        return self._merged(state, state.folders)

    def read_last_batch(self, writer: str) -> DataFrame:
        """Read the writer's last batch without scanning the rest of the table."""
        state = self._state()
        version = state.last_batches[writer]["version"]
        return self._scan(state, [_version_folder(version)]).drop(VERSION_COLUMN)

    def partition_writes(self) -> Counter[str]:
        """Count the live writes per value (as a string) of the first partition column."""
        return Counter(map(_partition_value, self._live_partitions(self._state())))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> bool:
        """Append rows. New columns are added to the schema and are null in existing rows."""
        state = self._state()
        if (
            self.max_parts
            and len(state.folders) >= self.max_parts
            and not state.holds(batch)
        ):
            self._merge_newest_parts(state)
            state = self._state()
        return self._commit(state, df, batch, kept=state.folders)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> bool:
        """Overwrite the table with `df`."""
        return self._commit(self._state(), df, batch, kept=[])

    def rewrite_partitions(
        self,
        predicate: Callable[[str], bool],
        transform: Callable[[DataFrame], DataFrame],
    ) -> int | None:
        """Rewrite with `transform` the partitions whose value, as a string, matches `predicate`.

        Return the new version, or None if no partition matched.
        """
        state = self._state()
        retained, replaced = [], []
        for folder in self._live_partitions(state):
            (replaced if predicate(_partition_value(folder)) else retained).append(
                folder
            )
        if not replaced:
            return None
        self._commit(
            state,
            transform(self._scan(state, replaced).drop(VERSION_COLUMN)),
            None,
            retained,
        )
        return state.version + 1

    def unseen(
        self, df: DataFrame, key: Sequence[str], key_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows whose key is not yet in the table. Keys must be non-null.

        A key must determine its partition, because only partitions present in `df` are scanned.
        The key and partition columns of `df` are read more than once. If given, `key_filter` must
        match every key in `df`; it prunes the scan instead, saving the pass to collect partitions.
        """
        if not self.version():
            return df
        existing_df = (
            self._touched_partitions(df)
            if key_filter is None
            else self.read().filter(key_filter)
        )
        # Find the overlap using only the keys. As long as it is small, full rows are not shuffled.
        existing_keys = existing_df.select(*key).join(
            df.select(*key), list(key), "left_semi"
        )
        return df.join(materialize(existing_keys), list(key), "left_anti").select(
            df.columns
        )

    def insert_new(
        self, df: DataFrame, key: Sequence[str], batch: BatchId | None = None
    ) -> bool:
        """Append the rows whose key is not yet in the table; see `unseen`."""
        return not self.holds(batch) and self.append(self.unseen(df, key), batch)

    def obsolete_folders(self) -> list[str]:
        """Return the folders referenced only by older versions, relative to the table root."""
        live = set(self._state().folders)
        referenced_versions = {folder.partition("/")[0] for folder in live}
        obsolete = []
        for name in self.folder.names(f"{VERSION_COLUMN}=*"):
            if name not in referenced_versions:
                obsolete.append(name)
            elif name not in live:
                obsolete += [
                    partition
                    for partition in self._partitions(name)
                    if partition not in live
                ]
        return obsolete

    def removable_folders(self) -> list[str]:
        """Return the obsolete folders that no known reader needs."""
        return self.obsolete_folders()

    def vacuum(self) -> None:
        """Delete removable folders written by this instance and add their size to `freed_bytes`."""
        for name in self.removable_folders():
            if name.partition("/")[0] in self._own_folders:
                folder = self.folder / name
                size = folder.size()
                folder.remove()
                self.freed_bytes += 0 if folder.exists() else size

    def _touched_partitions(self, df: DataFrame) -> DataFrame:
        existing_df = self.read()
        for name in self.partition_by:
            partition_values = df.agg(
                F.collect_set(F.col(name).cast("string"))
            ).first()[0]
            data_type = df.schema[name].dataType
            existing_df = existing_df.filter(
                F.col(name).isin(
                    [F.lit(value).cast(data_type) for value in partition_values]
                )
            )
        return existing_df

    def _merge_newest_parts(self, state: _TableState) -> None:
        sizes = [(self.folder / name).size() for name in state.folders]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(sizes) - 2)
        # Replaced parts are not deleted until the next compaction, so in-flight reads can finish.
        self.vacuum()
        self._commit(
            state,
            self._merged(state, state.folders[start:]),
            None,
            state.folders[:start],
        )

    def _merged(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        return self._scan(state, folders).drop(VERSION_COLUMN)

    def _state(self) -> _TableState:
        version = self.version()
        if not version:
            return _TableState()
        return _TableState(
            **(self.folder / _version_folder(version)).read_json(_STATE_FILE)
        )

    def _live_partitions(self, state: _TableState) -> list[str]:
        return [
            partition
            for folder in state.folders
            for partition in self._partitions(folder)
        ]

    def _partitions(self, folder: str) -> list[str]:
        if "/" in folder:
            return [folder]
        names = (self.folder / folder).names(f"{self.partition_by[0]}=*")
        return [f"{folder}/{name}" for name in names]

    def _scan(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        if not state.version:
            if self.schema is None:
                raise FileNotFoundError(f"No table at {self.folder.path}")
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        schema = StructType.fromJson(state.schema).add(VERSION_COLUMN, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        paths = [(self.folder / name).path for name in folders]
        return reader.load(paths, self._format).select(schema.names)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalance to coalesce small partitions into few files and split large ones into several.
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _commit(
        self, state: _TableState, df: DataFrame, batch: BatchId | None, kept: list[str]
    ) -> bool:
        if state.holds(batch):
            return False
        df = self._arrange(df)
        version = state.version + 1
        folder_name = _version_folder(version)
        schema = (
            _merge_schemas(StructType.fromJson(state.schema), df.schema)
            if kept
            else df.schema
        )
        last_batches = dict(state.last_batches)
        if batch:
            last_batches[batch.writer] = {"number": batch.number, "version": version}

        staging_name = f"_pending-{uuid4().hex}"
        staging = self.folder / staging_name
        new_state = _TableState(
            version, schema.jsonValue(), [*kept, folder_name], last_batches
        )
        try:
            df.write.save(staging.path, self._format, partitionBy=self.partition_by)
            staging.write_json(_STATE_FILE, asdict(new_state))
            staging.move_to(self.folder / folder_name)
        finally:
            staging.remove()
        # If the target already exists, the rename nests the staging folder in it, still hidden.
        if (self.folder / folder_name / staging_name).exists():
            raise OSError(
                f"Another writer changed {self.folder.path} during this write"
            )
        self._own_folders.add(folder_name)
        return True


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only the changed rows.

    By default, reads return the latest value of each column for a key. `combine` overrides this
    per column with an aggregate function, such as a sum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, path, schema, max_parts=max_parts)
        self.key = list(key)
        self.combine = dict(combine or {})

    def upsert(self, df: DataFrame, batch: BatchId | None = None) -> bool:
        """Upsert the rows of `df`, which must have unique keys."""
        return self.append(df.select(self.schema.names), batch)

    def _merged(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        df = self._scan(state, folders)
        if len(folders) > 1:
            value_columns = [name for name in self.schema.names if name not in self.key]
            aggregates = (
                self.combine.get(name, _latest_value)(name).alias(name)
                for name in value_columns
            )
            df = df.groupBy(*self.key).agg(*aggregates)
        return df.select(self.schema.names)


class ValidatedTable(Table):
    """A table that splits accepted and quarantined rows into two partitions in a single pass.

    A row is rejected if its `reason` is not null.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by=["is_rejected"])

    def accepted(self) -> DataFrame:
        return self.read().filter(~F.col("is_rejected")).drop("is_rejected", "reason")

    def rejected(self) -> DataFrame:
        return self.read().filter("is_rejected").drop("is_rejected")

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df.withColumn("is_rejected", F.col("reason").isNotNull())


class TextTable(Table):
    """A table of one string column plus partition columns, stored as UTF-8 text in input order."""

    _format = "text"

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df


def _version_folder(version: int) -> str:
    return f"{VERSION_COLUMN}={version:010}"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _latest_value(name: str) -> Column:
    return F.max_by(name, VERSION_COLUMN)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    fields = {column.name: column for column in existing}
    for column in incoming:
        existing_type = fields.setdefault(column.name, column).dataType.simpleString()
        if existing_type != column.dataType.simpleString():
            raise TypeError(
                f"Column {column.name} is stored as {existing_type}, not {column.dataType}"
            )
    return StructType(list(fields.values()))

"""Scratch space on shared cluster storage for intermediate results that are reused."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from logtimeline.session import sql_defaults
from logtimeline.sources.filesystem import Folder

_run_folders: dict[tuple[str, str | None], str] = {}
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is deleted on application exit."""
    return f"{_scope.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created within the block on exit. Required for long-running jobs."""
    folder = Folder(spark, scratch_path(spark, "scope"))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch Parquet files and return a DataFrame that reads them.

    The result has a truncated lineage and survives executor loss. Its size is also known, so Spark
    only broadcasts it if it is actually small, and otherwise uses a shuffle join, where adaptive
    query execution can handle skew. Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    with sql_defaults(spark, {"classic.shuffleDependency.fileCleanup.enabled": True}):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read afterwards."""
    for df in dfs:
        Folder(df.sparkSession, _materialized.pop(df)).remove()


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark does not coalesce small, compute-heavy data."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def _get_run_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    if cache_key not in _run_folders:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Folder(spark, checkpoint_dir or f"file://{tempfile.gettempdir()}")
        folder = root.absolute() / f"logtimeline-{uuid4().hex}"
        folder.create()
        folder.remove_at_exit()
        _run_folders[cache_key] = folder.path
    return _run_folders[cache_key]

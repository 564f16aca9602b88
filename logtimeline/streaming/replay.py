"""Replay of stored messages through a streaming job in arrival order."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import EPOCH, to_micros
from logtimeline.sources.filesystem import Folder
from logtimeline.streaming.job import StreamJob
from logtimeline.workspace import scratch_path


def replay(messages: DataFrame, job: StreamJob, num_batches: int) -> DataFrame:
    """Replay historical messages, restarting the job for each micro-batch, and return its result.

    A job with a watermark drops more late messages as `num_batches` increases.
    """
    for stream in iter_arrival_batches(
        messages, compute_even_cutoffs(messages, num_batches)
    ):
        job.catch_up(stream)
    return job.result()


def compute_even_cutoffs(messages: DataFrame, num_batches: int) -> list[datetime]:
    """Return cutoffs that split the arrival time range into `num_batches` equal intervals."""
    arrival_us = F.unix_micros("arrived_at")
    min_us, max_us = messages.agg(F.min(arrival_us), F.max(arrival_us)).first()
    if min_us is None:
        return []
    cutoffs_us = (
        min_us + (max_us - min_us) * i // num_batches for i in range(1, num_batches)
    )
    return [EPOCH + timedelta(microseconds=cutoff_us) for cutoff_us in cutoffs_us]


def iter_arrival_batches(
    messages: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield the same stream repeatedly, exposing arrivals before each cutoff and finally all.

    Messages are staged in a single pass without a shuffle. Each batch is then made available
    by moving its partition into the stream's input directory.
    """
    spark = messages.sparkSession
    folder = Folder(spark, scratch_path(spark, "replay"))
    staging_dir = folder / "held"
    input_dir = folder / "released"
    batch_starts = F.lit([to_micros(cutoff) for cutoff in cutoffs]).cast(
        "array<bigint>"
    )
    batch_column = F.array_size(
        F.filter(batch_starts, lambda start: start <= F.unix_micros("arrived_at"))
    )
    messages.withColumn("wave", batch_column).write.partitionBy("wave").parquet(
        staging_dir.path
    )

    input_dir.create()
    reader = spark.readStream.schema(messages.schema).option(
        "recursiveFileLookup", True
    )
    stream = reader.parquet(input_dir.path)
    for batch_number in range(len(cutoffs) + 1):
        partition_name = f"wave={batch_number}"
        if (staging_dir / partition_name).exists():
            (staging_dir / partition_name).move_to(input_dir / partition_name)
        yield stream
    folder.remove()

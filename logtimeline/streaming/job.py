"""Base class for streaming jobs with checkpointing and exactly-once table writes."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtimeline.functions.clock import to_interval_string
from logtimeline.session import stream_defaults
from logtimeline.sources.tables import BatchId
from logtimeline.workspace import scratch_scope


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one folder.

    A job started with an existing folder resumes from the checkpoint in it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's transformations to the source stream."""

    @abstractmethod
    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        """Write a micro-batch idempotently. Return whether `rows` was evaluated."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output so far, whether or not the job is running."""

    def start(
        self, source: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with `every` as its trigger interval, or with `availableNow` if None."""
        writer = (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_batch)
        )
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )
        with stream_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all currently available data, then stop."""
        with stream_defaults(self.spark):
            self.start(source).awaitTermination()

    def _write_batch(self, rows: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            evaluated = self.write(rows, BatchId(query_id, batch_number))
        if not evaluated:
            # Force evaluation: Spark commits a batch's state only once its rows are computed.
            rows.write.format("noop").mode("append").save()

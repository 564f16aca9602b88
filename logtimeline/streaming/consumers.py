"""Consumer groups that resume reading topics from their committed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.operators.messages import decode_messages
from logtimeline.operators.positions import (
    POSITION_KEY,
    committed_positions,
    select_unconsumed_messages,
)
from logtimeline.sources.tables import MAX_PARTS, BatchId, KeyedTable, Table
from logtimeline.streaming.job import StreamJob

_KEY_SCHEMA = "group_name string, topic string, partition_no bigint"


class ConsumerGroupsJob(StreamJob):
    """Appends unconsumed messages to `deliveries` once per group and tracks offsets in `positions`.

    `commits` only sets the starting offsets for the first run. After that, the checkpoint tracks
    progress, so a message is delivered even if it arrives after messages with higher offsets.
    """

    def __init__(self, spark: SparkSession, folder: str, commits: DataFrame):
        super().__init__(spark, folder)
        self.deliveries = Table(
            spark,
            f"{folder}/deliveries",
            f"{_KEY_SCHEMA}, msg_offset bigint, epoch_s bigint, message_text string",
            max_parts=MAX_PARTS,
        )
        self.positions = KeyedTable(
            spark,
            f"{folder}/positions",
            f"{_KEY_SCHEMA}, next_offset bigint",
            key=POSITION_KEY,
            combine={"next_offset": F.max},
        )
        self._start = Table(spark, f"{folder}/start")
        self._start.append(committed_positions(commits), BatchId("first start"))
        self.positions.upsert(self._start.read(), BatchId("first start"))

    def transform(self, source: DataFrame) -> DataFrame:
        unconsumed = select_unconsumed_messages(
            decode_messages(source), self._start.read()
        )
        return unconsumed.select(self.deliveries.schema.names)

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        written = self.deliveries.append(rows, batch)
        grouped_deliveries = self.deliveries.read_last_batch(batch.writer).groupBy(
            *POSITION_KEY
        )
        self.positions.upsert(
            grouped_deliveries.agg((F.max("msg_offset") + 1).alias("next_offset")),
            batch,
        )
        return written

    def result(self) -> DataFrame:
        return self.deliveries.read()

"""Track each client's totals and latest request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.operators.traffic import parsed_requests
from logtimeline.sources.tables import BatchId, KeyedTable
from logtimeline.sources.topic_store import MESSAGE_KEY
from logtimeline.streaming.job import StreamJob

_ORDER_SCHEMA = "stamp_us bigint, topic string, partition_no bigint, msg_offset bigint"
_MERGE_AGGREGATES = {
    "first_seen": F.min,
    "requests": F.sum,
    "latest": F.max,
    "latest_signed_in": F.max,
}


class LastSeenJob(StreamJob):
    """Upserts each batch's per-client aggregates into the `clients` table.

    The latest request is stored in a struct ordered by event time and message key, and merged with
    `max`. A late message therefore cannot overwrite a newer one, and the job needs no streaming
    state that grows with the number of clients.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clients = KeyedTable(
            spark,
            f"{folder}/clients",
            "site string, client_ip string, first_seen timestamp, requests bigint, "
            f"latest struct<{_ORDER_SCHEMA}, page string, status_code int>, "
            f"latest_signed_in struct<{_ORDER_SCHEMA}, user_name string>",
            key=["site", "client_ip"],
            combine=_MERGE_AGGREGATES,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        signed_in_request = F.struct("stamp_us", *MESSAGE_KEY, "user_name")
        return parsed_requests(source).select(
            *self.clients.key,
            F.col("moment").alias("first_seen"),
            F.lit(1).alias("requests"),
            F.struct("stamp_us", *MESSAGE_KEY, "page", "status_code").alias("latest"),
            F.when(F.col("user_name").isNotNull(), signed_in_request).alias(
                "latest_signed_in"
            ),
        )

    def write(self, df: DataFrame, batch: BatchId) -> bool:
        aggregates = (
            agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()
        )
        return self.clients.upsert(df.groupBy(self.clients.key).agg(*aggregates), batch)

    def result(self) -> DataFrame:
        return self.clients.read().select(
            *self.clients.key,
            "first_seen",
            F.timestamp_micros("latest.stamp_us").alias("last_seen"),
            "requests",
            F.col("latest.page").alias("last_page"),
            F.col("latest.status_code").alias("last_status"),
            F.col("latest_signed_in.user_name").alias("last_user"),
        )

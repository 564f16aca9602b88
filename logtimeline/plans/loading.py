"""Idempotent, incremental batch loads from topics into tables, with support for late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import utc_date
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import REQUESTS, in_series, has_valid_timestamp
from logtimeline.operators.filters import exclude_levels
from logtimeline.operators.messages import with_message_dimensions
from logtimeline.operators.series import count_per_window
from logtimeline.operators.traffic import parsed_requests, unparsed_requests
from logtimeline.sources.tables import BatchId, KeyedTable, Table
from logtimeline.sources.topic_store import MESSAGE_KEY

_REQUEST_COLUMNS = (
    *MESSAGE_KEY,
    *(
        "site",
        "moment",
        "log_day",
        "client_ip",
        "user_name",
        "http_method",
        "page",
        "param",
    ),
    *("status_code", "bytes_sent", "referrer", "agent"),
)


def count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of counts per topic and minute, where upserts add to the existing counts."""
    schema = "topic string, range_end timestamp, n bigint"
    return KeyedTable(
        spark, path, schema, key=["topic", "range_end"], combine={"n": F.sum}
    )


def merge_counts(
    messages: DataFrame,
    table: KeyedTable,
    batch_id: BatchId,
    rule: LevelRule | None = DEFAULT_RULE,
) -> bool:
    """Upsert the counts of new messages, however late, into a `count_table`.

    Returns False if the batch was already applied.
    """
    events = with_message_dimensions(
        exclude_levels(messages.filter(has_valid_timestamp()), rule)
    )
    return table.upsert(count_per_window(events), batch_id)


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two count table snapshots, returning `n_before`, `n` and `change_kind` per key."""
    join_keys = [name for name in after.columns if name != "n"]
    n_before = F.col("n_before")
    change_kind = (
        F.when(n_before.isNull(), "inserted")
        .when(F.col("n") > n_before, "updated")
        .otherwise("unchanged")
    )
    previous_counts = before.withColumnRenamed("n", "n_before").hint("merge")
    return after.join(previous_counts, join_keys, "left").select(
        *join_keys,
        F.coalesce(n_before, F.lit(0)).alias("n_before"),
        "n",
        change_kind.alias("change_kind"),
    )


def load_requests(messages: DataFrame, folder: str) -> DataFrame:
    """Append parsed requests to `requests`, partitioned by event date, and the rest to `quarantine`.

    Messages are deduplicated by key, so loads may overlap. Existing files are never rewritten, and
    only the partitions for the incoming dates are read. Returns the full `requests` table.
    """
    spark = messages.sparkSession
    table = Table(spark, f"{folder}/requests", partition_by=["log_day"])
    Table(spark, f"{folder}/quarantine").insert_new(
        unparsed_requests(messages), MESSAGE_KEY
    )
    valid_messages = messages.filter(in_series(REQUESTS) & has_valid_timestamp())
    with_log_day = valid_messages.withColumn(
        "log_day", utc_date(F.timestamp_micros("stamp_us"))
    )
    table.append(
        parsed_requests(table.unseen(with_log_day, MESSAGE_KEY)).select(
            *_REQUEST_COLUMNS
        )
    )
    return table.read()

"""Data skew tests: no single row or task should have to hold all records for a hot key."""

from pyspark.sql import functions as F

from logtimeline.llm.frames import group_into_blocks
from logtimeline.llm.mixing import schedule_documents
from logtimeline.llm.spans import group_duplicate_spans
from tests.comparison import rows

NUM_ROWS = 60_000


def test_hot_bucket_is_split_into_small_blocks(spark):
    members_df = spark.range(NUM_ROWS).withColumn("bucket", F.lit(1))
    blocks_df = group_into_blocks(members_df, ["bucket"], "id", load=F.lit(1 / 1000))
    sizes = [size for (size,) in rows(blocks_df.select(F.size("members")))]
    assert sum(sizes) == NUM_ROWS and max(sizes) < 1200


def test_spans_of_duplicate_rows_are_deduplicated(spark):
    spans_df = spark.range(NUM_ROWS).selectExpr(
        "7L doc_rank", "0L text_hash", "int(id % 3) start", "99 `end`", "1L first_rank"
    )
    assert rows(group_duplicate_spans(spans_df).select(F.size("spans"))) == [(3,)]


def test_single_source_is_spread_across_partitions(spark):
    session = spark.newSession()
    # Disable AQE partition coalescing to mimic a large shuffle, which would not be coalesced.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = session.range(NUM_ROWS).selectExpr("id doc_id", "'web' source")
    schedules_df = session.sql("SELECT 'web' source, array(1D) weights")
    scheduled_df = schedule_documents(docs_df, schedules_df, size=F.lit(1))
    partition_totals = [
        total
        for _, total in scheduled_df.groupBy(F.spark_partition_id())
        .sum("taken")
        .collect()
    ]
    assert sum(partition_totals) == NUM_ROWS and max(partition_totals) < NUM_ROWS / 3

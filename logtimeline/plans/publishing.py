"""Publish application payload batches of preformatted log lines and structured records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.payloads import to_json_payload
from logtimeline.operators.messages import explode_payloads
from logtimeline.sources.tables import BatchId, Table
from logtimeline.sources.topics import write_topic


def publish_calls(
    calls: DataFrame, location: str, rejects: Table, batch_id: BatchId | None = None
) -> None:
    """Publish each element of `payloads` as a message and quarantine invalid calls and entries."""
    rejects.append(rejected_payloads(calls), batch_id)
    write_topic(call_messages(calls), location, batch_id)


def call_messages(calls: DataFrame) -> DataFrame:
    """Build one message per valid entry from `line_text`, or else `attrs` as canonical JSON."""
    entries = explode_payloads(calls.filter(_call_reject_reason().isNull())).filter(
        ~_is_empty_entry()
    )
    record_json = to_json_payload(
        F.col("entry.attrs"), entries.schema["entry"].dataType["attrs"].dataType
    )
    return entries.select(
        "topic",
        F.coalesce("entry.line_text", record_json).cast("binary").alias("payload"),
        _event_time_us().alias("stamp_us"),
        "call_id",
        "entry_no",
    )


def rejected_payloads(calls: DataFrame) -> DataFrame:
    """Return whole calls that lack a topic or valid timestamp, plus empty entries of valid calls."""
    validated = calls.withColumn("reason", _call_reject_reason())
    empty_entries = explode_payloads(validated.filter(F.col("reason").isNull())).filter(
        _is_empty_entry()
    )
    return validated.filter(F.col("reason").isNotNull()).unionByName(
        empty_entries.drop("entry").withColumn("reason", F.lit("empty_entry")),
        allowMissingColumns=True,
    )


def _event_time_us() -> Column:
    # The cast truncates toward zero and returns null for NaN, infinities and 64-bit overflow.
    return (F.col("epoch_s") * 1e6).try_cast("bigint")


def _call_reject_reason() -> Column:
    return F.when(F.col("topic").isNull(), "no_topic").when(
        _event_time_us().isNull(), "bad_time"
    )


def _is_empty_entry() -> Column:
    return F.col("entry.line_text").isNull() & F.col("entry.attrs").isNull()

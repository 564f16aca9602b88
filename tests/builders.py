"""Builders for small test inputs. All users and IP addresses are synthetic."""

import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtimeline.functions.clock import to_micros
from logtimeline.sources.archive import SCHEMAS
from logtimeline.sources.log_source import LogSource
from logtimeline.sources.topic_store import MESSAGE_SCHEMA
from tests.comparison import rows

NOON = datetime(2024, 3, 15, 12)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `NOON`."""
    return NOON + timedelta(seconds=seconds)


def make_df(spark: SparkSession, ddl: str, data: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, treating naive timestamps as UTC."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in data]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate an expression over the `text` column and return the results in input order."""
    df = make_df(spark, "number int, text string", enumerate(texts))
    return [value for _, value in rows(df.select("number", expression))]


def request(
    seconds, page="item", status=200, user="-", address="192.0.2.1", referrer="-"
):
    """Build a request log message as (topic, text, event time)."""
    timestamp = f"{at(seconds):%d/%b/%Y:%T} +00:00"
    line = f'{address} - {user} [{timestamp}] "GET /{page} HTTP/1.1" {status} 10 "{referrer}" "probe"'
    return "requests", line, at(seconds)


def response(seconds, page="item", level="INFO"):
    """Build a response log message as (topic, text, event time)."""
    return (
        "responses",
        f"{at(seconds):%F %T} [{level}] {page}: Done for {page}",
        at(seconds),
    )


def make_messages(
    spark: SparkSession, messages: Iterable[tuple], first_offset: int = 0
) -> DataFrame:
    """Create a message DataFrame from (topic, text, event time[, arrival time]) tuples.

    The arrival time defaults to the event time.
    """
    data = (
        (
            topic,
            0,
            offset,
            text and text.encode(),
            to_micros(event_time),
            (*arrival_time, event_time)[0],
        )
        for offset, (topic, text, event_time, *arrival_time) in enumerate(
            messages, first_offset
        )
    )
    return make_df(spark, MESSAGE_SCHEMA, data)


def make_log_source(
    spark: SparkSession, dirs: Iterable[tuple], files: list[tuple]
) -> LogSource:
    """Create a LogSource from (directory ID, file name, lines) tuples.

    File `n` gets ID `n` and modification time `at(n)`.
    """
    file_rows = [
        (n, dir_id, name, True, at(n)) for n, (dir_id, name, _) in enumerate(files)
    ]
    line_rows = [
        (n, *line)
        for n, (*_, lines) in enumerate(files)
        for line in enumerate(lines, 1)
    ]
    lines_df = make_df(spark, SCHEMAS["log_lines"], line_rows)
    files_df = make_df(spark, SCHEMAS["log_files"], file_rows)
    return LogSource(
        make_df(spark, SCHEMAS["log_dirs"], dirs), files_df, lambda _: lines_df
    )


def write_log(
    path: Path, lines: Iterable[str], modified_at: datetime, mode: str = "w"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open(mode, encoding="utf-8") as stream:
        stream.writelines(f"{line}\n" for line in lines)
    os.utime(path, ns=(to_micros(modified_at) * 1000,) * 2)

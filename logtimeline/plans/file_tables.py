"""Load the full history of log files into typed tables. Each run overwrites the tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import epoch_seconds, utc_date
from logtimeline.functions.messages import REQUESTS, RESPONSES, in_series
from logtimeline.functions.text import strip
from logtimeline.operators.formats import screen_access_lines, screen_app_lines
from logtimeline.operators.log_files import all_log_files, read_routed_lines
from logtimeline.operators.timing import parse_mixed_format_time, untimed_lines
from logtimeline.sources.log_source import LogSource
from logtimeline.sources.tables import ValidatedTable, Table
from logtimeline.workspace import delete_materialized, materialize

_LINE_KEY = ("file_id", "line_no")


def backfill_events(source: LogSource, folder: str) -> DataFrame:
    """Load every line of the active and rotated log files into `events` or `rejects`.

    `events` is partitioned by topic and day, and the timestamp layout is inferred per line. The
    job fails if the loaded and rejected row counts do not add up to the number of lines read.
    """
    spark = source.dirs.sparkSession
    events = Table(spark, f"{folder}/events", partition_by=["topic", "log_day"])
    rejects = Table(spark, f"{folder}/rejects")
    lines = read_routed_lines(source, all_log_files(source))
    parsed_lines = materialize(
        parse_mixed_format_time(lines).select(
            *_LINE_KEY, "topic", "logged_at", "has_offset", "line_text"
        )
    )
    event_time = F.col("logged_at")
    rejects.replace(untimed_lines(parsed_lines, *_LINE_KEY))
    events.replace(
        parsed_lines.filter(event_time.isNotNull()).select(
            *_LINE_KEY,
            "topic",
            "logged_at",
            epoch_seconds(event_time).alias("epoch_s"),
            utc_date(event_time).alias("log_day"),
            "has_offset",
            strip(F.col("line_text")).alias("line_text"),
        )
    )
    delete_materialized(parsed_lines)

    stored_events = events.read()
    read_count = lines.count()
    loaded_count = stored_events.count()
    rejected_count = rejects.read().count()
    if loaded_count + rejected_count != read_count:
        raise RuntimeError(
            f"Read {read_count} lines, but loaded {loaded_count} and rejected {rejected_count}"
        )
    # Partition directory names do not distinguish an empty topic from a null one.
    return stored_events.fillna({"topic": ""})


def load_access_logs(source: LogSource, folder: str) -> DataFrame:
    """Load the log files of the request topics into the validated `requests` table."""
    return _load_series(source, folder, REQUESTS, screen_access_lines)


def load_app_logs(source: LogSource, folder: str) -> DataFrame:
    """Load the log files of the response topics into the validated `responses` table."""
    return _load_series(source, folder, RESPONSES, screen_app_lines)


def _load_series(
    source: LogSource,
    folder: str,
    series: str,
    validate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    table = ValidatedTable(source.dirs.sparkSession, f"{folder}/{series}")
    table.replace(
        validate(
            read_routed_lines(source, all_log_files(source).filter(in_series(series)))
        )
    )
    return table.accepted().drop("line_text")

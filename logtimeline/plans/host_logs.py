"""Merge each host's logs in time order, keeping stack traces with their log entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import HOUR, SECOND, epoch_seconds
from logtimeline.functions.messages import series_name
from logtimeline.operators.log_files import read_routed_lines
from logtimeline.operators.running import with_running_aggregates
from logtimeline.operators.timing import parse_mixed_format_time
from logtimeline.sources.log_source import LogSource
from logtimeline.sources.tables import Table, TextTable
from logtimeline.workspace import delete_materialized, materialize

_MIN_TIME_SENTINEL = -(1 << 62)
_TIEBREAK_COLUMNS = ("series", "modified_at", "file_id", "line_no")


def write_host_logs(source: LogSource, folder: str) -> DataFrame:
    """Overwrite the `lines` table and the text files under `logs`, and return the table.

    Missing timestamps are forward-filled within each file. `seq` numbers a host's lines by
    timestamp (nulls first), then by series, file and line. To get a host's full log, read the
    files in its partition folder in name order.
    """
    spark = source.dirs.sparkSession
    lines_table = Table(spark, f"{folder}/lines")
    filled_lines = _forward_fill_times(source)
    epoch = F.coalesce(epoch_seconds(F.col("logged_at")), F.lit(_MIN_TIME_SENTINEL))
    numbered_lines = with_running_aggregates(
        filled_lines.withColumn("epoch", epoch),
        keys=["host_name"],
        order=["epoch"],
        sums={"earlier": F.lit(1)},
        block_positions=HOUR // SECOND,
        ties=_TIEBREAK_COLUMNS,
    )
    lines_table.replace(
        numbered_lines.selectExpr(
            *("host_name", "earlier + 1 AS seq", "file_id", "line_no", "series"),
            *("logged_at", "is_timed", "line_text"),
        )
    )
    delete_materialized(filled_lines)

    sorted_lines = (
        lines_table.read().orderBy("host_name", "seq").select("host_name", "line_text")
    )
    TextTable(spark, f"{folder}/logs", partition_by=["host_name"]).replace(sorted_lines)
    return lines_table.read()


def _forward_fill_times(source: LogSource) -> DataFrame:
    parsed_lines = materialize(
        parse_mixed_format_time(read_routed_lines(source), language=F.col("month_lang"))
        .withColumn("series", series_name(F.col("topic")))
        .withColumn("is_timed", F.col("logged_at").isNotNull())
        .select("host_name", *_TIEBREAK_COLUMNS, "logged_at", "is_timed", "line_text")
    )
    entry_start = F.when(F.col("is_timed"), F.struct("line_no", "logged_at"))
    with_entry_start = with_running_aggregates(
        parsed_lines, ["file_id"], ["line_no"], maxima={"head": entry_start}
    )
    filled_lines = materialize(
        with_entry_start.withColumn(
            "logged_at", F.coalesce("logged_at", "head.logged_at")
        ).drop("head")
    )
    delete_materialized(parsed_lines)
    return filled_lines

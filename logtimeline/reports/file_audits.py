"""Audit reports on ingest file selection, timestamp parsing and potential data loss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import epoch_seconds
from logtimeline.functions.file_names import is_log_file
from logtimeline.functions.layouts import format_layout
from logtimeline.functions.messages import payload_text
from logtimeline.functions.text import evaluate_once, strip
from logtimeline.operators.log_files import (
    FILES_PER_RUN,
    all_log_files,
    files_to_ingest,
    read_routed_lines,
)
from logtimeline.operators.marks import (
    is_modified_since_high_water_mark,
    is_after_high_water_mark,
    with_high_water_marks,
)
from logtimeline.operators.running import with_running_aggregates
from logtimeline.operators.timing import (
    detect_time_layout,
    parse_event_time,
    parse_mixed_format_time,
    with_layout,
)
from logtimeline.sources.log_source import LogSource
from logtimeline.workspace import materialize


def ingest_plan(
    source: LogSource, high_water_marks: DataFrame, k: int | None = FILES_PER_RUN
) -> DataFrame:
    """Report whether the next ingest will read each directory entry, or why it will be skipped."""
    selected_files = files_to_ingest(source, high_water_marks, k).select(
        "file_id", "replay_no"
    )
    line_counts = source.read_lines(source.entries).groupBy("file_id").count()
    decision = (
        F.when(F.col("topic").isNull(), "unrouted")
        .when(~is_log_file(source.pattern), "not_log")
        .when(~is_modified_since_high_water_mark(), "too_old")
        .when(F.col("replay_no").isNull(), "over_limit")
        .otherwise("read")
    )
    return (
        with_high_water_marks(source.entries, high_water_marks)
        .join(source.dirs.select("dir_id", "topic"), "dir_id", "left")
        .join(selected_files, "file_id", "left")
        .join(line_counts, "file_id", "left")
        .withColumns(
            {"line_count": F.coalesce("count", F.lit(0)), "decision": decision}
        )
        .select(
            "file_id",
            "dir_id",
            "file_name",
            "topic",
            "line_count",
            "decision",
            "replay_no",
        )
    )


def ingest_losses(
    source: LogSource, high_water_marks: DataFrame, k: int | None = FILES_PER_RUN
) -> DataFrame:
    """Count the new lines that the next ingest will publish or miss, per directory.

    A line is new if its own timestamp is after the high-water mark. Missed lines are either
    `in_unread_files` or `misread` when parsed with the directory's time layout. A missed line is
    permanently `lost` if the run advances the high-water mark to or past its timestamp.
    """
    selected_files = materialize(files_to_ingest(source, high_water_marks, k))
    layouts = detect_time_layout(source.read_lines(selected_files), selected_files)
    read_plan = selected_files.join(layouts, "dir_id", "left").select(
        "file_id", "replay_no", "layout"
    )
    files = with_high_water_marks(all_log_files(source), high_water_marks).join(
        read_plan, "file_id", "left"
    )

    new_event_time = F.when(is_after_high_water_mark(), F.col("logged_at"))
    parsed_lines = parse_mixed_format_time(read_routed_lines(source, files)).withColumn(
        "written_at", new_event_time
    )
    written_at = F.col("written_at")
    published_at = F.col("published_at")
    line_outcomes = materialize(
        parse_event_time(parsed_lines.drop("logged_at"))
        .select(
            "dir_id",
            "topic",
            "replay_no",
            written_at,
            new_event_time.alias("published_at"),
        )
        .filter(F.coalesce(written_at, published_at).isNotNull())
    )
    new_marks = materialize(
        line_outcomes.groupBy("dir_id").agg(F.max(published_at).alias("new_mark"))
    )
    is_missed = published_at.isNull()
    is_unread = F.col("replay_no").isNull()
    return (
        line_outcomes.filter(written_at.isNotNull())
        .join(new_marks, "dir_id")
        .groupBy("dir_id", "topic")
        .agg(
            F.count("*").alias("new_lines"),
            F.count(published_at).alias("published"),
            F.count_if(is_unread).alias("in_unread_files"),
            F.count_if(is_missed & ~is_unread).alias("misread"),
            F.count_if(is_missed & (written_at <= F.col("new_mark"))).alias("lost"),
        )
    )


def file_layouts(source: LogSource) -> DataFrame:
    """Report each file's first time layout and count lines with the same, another or no layout."""
    files = all_log_files(source)
    has_timestamp = F.col("layout").isNotNull()
    line_count = F.col("n")
    file_stats = (
        with_layout(source.read_lines(files))
        .groupBy("file_id", "layout")
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("n"))
        .groupBy("file_id")
        .agg(
            F.min(
                F.when(has_timestamp, F.struct("line_no", "layout", line_count))
            ).alias("first"),
            F.sum(F.when(has_timestamp, line_count)).alias("dated_lines"),
            F.sum(F.when(~has_timestamp, line_count)).alias("undated_lines"),
        )
    )
    return (
        files.join(file_stats, "file_id", "left")
        .select(
            "file_id",
            "dir_id",
            F.col("first.line_no").alias("layout_line_no"),
            format_layout(F.col("first.layout")).alias("layout"),
            F.col("first.n").alias("same_lines"),
            (F.col("dated_lines") - F.col("first.n")).alias("other_lines"),
            "undated_lines",
        )
        .fillna(0, ["same_lines", "other_lines", "undated_lines"])
    )


def reconcile_published_lines(
    source: LogSource, high_water_marks: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return lines up to the high-water mark whose counts in the files and the topic differ.

    Messages are shuffled as SHA-256 digests of their text, which are several times smaller.
    """
    lines = parse_mixed_format_time(
        read_routed_lines(
            source, all_log_files(source).join(high_water_marks, "dir_id")
        )
    )
    expected_counts = (
        lines.filter(~is_after_high_water_mark())
        .groupBy("topic", strip(F.col("line_text")).alias("line_text"))
        .agg(F.count("*").alias("in_files"))
        .withColumn("digest", F.unhex(F.sha2("line_text", 256)))
    )
    digest = F.unhex(F.sha2(strip(payload_text(F.col("payload"))), 256))
    published_counts = (
        messages.withColumn("digest", evaluate_once(digest))
        .groupBy("topic", "digest")
        .count()
    )
    in_files = F.col("in_files")
    in_topic = F.coalesce("count", F.lit(0))
    finding = (
        F.when(in_topic < in_files, "missing").otherwise("surplus").alias("finding")
    )
    return (
        expected_counts.join(
            published_counts.hint("merge"), ["topic", "digest"], "left"
        )
        .filter(in_topic != in_files)
        .select("topic", "line_text", in_files, in_topic.alias("in_topic"), finding)
    )


def count_out_of_order_lines(source: LogSource) -> DataFrame:
    """Count out-of-order lines per directory. A high-water mark filter can drop such lines."""
    file_order_window = Window.partitionBy("dir_id").orderBy(
        "modified_at", F.desc("file_name"), "file_id"
    )
    files = all_log_files(source).withColumn(
        "file_no", F.row_number().over(file_order_window)
    )
    event_times = materialize(
        parse_mixed_format_time(read_routed_lines(source, files))
        .filter(F.col("logged_at").isNotNull())
        .withColumn("epoch", epoch_seconds(F.col("logged_at")))
        .select("dir_id", "topic", "file_no", "line_no", "epoch")
    )
    lateness_s = F.col("lead") - F.col("epoch")
    return (
        with_running_aggregates(
            event_times,
            ["dir_id"],
            ["file_no", "line_no"],
            maxima={"lead": F.col("epoch")},
        )
        .groupBy("dir_id", "topic")
        .agg(
            F.count("*").alias("timed_lines"),
            F.count_if(lateness_s > 0).alias("behind_lines"),
            F.count_if(lateness_s == 0).alias("tied_lines"),
            F.greatest(F.max(lateness_s), F.lit(0)).alias("max_behind_s"),
        )
    )

"""High-water marks: the epoch second, `mark_s`, up to which each directory was published."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import epoch_seconds, to_micros


def with_high_water_marks(df: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add the high-water mark of each row's directory as `mark_s`, defaulting to 0."""
    return df.join(high_water_marks, "dir_id", "left").fillna({"mark_s": 0.0})


def is_modified_since_high_water_mark() -> Column:
    """Check whether a file was modified at or after the high-water mark."""
    return F.unix_micros("modified_at") / 1e6 >= F.col("mark_s")


def is_after_high_water_mark() -> Column:
    """Check whether a line's event time is after the high-water mark.

    Late-arriving lines with an event time at or before the mark are therefore never published.
    """
    return epoch_seconds(F.col("logged_at")) > F.col("mark_s")


def summarize_ingest(published: DataFrame) -> DataFrame:
    """Return each directory's published count, first and last line by `seq`, and latest epoch."""
    epoch = epoch_seconds(F.timestamp_micros("stamp_us")).alias("epoch")
    line = F.struct("seq", "line_text", epoch)
    summary = published.groupBy("dir_id").agg(
        F.count("*").alias("published"),
        F.min(line).alias("first"),
        F.max(line).alias("last"),
        F.max(epoch).alias("newest_epoch"),
    )
    return summary.select(
        "dir_id",
        "published",
        F.col("first.line_text").alias("first_line"),
        F.col("first.epoch").alias("first_epoch"),
        F.col("last.line_text").alias("last_line"),
        F.col("last.epoch").alias("last_epoch"),
        "newest_epoch",
    )


def advance_high_water_mark(
    summary: DataFrame, high_water_marks: DataFrame, idle_mark: datetime | None = None
) -> DataFrame:
    """Add each directory's `old_mark`, and a `new_mark` taken from its `newest_epoch`.

    An idle directory (null `newest_epoch`) keeps its mark unless `idle_mark` is given. Advancing
    it to the current time avoids rereading old files, but drops late-arriving lines.
    """
    old_mark = F.col("mark_s")
    fallback_mark = old_mark if idle_mark is None else F.lit(to_micros(idle_mark) / 1e6)
    new_mark = F.coalesce(F.col("newest_epoch").cast("double"), fallback_mark)
    return (
        with_high_water_marks(summary, high_water_marks)
        .withColumns({"old_mark": old_mark, "new_mark": new_mark})
        .drop("mark_s")
    )

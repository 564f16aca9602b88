"""Predicates that classify directory entries by file name."""

from fnmatch import translate

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PATTERN = "*log*"


def is_log_file(pattern: str = LOG_PATTERN) -> Column:
    """Return whether an entry is a regular, non-hidden file whose name matches a glob pattern."""
    name = F.col("file_name")
    regex = translate(pattern).rpartition("\\")[0]
    return F.col("is_regular") & name.rlike(rf"^{regex}\z") & ~name.startswith(".")


def is_rotated_file() -> Column:
    """Return whether a log file name ends in a number or date, which marks it as rotated."""
    return F.col("file_name").rlike(r"\d\z")

"""Filter topic messages by timestamp and log level, in batch or streaming DataFrames."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import DAY, to_micros
from logtimeline.functions.levels import LevelRule
from logtimeline.functions.messages import RESPONSES, in_series
from logtimeline.sources.topic_store import stamp_day_of

RETENTION_DAYS = 30
LEVEL_MODES = ("exclude", "accept")


def retain_recent(
    messages: DataFrame, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Keep messages with a timestamp later than `as_of` minus `days`, with no upper bound.

    Filtering on the raw `stamp_us` lets scans skip old row groups. Old day partitions of a topic
    store are also pruned.
    """
    cutoff = as_of - days * DAY
    pruned = _prune_day_partitions(messages, F.col("stamp_day") >= stamp_day_of(cutoff))
    return pruned.filter(F.col("stamp_us") > to_micros(cutoff))


def filter_from_timestamp(messages: DataFrame, start: datetime) -> DataFrame:
    """Keep messages with a timestamp at or after `start`, using predicate pushdown."""
    pruned = _prune_day_partitions(messages, F.col("stamp_day") >= stamp_day_of(start))
    return pruned.filter(F.col("stamp_us") >= to_micros(start))


def filter_before_timestamp(messages: DataFrame, end: datetime) -> DataFrame:
    """Keep messages with a timestamp before `end`, using predicate pushdown."""
    pruned = _prune_day_partitions(messages, F.col("stamp_day") <= stamp_day_of(end))
    return pruned.filter(F.col("stamp_us") < to_micros(end))


def exclude_levels(messages: DataFrame, rule: LevelRule | None) -> DataFrame:
    """Drop the application messages that have no text or mention one of the rule's levels."""
    if rule is None:
        return messages
    return messages.filter(~in_series(RESPONSES) | rule.spares(F.col("payload")))


def accept_levels(messages: DataFrame, rule: LevelRule | None) -> DataFrame:
    """Drop the application messages whose level is not listed in the rule."""
    if rule is None:
        return messages
    return messages.filter(~in_series(RESPONSES) | rule.accepts(F.col("payload")))


def filter_levels(
    messages: DataFrame, rule: LevelRule | None, level_mode: str
) -> DataFrame:
    """Apply a level rule in `exclude` or `accept` mode."""
    if level_mode not in LEVEL_MODES:
        raise ValueError(
            f"Unknown level mode {level_mode!r}; choose from {LEVEL_MODES}"
        )
    return (exclude_levels if level_mode == "exclude" else accept_levels)(
        messages, rule
    )


def _prune_day_partitions(messages: DataFrame, predicate: Column) -> DataFrame:
    return messages.filter(predicate) if "stamp_day" in messages.columns else messages

"""Consumer group offsets. A group subscribes to every topic for which it has a commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.workspace import materialize

POSITION_KEY = ("group_name", "topic", "partition_no")


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return each group's last committed `next_offset` per partition, even after a rewind."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy(*POSITION_KEY).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def subscriptions(positions: DataFrame) -> DataFrame:
    """Return the distinct pairs of `group_name` and `topic`."""
    return positions.select("group_name", "topic").distinct()


def select_unconsumed_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each message once per subscribed group (`group_name`) that has not consumed it.

    A group with no committed offset for a partition starts at the earliest message. `messages`
    may be a streaming DataFrame.
    """
    next_offset = F.col("next_offset")
    return (
        messages.join(materialize(subscriptions(positions)), "topic")
        .join(positions, list(POSITION_KEY), "left")
        .filter(next_offset.isNull() | (F.col("msg_offset") >= next_offset))
        .drop("next_offset")
    )

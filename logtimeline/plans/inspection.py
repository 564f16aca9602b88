"""Preview published messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.clock import epoch_seconds
from logtimeline.functions.levels import DEFAULT_RULE, LevelRule
from logtimeline.functions.messages import RESPONSES, in_series, payload_text
from logtimeline.functions.text import preview
from logtimeline.operators.messages import Topics, require_topics, sample_messages


def preview_topics(
    messages: DataFrame,
    topics: Topics = None,
    n: int = 3,
    rule: LevelRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each topic's first `n` messages, flagging the application lines that `rule` accepts.

    The log level comes from the full payload, not the truncated preview. Fails on an unknown topic.
    """
    payload = F.col("payload")
    is_response = in_series(RESPONSES)
    return sample_messages(require_topics(messages, topics), n).select(
        "topic",
        "sample_no",
        "partition_no",
        "msg_offset",
        epoch_seconds(F.timestamp_micros("stamp_us")).alias("epoch_s"),
        preview(payload_text(payload)).alias("preview"),
        F.when(is_response, rule.level(payload)).alias("log_level"),
        F.when(is_response, rule.accepts(payload)).alias("accepted"),
    )

"""Forecast hourly message counts per topic from daily and weekly seasonality.

The forecast is the topic's mean multiplied by day-of-week and hour-of-day factors. The factors of
low-volume topics are mostly noise, so they are shrunk toward the global factors.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import HOUR, WEEK, floor_time, hour_of_week, to_micros
from logtimeline.functions.messages import SERIES, arrived_before, in_series
from logtimeline.workspace import materialize

# Message count at which a topic's own seasonality and the global prior have equal weight.
PRIOR_MESSAGES = 10_000


def train_seasonal_model(
    messages: DataFrame, until: datetime, weeks: int = 4
) -> DataFrame:
    """Estimate the `expected` message count per `topic` and `hour_of_week`.

    Trains on the `weeks` weeks before `until`, which must be on an hour boundary, using only
    messages that had arrived by then.
    """
    arrived_messages = messages.filter(arrived_before(until))
    hour_bucket = hour_of_week(F.col("stamp_us")).alias("hour_of_week")
    counts = materialize(
        _filter_time_range(arrived_messages, until - weeks * WEEK, until)
        .groupBy("topic", hour_bucket)
        .count()
    )
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(WEEK // HOUR - 1)))
    weekly_profile = (
        counts.select("topic")
        .distinct()
        .withColumn("hour_of_week", all_hours)
        .join(counts, ["topic", "hour_of_week"], "left")
        .fillna({"count": 0})
        .withColumn("weekday", F.floor(F.col("hour_of_week") / 24))
        .withColumn("hour", F.col("hour_of_week") % 24)
        .withColumn("of_topic", _partition_sum("count", "topic"))
        .withColumn("of_all", _partition_sum("of_topic", "hour_of_week"))
    )

    def smoothed_share(period: str) -> Column:
        prior = PRIOR_MESSAGES * _partition_sum("count", period) / F.col("of_all")
        return (_partition_sum("count", "topic", period) + prior) / (
            F.col("of_topic") + PRIOR_MESSAGES
        )

    expected = (
        F.col("of_topic") / weeks * smoothed_share("weekday") * smoothed_share("hour")
    )
    return weekly_profile.select("topic", "hour_of_week", expected.alias("expected"))


def forecast(model: DataFrame, start: datetime, hours: int = 168) -> DataFrame:
    """Return the `forecast` for each topic in the model and each `hour_start` from `start` on."""
    first_us = to_micros(start)
    last_us = to_micros(start + (hours - 1) * HOUR)
    timestamps = F.sequence(F.lit(first_us), F.lit(last_us), F.lit(to_micros(HOUR)))
    return (
        model.withColumn("stamp_us", F.explode(timestamps))
        .filter(hour_of_week(F.col("stamp_us")) == F.col("hour_of_week"))
        .selectExpr(
            "topic", "timestamp_micros(stamp_us) AS hour_start", "expected AS forecast"
        )
    )


def backtest(
    model: DataFrame, messages: DataFrame, start: datetime, hours: int = 168
) -> DataFrame:
    """Join the forecast with the `actual` hourly message counts."""
    hour = floor_time(F.timestamp_micros("stamp_us"), HOUR).alias("hour_start")
    actual = (
        _filter_time_range(messages, start, start + hours * HOUR)
        .groupBy("topic", hour)
        .count()
    )
    return (
        forecast(model, start, hours)
        .join(actual, ["topic", "hour_start"], "left")
        .select(
            "topic",
            "hour_start",
            F.coalesce("count", F.lit(0)).alias("actual"),
            "forecast",
        )
    )


def _filter_time_range(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    in_range = F.col("stamp_us").between(to_micros(start), to_micros(end) - 1)
    return messages.filter(in_series(*SERIES) & in_range)


def _partition_sum(column: str, *partition_by: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_by))

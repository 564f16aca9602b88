"""Detect anomalies by scoring each site's hourly traffic against its baseline.

Each *signal* is a count expected to be proportional to a base, such as server errors to requests.
The model stores the baseline rate and typical dispersion of each signal per site.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import HOUR, floor_time, hour_of_week
from logtimeline.operators.series import fill_gaps
from logtimeline.operators.traffic import traffic_counts
from logtimeline.workspace import materialize

# Maps each signal to its (count, base) columns. Volume has a separate rate for each hour of the
# day, split into weekdays and weekends.
SIGNALS = {
    "volume": ("requests", "hours"),
    "answer_ratio": ("responses", "requests"),
    "server_errors": ("server_errors", "requests"),
    "refusals": ("refusals", "requests"),
    "failures": ("failures", "responses"),
    "warnings": ("warnings", "responses"),
}
ANOMALY_THRESHOLD = 5.0

_OUTLIER_RESIDUAL = 4.0
_MODEL_KEY = ["site", "signal", "period"]


def aggregate_hourly_traffic(traffic: DataFrame) -> DataFrame:
    """Aggregate `parsed_traffic` into counts per site and hour, including hours with no traffic."""
    hour = floor_time(F.col("moment"), HOUR).alias("window_start")
    counts = traffic.groupBy("site", hour).agg(
        *traffic_counts(),
        F.count_if(F.col("status_code").between(400, 499)).alias("refusals"),
        F.count_if(F.col("log_level") == "WARNING").alias("warnings"),
    )
    return materialize(fill_gaps(counts, HOUR, ["site"], at="window_start"))


def train_baseline_model(hourly_traffic: DataFrame) -> DataFrame:
    """Estimate the baseline `rate` and `scale` of each site's signals.

    The training data contains the incidents to be detected, so the rates are fitted twice, with
    the second pass excluding outliers from the first.
    """
    period_window = Window.partitionBy(_MODEL_KEY)

    def estimate_rate(condition: Column) -> Column:
        observed, base = (
            F.sum(F.when(condition, F.col(name))) for name in ("observed", "base")
        )
        return F.try_divide(observed.over(period_window), base.over(period_window))

    # For Gaussian noise, the standard deviation is about 1.25 times the mean absolute deviation.
    stddev = 1.25 * F.avg(F.abs(_residual())).over(Window.partitionBy("site", "signal"))
    return (
        _unpivot_signals(hourly_traffic)
        .repartition("site", "signal")
        .withColumn("rate", F.coalesce(estimate_rate(F.lit(True)), F.lit(0.0)))
        .withColumn("scale", F.greatest(stddev, F.lit(1.0)))
        .withColumn(
            "rate",
            F.coalesce(estimate_rate(F.abs(_score()) < _OUTLIER_RESIDUAL), "rate"),
        )
        .withColumn("scale", F.greatest(stddev, F.lit(1.0)))
        .select(*_MODEL_KEY, "rate", "scale")
        .distinct()
    )


def score_hours(hourly_traffic: DataFrame, model: DataFrame) -> DataFrame:
    """Add each hour's anomaly `score` (roughly in standard deviations) and top contributing signal."""
    z_score = F.col("departure")
    reason = F.concat_ws("_", "signal", F.when(z_score < 0, "low").otherwise("high"))
    return (
        _unpivot_signals(hourly_traffic)
        .join(model, _MODEL_KEY, "left")
        .withColumn("departure", _score())
        .groupBy(*hourly_traffic.columns)
        .agg(
            F.sqrt(F.sum(z_score * z_score)).alias("score"),
            F.max_by(reason, F.struct(F.abs(z_score), "signal")).alias("main_reason"),
        )
        .withColumn("is_unusual", F.col("score") >= ANOMALY_THRESHOLD)
    )


def _unpivot_signals(hourly_traffic: DataFrame) -> DataFrame:
    hour = hour_of_week(F.unix_micros("window_start"))
    seasonal_bucket = hour % 24 + F.when(hour >= 5 * 24, 24).otherwise(0)
    signals = (
        F.struct(
            F.lit(name).alias("signal"),
            (seasonal_bucket if base_col == "hours" else F.lit(0)).alias("period"),
            F.col(count_col).alias("observed"),
            F.col(base_col).alias("base"),
        )
        for name, (count_col, base_col) in SIGNALS.items()
    )
    return hourly_traffic.withColumn("hours", F.lit(1)).select(
        *hourly_traffic.columns, F.inline(F.array(*signals))
    )


def _residual() -> Column:
    # The Anscombe transform stabilizes the variance near 1 for both small and large counts.
    expected = F.col("rate") * F.col("base")
    return 2 * (F.sqrt(F.col("observed") + 3 / 8) - F.sqrt(expected + 3 / 8))


def _score() -> Column:
    return _residual() / F.col("scale")

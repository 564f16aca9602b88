"""Queries that train models on the archive and apply them to it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import to_micros
from logtimeline.models.client_segments import build_client_features, segment_clients
from logtimeline.models.error_risk import score_requests, train_error_model
from logtimeline.models.forecast import backtest, train_seasonal_model
from logtimeline.models.templates import assign_templates
from logtimeline.models.unusual_windows import (
    aggregate_hourly_traffic,
    train_baseline_model,
    score_hours,
)
from logtimeline.operators.log_files import read_routed_lines
from logtimeline.operators.traffic import parsed_requests, parsed_traffic
from logtimeline.sources.archive import read_logs, read_messages
from logtimeline.sources.tables import Table
from logtimeline.workspace import scratch_path

# Predictive models are trained on data before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2024, 10, 29, tzinfo=UTC)


def forecast_hourly_traffic(
    spark: SparkSession, archive: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast one week of hourly message counts per topic from the preceding four weeks."""
    messages = read_messages(spark, archive)
    model_table = Table(spark, scratch_path(spark, "rhythm"))
    model_table.replace(train_seasonal_model(messages, until=start))
    return backtest(model_table.read(), messages, start)


def predict_server_errors(
    spark: SparkSession, archive: str, start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a server error risk model on requests before `start` and score the holdout set."""
    requests = parsed_requests(read_messages(spark, archive))
    model_path = scratch_path(spark, "risk")
    is_holdout = F.col("stamp_us") >= to_micros(start)
    train_error_model(requests.filter(~is_holdout), model_path)
    return score_requests(requests.filter(is_holdout), model_path)


def cluster_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster client addresses into four behavioural segments."""
    return segment_clients(
        build_client_features(parsed_requests(read_messages(spark, archive)))
    )


def mine_log_templates(spark: SparkSession, archive: str) -> DataFrame:
    """Assign a template to every log line and extract its parameters."""
    return assign_templates(read_routed_lines(read_logs(spark, archive)))


def score_unusual_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Compute an anomaly score for each site's hourly traffic mix."""
    hourly_traffic = aggregate_hourly_traffic(
        parsed_traffic(read_messages(spark, archive))
    )
    model_table = Table(spark, scratch_path(spark, "normal-mix"))
    model_table.replace(train_baseline_model(hourly_traffic))
    return score_hours(hourly_traffic, model_table.read())

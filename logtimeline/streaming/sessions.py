"""Streaming sessionization of requests from authenticated users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtimeline.functions.clock import bucket_number, to_micros
from logtimeline.functions.messages import ALLOWED_DELAY, is_on_time
from logtimeline.operators.sessions import SESSION_GAP, label_sessions
from logtimeline.operators.traffic import parsed_requests
from logtimeline.sources.tables import MAX_PARTS, BatchId, Table
from logtimeline.streaming.clock import with_heartbeats
from logtimeline.streaming.job import StreamJob
from logtimeline.workspace import materialize

_USER_KEY = ("site", "user_name")
_COUNTS_SCHEMA = "requests bigint, server_errors bigint"


class UserSessionsJob(StreamJob):
    """Maintains active sessions in `open` and appends expired sessions to `closed`.

    A session expires once any message's arrival time shows that no on-time request can extend it.
    Open sessions have one row per client IP. Unlike `session_window` state, this gives exact
    distinct IP counts without collecting them into one row, spreads a high-volume user across
    tasks, and can be queried.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.open = Table(
            spark,
            f"{folder}/open",
            "site string, user_name string, client_ip string, first_us bigint, last_us bigint, "
            f"{_COUNTS_SCHEMA}",
        )
        self.closed = Table(
            spark,
            f"{folder}/closed",
            "site string, user_name string, started_at timestamp, ended_at timestamp, "
            f"{_COUNTS_SCHEMA}, addresses bigint",
            max_parts=MAX_PARTS,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        requests = parsed_requests(source.filter(is_on_time()))
        authenticated = requests.filter(F.col("user_name").isNotNull()).select(
            *_USER_KEY,
            "client_ip",
            "stamp_us",
            F.lit(1).alias("requests"),
            F.col("is_server_error").cast("int").alias("server_errors"),
        )
        return with_heartbeats(authenticated, source)

    def write(self, rows: DataFrame, batch: BatchId) -> bool:
        if self.open.holds(batch):
            return False
        bucket = bucket_number(F.col("stamp_us"), self.gap).alias("slot")
        batch_aggregates = materialize(
            rows.groupBy(*_USER_KEY, "client_ip", bucket).agg(
                F.min("stamp_us").alias("first_us"),
                F.max("stamp_us").alias("last_us"),
                F.max("arrived_us").alias("arrived_us"),
                *_sum_counts(),
            )
        )
        new_intervals = batch_aggregates.filter(F.col("user_name").isNotNull()).select(
            self.open.schema.names
        )
        intervals = new_intervals.unionByName(self.open.read())
        bounds = (
            F.col("started_us").alias("first_us"),
            F.col("ended_us").alias("last_us"),
        )
        sessionized = label_sessions(intervals, _USER_KEY, self.gap)
        sessions = materialize(
            sessionized.groupBy(*_USER_KEY, "client_ip", *bounds).agg(*_sum_counts())
        )

        latest_arrival = batch_aggregates.agg(F.max("arrived_us")).first()[0] or 0
        is_expired = F.col("last_us") < latest_arrival - to_micros(
            ALLOWED_DELAY + self.gap
        )
        # Write `open` last so that a retry after a partial write starts from the same sessions.
        self.closed.append(_summarize_sessions(sessions.filter(is_expired)), batch)
        self.open.vacuum()
        return self.open.replace(sessions.filter(~is_expired), batch)

    def result(self) -> DataFrame:
        """Return all closed sessions and a snapshot of the open ones."""
        return self.closed.read().unionByName(_summarize_sessions(self.open.read()))


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("requests", "server_errors")]


def _summarize_sessions(sessions: DataFrame) -> DataFrame:
    started_at = F.timestamp_micros("first_us")
    ended_at = F.timestamp_micros("last_us")
    by_session = sessions.groupBy(
        *_USER_KEY, started_at.alias("started_at"), ended_at.alias("ended_at")
    )
    return by_session.agg(*_sum_counts(), F.count("*").alias("addresses"))

"""Reports on the requests and responses in the archived topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logtimeline.operators.matching import match_next_response
from logtimeline.operators.traffic import (
    UNAUTHORIZED,
    parsed_failures,
    parsed_requests,
    parsed_traffic,
    requests_with_status,
)
from logtimeline.queries.settings import ARCHIVE_TIME
from logtimeline.reports import (
    answering,
    estimates,
    failures,
    load,
    navigation,
    visitors,
)
from logtimeline.reports.error_slices import find_high_error_slices
from logtimeline.reports.retries import retry_chains
from logtimeline.sources.archive import read_messages
from logtimeline.sources.tables import Table
from logtimeline.workspace import scratch_path


def page_request_response_balance(spark: SparkSession, archive: str) -> DataFrame:
    """Compare request and response counts per site, day and page."""
    return answering.page_balance(parsed_traffic(read_messages(spark, archive)))


def match_requests_to_responses(spark: SparkSession, archive: str) -> DataFrame:
    """Match each request to the next application log line for the same page."""
    return match_next_response(parsed_traffic(read_messages(spark, archive)))


def paired_latency_by_page(spark: SparkSession, archive: str) -> DataFrame:
    """Compute response latency and unmatched counts per page using one-to-one matching."""
    return answering.paired_latency(parsed_traffic(read_messages(spark, archive)))


def status_and_level_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Count each site's hourly traffic by status class and by log level."""
    return answering.hourly_statuses_and_levels(
        parsed_traffic(read_messages(spark, archive))
    )


def silent_application_periods(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Find periods in which a site received requests but its application logged nothing."""
    return answering.silent_periods(
        parsed_traffic(read_messages(spark, archive)), as_of
    )


def request_response_lag_correlation(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Cross-correlate each site's per-minute request and response counts over a range of lags."""
    return answering.lag_correlation(
        parsed_traffic(read_messages(spark, archive)), as_of
    )


def failure_incidents(spark: SparkSession, archive: str) -> DataFrame:
    """Find runs of failing five-minute windows, with the top failing page and affected clients."""
    return failures.detect_incidents(parsed_traffic(read_messages(spark, archive)))


def failure_signatures(
    spark: SparkSession, archive: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Group each site's application failures by error signature."""
    return failures.group_failures_by_signature(
        parsed_failures(read_messages(spark, archive)), as_of
    )


def explain_server_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Find minimal combinations of request fields where each day's server errors concentrate."""
    return find_high_error_slices(parsed_requests(read_messages(spark, archive)))


def trace_retry_chains(spark: SparkSession, archive: str) -> DataFrame:
    """Trace client retries after a server error and report whether they succeeded."""
    return retry_chains(parsed_requests(read_messages(spark, archive)))


def rolling_availability(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each site's rolling 1h, 24h and 7d share of requests without a server error."""
    return failures.compute_availability(parsed_requests(read_messages(spark, archive)))


def auth_failure_bursts(spark: SparkSession, archive: str) -> DataFrame:
    """Find client IPs that received at least ten HTTP 401 responses within a minute."""
    auth_failures = requests_with_status(read_messages(spark, archive), UNAUTHORIZED)
    return failures.detect_auth_failure_bursts(auth_failures)


def traffic_anomalies(
    spark: SparkSession,
    archive: str,
    first_hour: datetime = datetime(2024, 10, 8, tzinfo=UTC),
    last_hour: datetime = datetime(2024, 11, 5, 11, tzinfo=UTC),
) -> DataFrame:
    """Find hours in which a topic's volume deviates sharply from the preceding week."""
    return load.hourly_anomalies(read_messages(spark, archive), first_hour, last_hour)


def weekly_load_profile(
    spark: SparkSession,
    archive: str,
    start: datetime = datetime(2024, 10, 7, tzinfo=UTC),
) -> DataFrame:
    """Compute each topic's typical and peak load by weekday and hour over four weeks."""
    return load.weekly_profile(read_messages(spark, archive), start)


def top_pages_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Return each site's ten most requested pages per day."""
    return load.top_pages(parsed_requests(read_messages(spark, archive)))


def traffic_subtotals(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate traffic by site, method and status class, including all subtotals."""
    return load.compute_subtotals(parsed_requests(read_messages(spark, archive)))


def client_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize each client's requests and report entry page, exit page and errors."""
    return visitors.sessionize_requests(parsed_requests(read_messages(spark, archive)))


def checkout_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the search-to-checkout funnel for signed-in users per site and day."""
    return visitors.compute_funnel(parsed_requests(read_messages(spark, archive)))


def referrer_hosts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the external referrer hosts for each site."""
    return visitors.traffic_sources(parsed_requests(read_messages(spark, archive)))


def link_users_by_address(spark: SparkSession, archive: str) -> DataFrame:
    """Find connected components of user accounts linked by shared client IPs."""
    return visitors.linked_users(parsed_requests(read_messages(spark, archive)))


def rank_pages_by_referrals(spark: SparkSession, archive: str) -> DataFrame:
    """Rank each site's pages by their importance in the navigation graph."""
    return navigation.page_importance(parsed_requests(read_messages(spark, archive)))


def page_depth_from_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the minimum click depth from each site's index page to every requested page."""
    return navigation.page_depths(parsed_requests(read_messages(spark, archive)))


def approx_distinct_clients(spark: SparkSession, archive: str) -> DataFrame:
    """Store a sketch per site and day, then estimate daily and weekly distinct clients."""
    sketches = Table(spark, scratch_path(spark, "sketches"))
    sketches.append(
        estimates.daily_client_sketches(parsed_requests(read_messages(spark, archive)))
    )
    return estimates.estimate_distinct_clients(sketches.read())


def approx_size_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate p50, p95 and p99 response sizes per site and method."""
    return estimates.size_quantiles(parsed_requests(read_messages(spark, archive)))


def approx_heavy_hitters(spark: SparkSession, archive: str) -> DataFrame:
    """Find the most frequent client IPs, URIs and user agents."""
    return estimates.heavy_hitters(parsed_requests(read_messages(spark, archive)))


def sample_responses_by_level(spark: SparkSession, archive: str) -> DataFrame:
    """Return a deterministic sample of application log lines, stratified by topic and level."""
    return estimates.level_samples(read_messages(spark, archive))

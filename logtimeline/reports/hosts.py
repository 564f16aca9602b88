"""Host outlier detection within a site. Reads log files, since messages have no host field."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.access_lines import extract_access_fields, is_access_line
from logtimeline.functions.app_lines import is_app_line
from logtimeline.functions.clock import utc_date
from logtimeline.functions.messages import REQUESTS, SERIES, in_series, site_name
from logtimeline.functions.text import evaluate_once, strip
from logtimeline.operators.log_files import all_log_files, read_routed_lines
from logtimeline.operators.timing import parse_mixed_format_time
from logtimeline.operators.traffic import SERVER_ERRORS
from logtimeline.sources.log_source import LogSource


def host_outliers(
    source: LogSource, min_errors: int = 5, min_responses: int = 10
) -> DataFrame:
    """Compare each host's daily counts with its site's other hosts, scaled by request volume.

    The `verdict` is `alone` if the peers had no requests; `failing` if server errors reach
    `min_errors` and exceed three times the expected count; `quiet` if at least `min_responses`
    responses were expected and fewer than half of them were logged; and `normal` otherwise.
    """

    def sum_over_peers(col_name: str) -> Column:
        site_total = F.sum(col_name).over(Window.partitionBy("site", "log_day"))
        return (site_total - F.col(col_name)).cast("decimal(19)")

    # Multiply both sides of each comparison by the peer request count to avoid rounding errors.
    peer_requests = sum_over_peers("requests")
    host_errors = F.col("server_errors")
    scaled_errors = sum_over_peers("server_errors") * F.col("requests")
    scaled_responses = sum_over_peers("responses") * F.col("requests")
    is_failing = (host_errors >= min_errors) & (
        host_errors * peer_requests > 3 * scaled_errors
    )
    is_quiet = (scaled_responses >= min_responses * peer_requests) & (
        scaled_responses > 2 * F.col("responses") * peer_requests
    )
    verdict = (
        F.when(peer_requests == 0, "alone")
        .when(is_failing, "failing")
        .when(is_quiet, "quiet")
    )
    return _daily_host_counts(source).withColumns(
        {
            "expected_errors": F.try_divide(
                scaled_errors.cast("double"), peer_requests
            ),
            "expected_responses": F.try_divide(
                scaled_responses.cast("double"), peer_requests
            ),
            "verdict": verdict.otherwise("normal"),
        }
    )


def _daily_host_counts(source: LogSource) -> DataFrame:
    line = F.col("line_text")
    is_request = in_series(REQUESTS)
    lines = (
        read_routed_lines(source, all_log_files(source).filter(in_series(*SERIES)))
        .withColumn("line_text", evaluate_once(strip(line)))
        .filter(F.when(is_request, is_access_line(line)).otherwise(is_app_line(line)))
    )
    status = F.when(is_request, extract_access_fields(line)["status_code"])
    log_day = utc_date(F.col("logged_at")).alias("log_day")
    return (
        parse_mixed_format_time(lines, language=F.col("month_lang"))
        .dropna(subset="logged_at")
        .groupBy(site_name(F.col("topic")).alias("site"), "host_name", log_day)
        .agg(
            F.count_if(is_request).alias("requests"),
            F.count_if(status >= SERVER_ERRORS.start).alias("server_errors"),
            F.count_if(~is_request).alias("responses"),
        )
    )

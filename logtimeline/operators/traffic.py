"""Parse topic messages into typed requests and responses, in batch or streaming queries.

A message is parsed if it has a valid timestamp and its text matches the log format of its series.
Event time comes from the message timestamp, not from the log line. Results keep the message's
columns and add `site`, `series`, `moment`, the stripped `line_text` and the parsed fields.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.access_lines import extract_access_fields, is_access_line
from logtimeline.functions.app_lines import extract_app_fields, is_app_line
from logtimeline.functions.levels import FAILURE_LEVELS, is_failure
from logtimeline.functions.messages import (
    REQUESTS,
    RESPONSES,
    in_series,
    has_valid_timestamp,
    payload_text,
)
from logtimeline.functions.text import evaluate_once, strip
from logtimeline.operators.messages import with_message_dimensions

SERVER_ERRORS = range(500, 1000)
UNAUTHORIZED = range(401, 402)

_FAILURE_MARKERS = [f"[{level}]" for level in FAILURE_LEVELS]


def parsed_requests(messages: DataFrame) -> DataFrame:
    """Parse request messages, adding the access log fields and `is_server_error`."""
    line = F.col("line_text")
    requests = _timestamped_lines(messages, REQUESTS).filter(is_access_line(line))
    return requests.withColumns(_request_columns(line))


def unparsed_requests(messages: DataFrame) -> DataFrame:
    """Return the request messages that `parsed_requests` drops, unchanged."""
    is_parseable = has_valid_timestamp() & is_access_line(
        strip(payload_text(F.col("payload")))
    )
    return messages.filter(in_series(REQUESTS) & ~is_parseable.eqNullSafe(True))


def parsed_responses(messages: DataFrame) -> DataFrame:
    """Parse response messages, adding the application log fields and `is_failure`."""
    line = F.col("line_text")
    responses = _timestamped_lines(messages, RESPONSES).filter(is_app_line(line))
    return responses.withColumns(_response_columns(line))


def requests_with_status(messages: DataFrame, statuses: range) -> DataFrame:
    """Return the parsed requests with a status code in a range, such as `SERVER_ERRORS`."""
    requests = parsed_requests(
        _prefilter_by_substring(messages, _status_markers(statuses))
    )
    return requests.filter(F.col("status_code").between(statuses[0], statuses[-1]))


def parsed_failures(messages: DataFrame) -> DataFrame:
    """Return the parsed responses that are failures."""
    return parsed_responses(_prefilter_by_substring(messages, _FAILURE_MARKERS)).filter(
        "is_failure"
    )


def prefilter_error_candidates(messages: DataFrame) -> DataFrame:
    """Select possible server errors and failures in a single scan, without fully parsing them.

    True matches get the same `site` and `page` as they would from a full parse.
    """
    line = F.col("line_text")
    is_request = in_series(REQUESTS)
    has_error_marker = _contains_any(_status_markers(SERVER_ERRORS))
    has_failure_marker = _contains_any(_FAILURE_MARKERS)
    candidates = messages.filter(
        F.when(is_request, has_error_marker).otherwise(has_failure_marker)
    )
    page = F.when(is_request, extract_access_fields(line)["page"]).otherwise(
        extract_app_fields(line)["page"]
    )
    return _timestamped_lines(candidates, REQUESTS, RESPONSES).withColumn("page", page)


def parsed_traffic(messages: DataFrame) -> DataFrame:
    """Parse requests and responses in a single scan, distinguished by `is_request`.

    Both have a `page`. Request-only columns are null for responses, and vice versa.
    """
    line = F.col("line_text")
    is_request = F.col("is_request")
    traffic = (
        _timestamped_lines(messages, REQUESTS, RESPONSES)
        .withColumn("is_request", in_series(REQUESTS))
        .filter(F.when(is_request, is_access_line(line)).otherwise(is_app_line(line)))
        .withColumns(
            {"access": F.when(is_request, line), "app": F.when(~is_request, line)}
        )
    )
    request_cols = _request_columns(F.col("access"))
    response_cols = _response_columns(F.col("app"))
    page = F.when(is_request, request_cols["page"]).otherwise(response_cols["page"])
    return traffic.withColumns({**request_cols, **response_cols, "page": page}).drop(
        "access", "app"
    )


def traffic_counts() -> list[Column]:
    """Return `parsed_traffic` aggregates: `requests`, `server_errors`, `responses`, `failures`."""
    return [
        F.count_if("is_request").alias("requests"),
        F.count_if("is_server_error").alias("server_errors"),
        F.count_if(~F.col("is_request")).alias("responses"),
        F.count_if("is_failure").alias("failures"),
    ]


def total_bytes() -> Column:
    """Sum the `bytes_sent` of requests as `total_bytes`, treating nulls as 0."""
    return F.sum(F.coalesce("bytes_sent", F.lit(0))).alias("total_bytes")


def _status_markers(statuses: range) -> list[str]:
    prefix_length = 3 if len(statuses) == 1 else 1
    return sorted({'" ' + f"{status:03}"[:prefix_length] for status in statuses})


def _prefilter_by_substring(messages: DataFrame, substrings: list[str]) -> DataFrame:
    """Drop most messages with a substring search on the raw payload, far cheaper than parsing."""
    return messages.filter(_contains_any(substrings))


def _contains_any(substrings: list[str]) -> Column:
    raw_payload = F.col("payload").cast("string")
    return reduce(or_, map(raw_payload.contains, substrings))


def _timestamped_lines(messages: DataFrame, *series: str) -> DataFrame:
    valid_messages = messages.filter(in_series(*series) & has_valid_timestamp())
    lines = valid_messages.withColumn(
        "line_text", evaluate_once(strip(payload_text(F.col("payload"))))
    )
    return with_message_dimensions(lines)


def _request_columns(line: Column) -> dict[str, Column]:
    fields = extract_access_fields(line)
    return {**fields, "is_server_error": fields["status_code"] >= SERVER_ERRORS.start}


def _response_columns(line: Column) -> dict[str, Column]:
    fields = extract_app_fields(line)
    return {**fields, "is_failure": is_failure(fields["log_level"])}

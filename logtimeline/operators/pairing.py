"""Pair requests and responses one to one in FIFO order.

A gap longer than the tolerance empties a page's queue. Most bursts between such gaps have one or
two distinct timestamps and are paired in closed form. The rest are contended.

In a contended burst each pairing depends on all earlier ones, but sending a hot page to a single
task would cause skew. Time is therefore split into blocks, and each block also receives the
requests within the tolerance before its start. The only state it then needs is the carryover: how
many of those requests were already matched. A block's outgoing carryover is a clamped shift of its
incoming carryover,

    carryover_out = min(max(carryover_in + shift, low), high)

because each queue update has this form, and such functions are closed under composition. A first
pass computes the three terms of all blocks in parallel, a short prefix scan chains them, and a
second parallel pass emits the pairs. The result is identical to that of one sequential queue.
"""

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtimeline.functions.clock import MINUTE, bucket_number, to_micros
from logtimeline.operators.matching import RESPONSE_TOLERANCE
from logtimeline.operators.row_streams import map_row_stream
from logtimeline.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_KEY = ("site", "page", "block_us")
_STEP_COLUMNS = (*_BLOCK_KEY, "stamp_us", "requests", "responses")
_BLOCK_SCHEMA = "site string, page string, block_us bigint"


def pair_delays(
    event_counts: DataFrame,
    tolerance: timedelta = RESPONSE_TOLERANCE,
    block: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count the `pairs` by `site`, `page` and `delay_us`; a delay may have several rows.

    `event_counts` has the numbers of `requests` and `responses` per site, page and `stamp_us`. Each
    request is paired with the earliest unmatched response within the tolerance.
    """
    if block <= tolerance:
        raise ValueError("A block must be longer than the tolerance")
    classified = materialize(
        _with_simple_pairs(event_counts, to_micros(tolerance), block)
    )
    simple_pairs = classified.select("site", "page", F.inline("simple_pairs")).filter(
        "pairs > 0"
    )
    contended = classified.filter(F.col("simple_pairs").isNull())
    return simple_pairs.union(_pair_fifo(contended, tolerance, block))


def _with_simple_pairs(
    event_counts: DataFrame, reach: int, block: timedelta
) -> DataFrame:
    """Add the `simple_pairs` ending at each timestamp, or null in a burst of three or more."""
    timestamp_us = F.col("stamp_us")
    window = Window.partitionBy("block_no", "site", "page").orderBy(timestamp_us)
    # Each row needs two neighbours on either side, so blocks overlap by twice the tolerance.
    block_numbers = F.sequence(
        *(bucket_number(timestamp_us + sign * 2 * reach, block) for sign in (-1, 1))
    )

    def get_at_offset(value: Column, offset: int) -> Column:
        return F.lead(value, offset).over(window) if offset else value

    def is_gap_within_tolerance(offset: int) -> Column:
        gap_us = get_at_offset(timestamp_us, offset + 1) - get_at_offset(
            timestamp_us, offset
        )
        return F.coalesce(gap_us <= reach, F.lit(False))

    is_contended = F.greatest(
        *(
            is_gap_within_tolerance(offset) & is_gap_within_tolerance(offset + 1)
            for offset in (-2, -1, 0)
        )
    )
    backlog = F.when(
        is_gap_within_tolerance(-1),
        get_at_offset(F.col("requests") - F.col("responses"), -1),
    )
    delayed_pairs = F.least(F.greatest(backlog, F.lit(0)), "responses")
    immediate_pairs = F.least("requests", F.col("responses") - delayed_pairs)
    pairs = F.array(
        F.struct(
            (timestamp_us - get_at_offset(timestamp_us, -1)).alias("delay_us"),
            delayed_pairs.alias("pairs"),
        ),
        F.struct(F.lit(0).alias("delay_us"), immediate_pairs.alias("pairs")),
    )
    return (
        event_counts.select("site", "page", "stamp_us", "requests", "responses")
        .withColumn("block_no", F.explode(block_numbers))
        .withColumn("simple_pairs", F.when(~is_contended, pairs))
        .filter(F.col("block_no") == bucket_number(timestamp_us, block))
    )


def _pair_fifo(
    event_counts: DataFrame, tolerance: timedelta, block: timedelta
) -> DataFrame:
    block_length_us = to_micros(block)
    tolerance_us = to_micros(tolerance)
    timestamp_us = F.col("stamp_us")
    deadline_us = F.when(F.col("requests") > 0, timestamp_us + tolerance_us).otherwise(
        timestamp_us
    )
    block_numbers = F.sequence(
        bucket_number(timestamp_us, block), bucket_number(deadline_us, block)
    )
    steps = (
        event_counts.withColumn("block_no", F.explode(block_numbers))
        .withColumn("block_us", F.col("block_no") * block_length_us)
        .withColumn(
            "responses",
            F.when(timestamp_us < F.col("block_us"), 0).otherwise(F.col("responses")),
        )
        .select(*_STEP_COLUMNS)
    )

    terms = map_row_stream(
        _repartition_and_sort(steps),
        partial(_compute_carryover_terms, length=block_length_us, reach=tolerance_us),
        f"{_BLOCK_SCHEMA}, shift bigint, low bigint, high bigint",
    )
    carryovers = map_row_stream(
        terms.repartition("site", "page").sortWithinPartitions(*_BLOCK_KEY),
        partial(_propagate_carryovers, length=block_length_us),
        f"{_BLOCK_SCHEMA}, stamp_us bigint, requests bigint, responses bigint",
    )
    return map_row_stream(
        _repartition_and_sort(steps.unionByName(carryovers)),
        partial(_make_pairs, reach=tolerance_us),
        "site string, page string, delay_us bigint, pairs bigint",
    )


def _repartition_and_sort(steps: DataFrame) -> DataFrame:
    return steps.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, "stamp_us", "responses"
    )


def _serve(
    queue: deque, timestamp_us: int, requests: int, responses: int, reach: int
) -> list[tuple[int, int]]:
    """Advance a queue of [timestamp, count] to `timestamp_us`; return (delay, pairs) matches."""
    while queue and queue[0][0] < timestamp_us - reach:
        queue.popleft()
    if requests:
        queue.append([timestamp_us, requests])
    matches = []
    while responses and queue:
        oldest = queue[0]
        pair_count = min(oldest[1], responses)
        matches.append((timestamp_us - oldest[0], pair_count))
        responses -= pair_count
        oldest[1] -= pair_count
        if not oldest[1]:
            queue.popleft()
    return matches


def _compute_carryover_terms(
    steps: Iterable[tuple], length: int, reach: int
) -> Iterator[tuple]:
    """Compute the shift, low and high terms of each block's carryover function.

    Each block is simulated twice: with none, and with all, of the requests from before its start
    already matched.
    """
    for (site, page, block_start_us), block_rows in groupby(steps, itemgetter(0, 1, 2)):
        overlap_start_us = block_start_us + length - reach
        none_matched_queue, all_matched_queue = deque(), deque()
        overlap_requests = backlog = 0
        for *_, timestamp_us, requests, responses in block_rows:
            _serve(none_matched_queue, timestamp_us, requests, responses, reach)
            if timestamp_us >= block_start_us:
                _serve(all_matched_queue, timestamp_us, requests, responses, reach)
            if timestamp_us >= overlap_start_us:
                overlap_requests += requests
            backlog += requests - responses
        if overlap_requests:
            low, high = (
                overlap_requests
                - sum(
                    count
                    for timestamp_us, count in queue
                    if timestamp_us >= overlap_start_us
                )
                for queue in (none_matched_queue, all_matched_queue)
            )
            yield site, page, block_start_us, overlap_requests - backlog, low, high


def _propagate_carryovers(terms: Iterable[tuple], length: int) -> Iterator[tuple]:
    """Emit each block's carryover as that many synthetic responses just before the next block."""
    next_block_key, carryover = None, 0
    for site, page, block_start_us, shift, low, high in terms:
        if (site, page, block_start_us) != next_block_key:
            carryover = 0
        carryover = min(max(carryover + shift, low), high)
        next_block_key = (site, page, block_start_us + length)
        yield *next_block_key, block_start_us + length - 1, 0, carryover


def _make_pairs(steps: Iterable[tuple], reach: int) -> Iterator[tuple]:
    for (site, page, block_start_us), block_rows in groupby(steps, itemgetter(0, 1, 2)):
        queue = deque()
        for *_, timestamp_us, requests, responses in block_rows:
            matches = _serve(queue, timestamp_us, requests, responses, reach)
            if timestamp_us >= block_start_us:
                for delay_us, pair_count in matches:
                    yield site, page, delay_us, pair_count

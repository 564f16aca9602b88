"""Look up predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from logtimeline.queries import (
    files,
    ingestion,
    learning,
    records,
    streams,
    timelines,
    topics,
    traffic,
)

_MODULES = (timelines, ingestion, files, records, topics, traffic, streams, learning)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

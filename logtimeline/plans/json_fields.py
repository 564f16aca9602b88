"""Flatten JSON messages into a table of fields, without a predefined schema."""

import json
import re
import sys
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.functions.messages import payload_text
from logtimeline.functions.text import WHITE_SPACE, strip
from logtimeline.operators.row_streams import map_row_stream
from logtimeline.sources.tables import ValidatedTable
from logtimeline.sources.topic_store import MESSAGE_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, field_path string, json_type string, "
    "text_value string, number_value double, payload binary, reason string"
)
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")


def load_json_fields(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite a validated table with one row per scalar value in each JSON object message.

    `field_path` is the value's JSON Pointer. For duplicate keys, the last value is kept. Messages
    that start with a brace but are not valid RFC 8259 objects are rejected with their payload.
    Parsing runs in Python, as Spark's readers are too lenient and cannot flatten arbitrary nesting.
    """
    payload = F.col("payload")
    candidates = messages.filter(
        payload.cast("string").contains("{")
        & strip(payload_text(payload)).startswith("{")
    )
    table = ValidatedTable(messages.sparkSession, path)
    table.replace(
        map_row_stream(
            candidates.select(*MESSAGE_KEY, payload), _field_rows, _FIELDS_SCHEMA
        )
    )
    return table.accepted().drop("payload")


def _field_rows(messages: Iterable[tuple]) -> Iterator[tuple]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    for *key, payload in messages:
        try:
            record = decoder.decode(payload.decode().strip(WHITE_SPACE))
        except (ValueError, RecursionError) as error:
            yield *key, None, None, None, None, payload, str(error)
        else:
            for pointer, value in _flatten_json(record):
                yield *key, _replace_surrogates(pointer), *_to_typed_value(
                    value
                ), None, None


def _flatten_json(record: dict) -> Iterator[tuple[str, object]]:
    stack = [("", record)]
    while stack:
        pointer, value = stack.pop()
        if isinstance(value, dict):
            segments = (key.replace("~", "~0").replace("/", "~1") for key in value)
            stack += (
                (f"{pointer}/{segment}", child)
                for segment, child in zip(segments, value.values())
            )
        elif isinstance(value, list):
            stack += (
                (f"{pointer}/{index}", child) for index, child in enumerate(value)
            )
        else:
            yield pointer, value


def _to_typed_value(value: object) -> tuple[str, str | None, float | None]:
    match value:
        case str():
            return "string", _replace_surrogates(value), None
        case bool():
            return "boolean", json.dumps(value), None
        case float():
            return "number", None, value
    return "null", None, None


def _replace_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON can escape but UTF-8 cannot encode, with U+FFFD."""
    return _SURROGATE_PATTERN.sub("\ufffd", text)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON number")

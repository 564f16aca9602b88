"""Serialize records as canonical JSON so that equal records produce byte-identical payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Splits JSON text into escape sequences, runs of other printable ASCII, and runs of anything else.
_JSON_FRAGMENT_PATTERN = r"\\u[0-9A-F]{4}|\\.|[ -\[\]-~]+|[^ -~]+"


def to_json_payload(record: Column, record_type: DataType) -> Column:
    """Serialize a record as compact ASCII JSON with recursively sorted keys and explicit nulls."""
    json_text = F.to_json(
        _sort_keys(record, record_type), {"ignoreNullFields": "false"}
    )
    fragments = F.regexp_extract_all(json_text, F.lit(_JSON_FRAGMENT_PATTERN), 0)
    return F.array_join(F.transform(fragments, _escape_non_ascii), "")


def _sort_keys(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _sort_keys(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(value, lambda item: _sort_keys(item, data_type.elementType))
    if isinstance(data_type, MapType):
        keys = F.sort_array(F.map_keys(value))
        values = F.transform(
            keys, lambda key: _sort_keys(value[key], data_type.valueType)
        )
        return F.map_from_arrays(keys, values)
    return value


def _escape_non_ascii(piece: Column) -> Column:
    # Spark escapes control characters with uppercase hex and leaves non-ASCII text unescaped.
    utf16_hex = F.lower(F.hex(F.encode(piece, "UTF-16BE")))
    return (
        F.when(piece.startswith("\\u"), F.lower(piece))
        .when(piece >= "\x7f", F.regexp_replace(utf16_hex, "....", r"\\u$0"))
        .otherwise(piece)
    )

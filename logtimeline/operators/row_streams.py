"""Sequential per-partition transforms, for logic that built-in operators cannot express."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def map_row_stream(
    df: DataFrame, transform: Callable[[Iterable[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function that consumes and yields row tuples to each partition.

    Rows are transferred in Arrow batches. A task holds one input and one output batch at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_list(column: pa.Array) -> list:
        # Converting via NumPy is many times faster, but would turn nulls into NaN.
        return (
            column.to_pylist() if column.null_count else column.to_numpy(False).tolist()
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*map(to_list, batch.columns))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)

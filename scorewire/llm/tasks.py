"""Helpers for running NumPy code over text columns in Spark tasks, one chunk at a time.

Each chunk holds about 2 MiB of text, or one longer document, to bound worker memory.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.types import StructType

from scorewire.llm.arrays import to_struct_array
from scorewire.llm.documents import unique_column_name

CHUNK_BYTES = 2**21
_MIN_ROW_BYTES = 2**10

Columns = Mapping[str, np.ndarray | pa.Array]
T = TypeVar("T")


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).cast("binary").alias(column)


def iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split columns into chunks, sized by the first column, which must hold texts or lists."""
    is_list = pa.types.is_list(columns[0].type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(columns[0])
    row_sizes = np.maximum(lengths.fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(row_sizes)]):
        yield [column[start:stop] for column in columns]


def iter_batch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Yield chunks from the record batches that `mapInArrow` passes to a task."""
    for batch in batches:
        yield from iter_chunks(batch.columns)


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to chunks of the input columns.

    All other columns stay in the JVM, regardless of their names and types.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.flatten()):
                yield to_struct_array(**compute(*chunk))

    output_schema = StructType.fromDDL(schema)
    result_col = unique_column_name(df, *output_schema.names)
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its output.
    compute_udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


class BroadcastObject(Generic[T]):
    """A bounded-size object that is broadcast once and lazily deserialized once per task."""

    def __init__(self, spark: SparkSession, value: T):
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value: T | None = None

    def get(self) -> T:
        if self._value is None:
            self._value = cloudpickle.loads(self._packed.value)
        return self._value

"""Batch and streaming I/O for directories of text or Parquet files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from scorewire.storage.files import Location

_BYTE_ORDER_MARK = "\ufeff"
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

# By default Spark skips a new file that is a week older than the newest one it has seen, so a late
# copy or clock skew would drop files. This value effectively disables the age limit, at the cost
# of Spark tracking the path of every file that a stream has read.
_MAX_FILE_AGE = f"{100_000 * 365}d"


def _build_stream_options(max_batch_bytes: int | None) -> dict[str, str]:
    options = {"maxFileAge": _MAX_FILE_AGE}
    if max_batch_bytes is not None:
        options["maxBytesPerTrigger"] = str(max_batch_bytes)
    return options


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a text file, directory or glob into the `value` column."""
    return spark.read.text(path)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the `schema` columns of a Parquet file or directory, regardless of partitioning."""
    struct_type = StructType.fromDDL(schema)
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def write_lines(df: DataFrame, column: str, output_dir: str) -> None:
    """Write a column of lines as text files that round-trip through this module's readers."""
    # Readers strip a BOM at the start of a file, so double it there if it is part of the data.
    line = col(column)
    first_row_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    is_first_line = monotonically_increasing_id() == first_row_id
    escaped_line = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK),
        concat(lit(_BYTE_ORDER_MARK), line),
    ).otherwise(line)
    df.select(escaped_line).write.option("maxRecordsPerFile", 0).text(output_dir)


def read_lines_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of existing and newly arriving text files in a directory."""
    return spark.readStream.options(**_build_stream_options(max_batch_bytes)).text(
        input_dir, recursiveFileLookup=True
    )


def read_server_lines_stream(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Like `read_lines_stream`, adding `server_name` from `server_name=NAME` partition paths."""
    reader = spark.readStream.schema("value string, server_name string")
    return reader.options(**_build_stream_options(max_batch_bytes)).text(input_dir)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the rows of a Parquet directory or a single Parquet file."""
    if Location(spark, path).is_file():
        # File streams accept only directories and globs, so build a glob matching just this file.
        escaped_prefix = _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path[:-1])
        path = f"{escaped_prefix}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        **_build_stream_options(max_batch_bytes)
    )
    return reader.parquet(path, recursiveFileLookup=True)

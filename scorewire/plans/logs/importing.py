"""Ingest a directory of log files as the archive's table of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    xxhash64,
)

from scorewire.operators.timeline import RunningTotal, scan_in_order


def read_numbered_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read the lines of all files under `log_dir` into the `app_log` schema.

    A file's `server_name` is the name of its parent directory, without any `server_name=` prefix.
    Lines are numbered from the start of each file, even when a large file is split across tasks.
    """
    file_path = col("_metadata.file_path")
    lines = spark.read.text(log_dir, recursiveFileLookup=True).select(
        xxhash64(file_path).alias("file_id"),
        col("value").alias("line_text"),
        regexp_extract(file_path, "/(?:server_name=)?([^/]*)/[^/]*$", 1).alias(
            "server_name"
        ),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_lines = scan_in_order(
        lines, ["file_id"], ["block_start", "read_order"], line_no=RunningTotal(lit(1))
    )
    return numbered_lines.select(
        "file_id", "line_no", "line_text", "server_name", "landed_at"
    )

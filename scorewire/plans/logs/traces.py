"""Reassemble multiline error records from log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
)

from scorewire.operators.timeline import LastNonNull, scan_in_order
from scorewire.sources.archive import APP_LOG, LINE_ID_COLUMNS

# The marker that identifies an error record, and the prefixes that identify continuation lines.
ERROR_MARKER = "SEVERE: "
FRAME_PREFIX = "\t"
CAUSE_PREFIX = "Caused by: "


def extract_error_traces(log_df: DataFrame) -> DataFrame:
    """Return one row per error record, with its lines concatenated and last cause as `root_cause`.

    A continuation line belongs to the nearest preceding non-continuation line in its file, so
    continuations at the start of a file are dropped. Only the text of error and continuation lines
    is shuffled, and each `collect_list` holds only the lines of a single output record.
    """
    line = col("line_text")
    is_continuation = line.startswith(FRAME_PREFIX) | line.startswith(CAUSE_PREFIX)
    flagged_lines = log_df.select(
        "file_id",
        "line_no",
        is_continuation.alias("continues"),
        when(is_continuation | line.contains(ERROR_MARKER), line).alias("line_text"),
    )
    is_record_start = ~col("continues")
    lines_with_record_start = scan_in_order(
        flagged_lines,
        ["file_id"],
        ["line_no"],
        row_id=LINE_ID_COLUMNS,
        first_line_no=LastNonNull(when(is_record_start, col("line_no"))),
        last_error_no=LastNonNull(
            when(is_record_start & line.isNotNull(), col("line_no"))
        ),
    )
    error_records = (
        lines_with_record_start.filter(col("first_line_no") == col("last_error_no"))
        .groupBy("file_id", "first_line_no")
        .agg(sort_array(collect_list(struct("line_no", "line_text"))).alias("lines"))
    )
    record_lines = col("lines.line_text")
    causes = F.filter(record_lines, lambda text: text.startswith(CAUSE_PREFIX))
    last_cause = try_element_at(causes, lit(-1))
    return error_records.select(
        "file_id",
        col("first_line_no").alias("line_no"),
        size(record_lines).cast("bigint").alias("line_count"),
        array_join(record_lines, "\n").alias("record_text"),
        substr(last_cause, lit(len(CAUSE_PREFIX) + 1)).alias("root_cause"),
    )


def log_error_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble stack traces so that errors can be counted by root cause.

    Returns one row per record whose first line contains 'SEVERE: ', with that line's position, the
    `line_count`, the full `record_text`, and the text after the last 'Caused by: ' as
    `root_cause`.
    """
    return extract_error_traces(APP_LOG.read(spark, data_dir))

"""Split plain text files into lines and count keyword matches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, posexplode

from scorewire.functions.text import split_lines
from scorewire.operators.rows import filter_contains
from scorewire.sources.archive import TEXT_FILES

DEFAULT_KEYWORDS = ("a", "b")


def split_into_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode each `file_text` into one row per line: `file_id`, 1-based `line_no` and `value`."""
    lines = files.select(
        "file_id", posexplode(split_lines(col("file_text"))).alias("index", "value")
    )
    return lines.select(
        "file_id", (col("index").cast("bigint") + 1).alias("line_no"), "value"
    )


def count_keywords(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Count the lines whose `value` contains each keyword, as one row of `num_<keyword>` columns.

    All keywords are counted in a single pass, so the input does not need to be cached.
    """
    count_exprs = (
        count_if(col("value").contains(keyword)).alias(f"num_{keyword}")
        for keyword in keywords
    )
    return lines.agg(*count_exprs)


def text_scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split whole text files into lines that can be queried and traced to their source position.

    Returns one row per line: `file_id`, 1-based `line_no`, and `value` without the line terminator.
    Empty lines are kept, and an empty file produces no rows.
    """
    return split_into_numbered_lines(TEXT_FILES.read(spark, data_dir))


def line_contains(spark: SparkSession, data_dir: str, keyword: str = "b") -> DataFrame:
    """List the lines that contribute to a keyword count.

    Returns the rows of `text_scan_lines` whose `value` contains the keyword (case-sensitive).
    """
    return filter_contains(text_scan_lines(spark, data_dir), "value", keyword)


def keyword_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines containing 'a' and those containing 'b', as a smoke test for a new cluster.

    Returns a single row with `num_a` and `num_b`. A line counts once for each keyword it contains.
    """
    return count_keywords(text_scan_lines(spark, data_dir), DEFAULT_KEYWORDS)

"""Search logs for literal strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    flatten,
    lit,
    map_from_arrays,
    sequence,
    substr,
    transform,
    xxhash64,
    zeroifnull,
)

from scorewire.operators.joins import lookup_join
from scorewire.operators.rows import filter_contains, drop_nulls
from scorewire.settings import INLINE_TERMS
from scorewire.sources.archive import APP_LOG, LINE_ID_COLUMNS, SEARCH_TERMS

_PREFIX_BYTE_LENGTHS = (1, 2, 4, 8)


def search_with_context(log_df: DataFrame, literal: str, context: int) -> DataFrame:
    """Return lines within `context` lines of a match in the same file, with an `is_match` flag."""
    context_range = sequence(col("line_no") - context, col("line_no") + context)
    context_line_ids = (
        filter_contains(log_df, "line_text", literal)
        .select("file_id", explode(context_range).alias("line_no"))
        .distinct()
    )
    return lookup_join(
        log_df, context_line_ids, LINE_ID_COLUMNS, LINE_ID_COLUMNS, "left_semi"
    ).select(
        *LINE_ID_COLUMNS,
        "line_text",
        col("line_text").contains(literal).alias("is_match")
    )


def log_grep_context(
    spark: SparkSession,
    data_dir: str,
    literal: str = "WARNING: Risk for customer",
    context: int = 2,
) -> DataFrame:
    """Search the logs like `grep -F -C`, to see what happened around a message.

    Returns one row per line within `context` line numbers of a match in the same file, with no
    duplicates where context ranges overlap. `is_match` flags the lines that contain the literal.
    """
    return search_with_context(APP_LOG.read(spark, data_dir), literal, context)


def count_terms(log_df: DataFrame, terms: DataFrame) -> DataFrame:
    """For each row of `terms`, count the lines and distinct files that contain its literal `term`.

    An empty term matches every line and a null term matches none. The log is scanned once.
    """
    max_inline_terms = INLINE_TERMS.of(log_df.sparkSession)
    distinct_terms = drop_nulls(terms, "term").select("term").distinct()
    collected_terms = [row.term for row in distinct_terms.take(max_inline_terms + 1)]
    if 0 < len(collected_terms) <= max_inline_terms:
        per_file_counts = _count_matches_by_scan(log_df, collected_terms)
    else:
        per_file_counts = _count_matches_by_join(log_df, distinct_terms)
    term_counts = per_file_counts.groupBy("term").agg(
        F.sum("lines").alias("lines"), count("*").alias("files")
    )
    return terms.join(term_counts, "term", "left").select(
        "term_id",
        "term",
        zeroifnull("lines").alias("line_count"),
        zeroifnull("files").alias("file_count"),
    )


def _count_matches_by_scan(log_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count matching `lines` per `term` and file, using one aggregate per term of a short list."""
    count_exprs = [count_if(col("line_text").contains(term)) for term in terms]
    counts_by_term = map_from_arrays(lit(list(terms)), array(*count_exprs))
    return (
        log_df.groupBy("file_id")
        .agg(counts_by_term.alias("hits"))
        .select(explode("hits").alias("term", "lines"))
        .filter(col("lines") > 0)
    )


def _count_matches_by_join(log_df: DataFrame, terms: DataFrame) -> DataFrame:
    """Count matching `lines` per `term` and file, using a join that scales to any number of terms.

    The join key (`anchor`) is a hash of each term's byte prefix, matched against hashes of each
    line's byte n-grams. Candidate pairs are then verified with a full substring match.
    """
    term_bytes = col("term").cast("binary")
    line_bytes = col("line_text").cast("binary")
    candidate_lengths = F.filter(
        lit([0, *_PREFIX_BYTE_LENGTHS]), lambda length: length <= F.length(term_bytes)
    )
    term_prefixes = terms.withColumn(
        "anchor", substr(term_bytes, lit(1), array_max(candidate_lengths))
    )
    prefix_lengths = [
        row[0] for row in term_prefixes.select(F.length("anchor")).distinct().collect()
    ]

    start_positions = sequence(lit(1), F.length("bytes") + 1)
    ngrams = transform(
        lit(prefix_lengths).cast("array<int>"),
        lambda length: transform(
            start_positions, lambda start: substr("bytes", start, length)
        ),
    )
    ngram_hashes = array_distinct(
        transform(flatten(ngrams), lambda ngram: xxhash64(ngram))
    )
    return (
        log_df.withColumn("bytes", line_bytes)
        .select("file_id", "line_text", explode(ngram_hashes).alias("anchor"))
        .join(term_prefixes.withColumn("anchor", xxhash64("anchor")), "anchor")
        .filter(col("line_text").contains(col("term")))
        .groupBy("term", "file_id")
        .agg(count("*").alias("lines"))
    )


def log_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log lines and files that contain each term of the manually maintained watchlist.

    Returns one row per watchlist entry, with its `line_count` and `file_count`. Terms are
    case-sensitive literals, not patterns. Terms with no matches get zero counts.
    """
    return count_terms(
        APP_LOG.read(spark, data_dir), SEARCH_TERMS.read(spark, data_dir)
    )

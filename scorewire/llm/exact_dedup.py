"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition becomes one run of digests. Each round shuffles and merges the runs whose ids
differ only in their last digit, as in a binomial tree of radix `fan_in`. Merged runs stay
partitioned by digest across all tasks, so the root is not a bottleneck, and each merge receives a
text's entries from at most `fan_in` runs regardless of its duplicate count. Texts are never
shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from scorewire.llm.documents import ASCII_WHITESPACE, doc_key, filter_by_verdicts
from scorewire.operators.joins import salted_join
from scorewire.storage.scratch import materialize

FAN_IN = 16

# Guard against digest collisions by also requiring the text length and a second hash to match.
_VERIFIED_DIGEST = ("digest", "length", "check")


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Returns one row per input row with its `doc_id`, the `keep_id` of the retained row, the
    `group_size`, a `kept` flag, the `text_sha256` of the text without whitespace, and `doc_key`.

    The row with the most code points is retained, with ties broken by the smallest `doc_id`, nulls
    last. Null, empty and blank texts form one group. Identical rows are all counted, and exactly
    one row per group is kept. Texts are hashed in full regardless of length. Other columns are
    ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    entries = materialize(_entries(docs))
    duplicate_groups = merge_sorted_runs(entries, fan_in).filter(col("group_size") > 1)
    joined = salted_join(entries, duplicate_groups, _VERIFIED_DIGEST, ["rank"], "left")
    survivor = coalesce("keeper", "rank")
    return joined.select(
        col("rank.doc_key.doc_id").alias("doc_id"),
        survivor["doc_key"]["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (survivor["row_no"] == col("rank.row_no")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        col("rank.doc_key").alias("doc_key"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all input columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, fan_in))


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def _entries(docs: DataFrame) -> DataFrame:
    """Compute each row's digest, `run` and `rank`. The lowest rank in a group is retained."""
    text = coalesce("text", lit(""))
    rank = struct(
        (-length(text)).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        doc_key().alias("doc_key"),
        monotonically_increasing_id().alias("row_no"),
    )
    return docs.select(
        _remove_whitespace(text).alias("bare"), rank.alias("rank")
    ).select(
        spark_partition_id().alias("run"),
        unhex(sha2("bare", 256)).alias("digest"),
        octet_length("bare").alias("length"),
        xxhash64("bare").alias("check"),
        "rank",
    )


def merge_sorted_runs(entries: DataFrame, fan_in: int) -> DataFrame:
    """Merge materialized entries into one per text, with `group_size` and minimum rank `keeper`.

    Taking the minimum of a struct makes each round a sort-based aggregate: every task sorts its
    partition and merges adjacent rows with equal keys, both before and after the shuffle.
    """
    max_run_id = entries.agg(F.max("run")).first()[0] or 0
    runs = entries.select(
        "run",
        *_VERIFIED_DIGEST,
        col("rank").alias("keeper"),
        lit(1).alias("group_size")
    )
    while True:
        runs = runs.groupBy(
            *_VERIFIED_DIGEST, floor(col("run") / fan_in).alias("run")
        ).agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
        max_run_id //= fan_in
        if not max_run_id:
            return runs.drop("run")

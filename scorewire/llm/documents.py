"""Helpers for identifying documents and applying keep/drop verdicts by document key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, crc32, struct, xxhash64

from scorewire.storage.scratch import materialize

# The characters that separate words.
ASCII_WHITESPACE = " \t\n\v\f\r"


def doc_key() -> Column:
    """Return a composite key that identifies a document even if `doc_id` is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing `doc_id`, for holdout splits. Null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is not in `df.columns` or `reserved`."""
    return "_" * (1 + max(map(len, [*df.columns, *reserved])))


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked `kept`, given one verdict with a `doc_key` per input row.

    Rows with the same `doc_id` and `text` are the same document and are deduplicated to one row.
    """
    dropped_or_duplicated = materialize(
        verdicts.groupBy("doc_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )

    def join_on_doc_key(right: DataFrame, how: str) -> DataFrame:
        key_col = unique_column_name(docs)
        # Use a shuffle hash join to avoid sorting the texts.
        keys = right.select(col("doc_key").alias(key_col)).hint("shuffle_hash")
        return docs.join(keys, doc_key() == col(key_col), how)

    unique_docs = join_on_doc_key(dropped_or_duplicated, "left_anti")
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_doc_key(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )

"""Sharding by extendible hashing, using only built-in Spark functions.

A bucket holds the documents that share a hash prefix. Only buckets over the byte limit are split,
on the next bit, so adding documents never moves documents in other shards. See Fagin et al.,
"Extendible Hashing" (1979).

A document's *path* is a 1 followed by its hash bits, and a *bucket* is a path prefix interpreted
as an integer. A bucket's parent is therefore `bucket >> 1`.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    overlay,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from scorewire.operators.joins import lookup_join
from scorewire.storage.scratch import materialize, materialize_result

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
_ID_BYTES = 8

# Extra bits examined per pass beyond what a uniform split needs, so one pass nearly always suffices.
_SPARE_BITS = 4


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's `shard`, the shard's `depth` in bits, and the document size `doc_bytes`.

    Document size is the UTF-8 length of the text plus 8 bytes, even if the text is null or empty.
    No shard exceeds `max_bytes`, except that an oversized document gets its own shard. Shards are
    named `s` followed by their hash prefix. The hash covers `doc_id` and `text`, either of which
    may be null. Duplicate rows have the same hash; if together they exceed the limit, they go to
    overflow shards with a `-<partition>-<page>` suffix. Empty input produces no shards.
    """
    directory = build_shard_directory(docs, max_bytes)
    slots, slot_depth = _slots(directory)
    hashed_docs = docs.drop("shard", "depth", "doc_bytes").select(
        struct("*").alias("doc"), *_hash_path_and_size()
    )
    assigned = (
        lookup_join(
            hashed_docs.withColumn("slot", _bucket_at_depth(slot_depth)),
            slots,
            ["slot"],
            ["path"],
        )
        .filter(_bucket_at_depth(col("depth")) == col("bucket"))
        .withColumn("shard", overlay(F.bin("bucket"), lit("s"), 1))
    )
    is_overflow = (col("bytes") > max_bytes) & (col("n_docs") > 1)
    if not directory.filter(is_overflow).isEmpty():
        overflow_docs = _assign_overflow_pages(assigned.filter(is_overflow), max_bytes)
        assigned = assigned.filter(~is_overflow).unionByName(overflow_docs)
    return assigned.select("doc.*", "shard", "depth", "doc_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under a new directory, and read the result back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return `bucket`, `depth`, `bytes`, `n_docs` and `largest_doc` for each non-empty bucket."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")

    def split_oversized_buckets() -> DataFrame:
        pending = materialize(docs.select(*_hash_path_and_size()))
        largest_bucket_bytes = pending.agg(F.sum("doc_bytes")).first()[0] or 0
        min_depth, leaf_dfs = 0, []
        while True:
            required_bits = math.ceil(
                math.log2(max(largest_bucket_bytes / max_bytes, 1))
            )
            max_depth = min(min_depth + required_bits + _SPARE_BITS, _HASH_BITS)
            buckets = materialize(
                _split_buckets(pending, min_depth, max_depth, max_bytes)
            )
            leaf_dfs.append(buckets.filter(~col("splits")).drop("splits"))
            oversized = buckets.filter("splits")
            largest_bucket_bytes = oversized.agg(F.max("bytes")).first()[0]
            if largest_bucket_bytes is None:
                return reduce(DataFrame.union, leaf_dfs)
            pending = materialize(
                pending.join(
                    oversized, _bucket_at_depth(max_depth) == col("bucket"), "semi"
                )
            )
            min_depth = max_depth + 1

    return materialize_result(docs.sparkSession, split_oversized_buckets)


def _hash_path_and_size() -> tuple[Column, Column]:
    hash_bits = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    doc_bytes = zeroifnull(octet_length("text")).cast("bigint") + _ID_BYTES
    return (hash_bits + 2**_HASH_BITS).alias("path"), doc_bytes.alias("doc_bytes")


def _shift_right(column: str, bits: Column | int) -> Column:
    return call_function("shiftright", col(column), lit(bits))


def _bucket_at_depth(depth: Column | int) -> Column:
    return _shift_right("path", _HASH_BITS - depth)


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Split from `min_depth` to `max_depth` in one pass. `splits` flags buckets to split further."""
    aggregations = (
        F.sum("bytes").alias("bytes"),
        F.sum("n_docs").alias("n_docs"),
        F.max("largest_doc").alias("largest_doc"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    doc_stats = df.select(
        _bucket_at_depth(max_depth).alias("bucket"),
        col("doc_bytes").alias("bytes"),
        lit(1).alias("n_docs"),
        col("doc_bytes").alias("largest_doc"),
        col("path").alias("low"),
        col("path").alias("high"),
    )
    bucket_stats = (
        doc_stats.groupBy("bucket")
        .agg(*aggregations)
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy(
            _shift_right("bucket", max_depth - col("depth")).alias("bucket"), "depth"
        )
        .agg(*aggregations)
    )

    def should_split(size: Column, min_path: Column, max_path: Column) -> Column:
        return (size > max_bytes) & (min_path != max_path)

    siblings = Window.partitionBy(shiftright("bucket", 1))
    parent_stats = (
        F.sum("bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    return (
        bucket_stats.withColumn(
            "exists", (col("depth") == 0) | should_split(*parent_stats)
        )
        .withColumn("splits", should_split(col("bytes"), col("low"), col("high")))
        .filter(col("exists") & (~col("splits") | (col("depth") == max_depth)))
        .select("bucket", "depth", "bytes", "n_docs", "largest_doc", "splits")
    )


def _slots(directory: DataFrame) -> tuple[DataFrame, int]:
    """Index the buckets by path prefix, and return the index and the prefix length in bits.

    A shallow bucket fills several slots. Buckets far deeper than the rest share a slot instead
    of doubling the index, so it has at most four slots per bucket.
    """
    n_buckets, max_depth = directory.agg(count("*"), F.max("depth")).first()
    slot_depth = min(max_depth or 0, n_buckets.bit_length() + 1)
    extra_bits = slot_depth - col("depth")
    n_slots = F.pow(2, greatest(extra_bits, lit(0))).cast("bigint")
    first_slot = _shift_right("bucket", greatest(-extra_bits, lit(0))) * n_slots
    return (
        directory.withColumn(
            "slot", explode(sequence(first_slot, first_slot + n_slots - 1))
        ),
        slot_depth,
    )


def _assign_overflow_pages(assigned: DataFrame, max_bytes: int) -> DataFrame:
    """Divide buckets that cannot be split by hash into overflow pages, per input partition."""
    materialized = materialize(assigned.withColumn("origin", spark_partition_id()))
    row_index = (
        row_number().over(Window.partitionBy("bucket", "origin").orderBy("path")) - 1
    )
    docs_per_page = greatest(floor(max_bytes / col("largest_doc")), lit(1))
    shard_name = concat_ws("-", "shard", "origin", floor(row_index / docs_per_page))
    return materialized.withColumn("shard", shard_name).drop("origin")

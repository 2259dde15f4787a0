"""Skew-resistant equi-joins that spread the rows of a hot key over many tasks."""

import math
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from scorewire.operators.rows import sample_rows
from scorewire.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from scorewire.storage.scratch import materialize, create_scratch_folder

# Maps the hash of each hot key to its number of salt buckets. Other keys are not split.
HotKeys = Mapping[int, int]

_SALT_BUCKETS_PER_PARTITION = 16
_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLE_COUNT = 8

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


def find_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    partitions: int | None = None,
) -> dict[int, int]:
    """Find the keys that would overload a shuffle partition, and a salt bucket count for each.

    A key is hot if it exceeds 1/16 of an average partition, so there are at most 16 per partition.
    Key frequencies are estimated from a sample. They affect only the load balance of a join, not
    its result.
    """
    total_buckets = (
        partitions or SHUFFLE_PARTITIONS.of(rows.sparkSession)
    ) * _SALT_BUCKETS_PER_PARTITION
    sampled_keys = sample_rows(rows, row_id, _SAMPLE_FRACTION).select(
        xxhash64(*on).alias("key")
    )
    counts = sampled_keys.rollup("key").count().filter(col("count") > _MIN_SAMPLE_COUNT)
    sample_counts = dict(counts.orderBy(desc("count"), "key").take(total_buckets + 1))
    rows_per_bucket = max(sample_counts.pop(None, 0) / total_buckets, _MIN_SAMPLE_COUNT)
    return {
        key: 2 ** math.ceil(math.log2(count / rows_per_bucket))
        for key, count in sample_counts.items()
        if count > rows_per_bucket
    }


def _num_salt_buckets(on: Sequence[str], hot_keys: HotKeys, min_buckets: int) -> Column:
    """Return the number of salt buckets for a row's key.

    Uses one hash set lookup per distinct bucket count, so long lists of hot keys cost no more.
    """
    keys_by_bucket_count = defaultdict(list)
    for key, num_buckets in hot_keys.items():
        keys_by_bucket_count[max(num_buckets, min_buckets)].append(f"{key}L")
    key_hash = "xxhash64({})".format(", ".join(f"`{name}`" for name in on))
    hot_key_cases = (
        when(expr(f"{key_hash} IN ({', '.join(keys)})"), num_buckets)
        for num_buckets, keys in keys_by_bucket_count.items()
    )
    return coalesce(*hot_key_cases, lit(min_buckets))


def salt_join_sides(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    hot_keys: HotKeys,
    salt_column: str,
    min_buckets: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt_column` to both sides of a join, for use as an additional join key.

    Each row of `skewed_df` is assigned to one of its key's salt buckets by hashing `row_id`, so
    task retries are deterministic. Each row of `replicated_df` is copied to all of its key's
    buckets, so every matching pair is still joined exactly once.
    """
    num_buckets = _num_salt_buckets(on, hot_keys, min_buckets)
    return (
        skewed_df.withColumn(salt_column, pmod(F.hash(*row_id), num_buckets)),
        replicated_df.withColumn(
            salt_column, explode(sequence(lit(0), num_buckets - 1))
        ),
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
    typical_facts: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join with the hot keys of `facts` salted.

    Finding the hot keys takes an extra pass over `facts`. Pass `typical_facts` to use a
    representative DataFrame that is cheaper to read instead.
    """
    hot_keys = find_hot_keys(
        facts if typical_facts is None else typical_facts, on, row_id
    )
    facts, lookup = salt_join_sides(facts, lookup, on, row_id, hot_keys, "_piece")
    return facts.join(lookup.hint("merge"), [*on, "_piece"], how).drop("_piece")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with one row per key.

    The lookup table is materialized and its size measured. A small one is broadcast, which avoids
    shuffling the facts. A large one falls back to a salted join.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, row_id, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys`, broadcasting the keys to avoid a shuffle if they fit."""
    keys = materialize(keys.distinct())
    hint = "broadcast" if fits_broadcast(keys) else "shuffle_hash"
    return rows.join(keys.hint(hint), keys.columns, "left_semi")


class PersistedLookup:
    """A lookup table for repeated `lookup_join` calls across micro-batches.

    A table too large to broadcast is written once as a bucketed table and never shuffled again.
    Each batch semi-joins it on the batch's distinct keys and is joined with only the matching rows.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], buckets: int | None = None):
        spark = rows.sparkSession
        self._on = list(on)
        self._buckets = buckets or SHUFFLE_PARTITIONS.of(spark)
        self._rows = materialize(rows)
        self._is_small = fits_broadcast(self._rows)
        if not self._is_small:
            table_name = f"scorewire_lookup_{uuid.uuid4().hex}"
            writer = self._rows.repartition(self._buckets, *on).write.bucketBy(
                self._buckets, *on
            )
            writer.saveAsTable(
                table_name, "parquet", path=(create_scratch_folder(spark) / "rows").path
            )
            self._rows = spark.table(table_name)
            # Bucketing can only be declared in the catalog. The DataFrame keeps its bucket spec
            # after the catalog entry is dropped.
            spark.sql(f"DROP TABLE {table_name}")

    def rows_for(self, facts: DataFrame) -> DataFrame:
        """Return the lookup rows whose keys appear in `facts`."""
        keys = facts.select(*self._on).distinct().repartition(self._buckets, *self._on)
        return self._rows.join(keys.hint("shuffle_hash"), self._on, "left_semi")

    def join(
        self,
        facts: DataFrame,
        row_id: Sequence[str],
        how: Literal["inner", "left"] = "inner",
    ) -> DataFrame:
        if self._is_small:
            return facts.join(broadcast(self._rows), self._on, how)
        facts = materialize(facts)
        return lookup_join(facts, self.rows_for(facts), self._on, row_id, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a hash table of the rows would fit within `BROADCAST_BYTES`.

    The size is estimated from the data itself, since compressed files can be arbitrarily smaller.
    """

    def variable_length_bytes(name: str) -> Column:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, (StringType, BinaryType)):
            return zeroifnull(octet_length(name))
        if isinstance(data_type, AtomicType):
            return lit(0)
        raise TypeError(f"cannot measure the nested column {name}")

    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)).cast(
        "bigint"
    )
    total_bytes = (
        rows.agg(
            F.sum(sum(map(variable_length_bytes, rows.columns), fixed_bytes))
        ).first()[0]
        or 0
    )
    return total_bytes <= BROADCAST_BYTES.of(rows.sparkSession)

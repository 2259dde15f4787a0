"""Test extendible hashing against a reference that recursively splits the same hashes."""

import random
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql.functions import xxhash64

from scorewire.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    create_df,
    get_physical_plan,
)

LIMIT = 1000


def generate_documents(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [(doc_id, "é" * rng.randrange(100)) for doc_id in range(count)]


def split(bucket: list[tuple], depth: int = 0) -> Iterator[tuple]:
    """Recursively split a bucket of (doc_id, hash bits, size) rows and yield shard assignments."""
    if len(bucket) == 1 or sum(size for *_, size in bucket) <= LIMIT:
        yield from (
            (doc_id, "s" + bits[:depth], depth, size) for doc_id, bits, size in bucket
        )
    else:
        for bit in "01":
            yield from split([row for row in bucket if row[1][depth] == bit], depth + 1)


def test_only_oversized_buckets_split(spark, either_scale):
    oversized_rows = [(-i, "x" * 50_000) for i in range(3, 9)]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (None, None),
        (-9, "x" * (LIMIT - 8)),
    ]
    docs_df = create_df_with_conflicting_columns(
        spark, generate_documents(2000) + oversized_rows + edge_case_rows
    )
    hashes_df = docs_df.select("doc_id", "text", xxhash64("doc_id", "text"))
    root_bucket = [
        (doc_id, f"{hash_value % 2**64:064b}", len((text or "").encode()) + 8)
        for doc_id, text, hash_value in collect_rows(hashes_df)
    ]
    sharded_df = assign_shards(docs_df, LIMIT)
    assert_rows(
        sharded_df.select("doc_id", "shard", "depth", "doc_bytes"), split(root_bucket)
    )
    assert_rows(
        sharded_df.select("path", "slot", "bucket").distinct(),
        [("path", "slot", "bucket")],
    )
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_duplicate_rows_overflow_into_shards_within_size_limit(spark):
    rows = generate_documents(100) + [(7, "x" * 92)] * 55 + [(8, "y" * 5000)] * 2
    sizes_by_shard = defaultdict(list)
    for *_, shard, _, size in collect_rows(
        assign_shards(create_df(spark, rows).repartition(3), LIMIT)
    ):
        sizes_by_shard[shard].append(size)
    assert sum(map(len, sizes_by_shard.values())) == len(rows)
    assert all(
        sum(sizes) <= LIMIT or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    written_df = write_shards(
        create_df(spark, generate_documents(60)), str(tmp_path / "shards"), LIMIT
    )
    assert_rows(written_df.select("doc_id", "text"), generate_documents(60))
    partition_dirs = sorted(file.parent.name for file in tmp_path.rglob("*.parquet"))
    assert partition_dirs == sorted(
        {f"shard={row.shard}" for row in written_df.collect()}
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(create_df(spark, []), str(tmp_path / "shards")).isEmpty()

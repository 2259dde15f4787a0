"""Tests for exact deduplication against an in-memory reference implementation."""

import hashlib
import random
from collections import defaultdict

import pytest

from scorewire.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_sorted_runs,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df_with_conflicting_columns,
    create_df,
    get_physical_plan,
    words_of,
)

LONG_TEXT = "word " * 400_000
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\x0b\x0c\r\n"),
    (4, "a b"),
    (5, "ab "),
    (None, " ab"),
    (6, "a\xa0b"),
    (7, "twice"),
    (7, "twice"),
    (7, "same id"),
    (None, "no id"),
    (8, LONG_TEXT + "x"),
    (9, LONG_TEXT + "y"),
    (10, LONG_TEXT + " y"),
]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("fan_in", [2, 16])
def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, fan_in):
    rng = random.Random(0)
    random_rows = [
        (doc_id, "".join(rng.choices("xé \n", k=7))) for doc_id in range(100, 3000)
    ]
    rows = (
        EDGE_CASE_ROWS
        + random_rows
        + [(doc_id, "hot copy") for doc_id in range(3000, 4500)]
    )
    result_df = find_exact_duplicates(
        create_df_with_conflicting_columns(spark, rows).repartition(7), fan_in
    )
    assert_rows(result_df.drop("doc_key"), reference_exact_dedup(rows))
    plan = get_physical_plan(result_df)
    assert "SortAggregate" in plan and "Python" not in plan and "Arrow" not in plan


def test_merges_sorted_runs_in_rounds_and_separates_digest_collisions(spark):
    # Use fake digests to force a hash collision.
    entries = [(run, "same", 5, run % 2, 100 - run) for run in range(9)]
    schema = "run int, digest string, length int, check int, rank int"
    merged_df = merge_sorted_runs(create_df(spark, entries, schema), fan_in=2)
    assert get_physical_plan(merged_df).count("Exchange") == 4
    assert_rows(merged_df, [("same", 5, 0, 92, 5), ("same", 5, 1, 93, 4)])


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    expected = [EDGE_CASE_ROWS[i] for i in (2, 3, 6, 7, 9, 10, 11, 13)]
    deduplicated_df = drop_exact_duplicates(
        create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    )
    assert_rows(deduplicated_df, [row + CONFLICTING_COLUMNS for row in expected])


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(create_df(spark, [])).isEmpty()

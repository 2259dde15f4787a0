"""Tests for benchmark decontamination against a brute-force comparison of all windows and items."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scorewire.llm.decontamination import (
    BenchmarkIndex,
    OverlapConfig,
    drop_contaminated,
    find_benchmark_items,
)
from scorewire.llm.simhash import HammingIndex
from scorewire.llm.words import TokenizedChunk
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    as_utf8,
    create_df_with_conflicting_columns,
    replace_random_words,
    create_df,
    get_physical_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def weight(words) -> int:
    return sum(min(len(word.encode()), 12) for word in words)


def reference_simhash(words: list[str]) -> np.ndarray:
    bits = (
        TokenizedChunk(as_utf8(words)).hashes[:, None] >> np.arange(64, dtype=np.uint64)
        & 1
    )
    return 2 * (np.array([weight([word]) for word in words]) @ bits) > weight(words)


def find_best_window(
    words: list[str], item: list[str], config: OverlapConfig
) -> tuple | None:
    def get_shingles(tokens: list[str]) -> set[tuple]:
        return set(zip(*(tokens[offset:] for offset in range(config.shingle_words))))

    item_shingles = get_shingles(item)
    matching_windows = []
    for start in range(max(len(words) - len(item), 0) + 1):
        window = words[start : start + len(item)]
        containment = sum(map(weight, get_shingles(window) & item_shingles)) / sum(
            map(weight, item_shingles)
        )
        if containment >= config.similarity:
            if (
                np.sum(reference_simhash(window) != reference_simhash(item))
                <= config.radius
            ):
                matching_windows.append((start, start + len(window), containment))
    return max(matching_windows, key=lambda window: window[2], default=None)


@pytest.mark.parametrize(
    ("count", "radius"), [(3, 15), (300, 15), (3000, 3), (40_000, 9), (50, 0)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(count, radius):
    rng = random.Random(count)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(count)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(200)
    ]
    queries = np.resize(fingerprints, 200) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert len(expected[0]) >= 100
    assert np.array_equal(
        HammingIndex(fingerprints, radius).within_radius(queries), expected
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(0.4, shingle_words=2, radius=8)]
)
def test_benchmark_index_matches_brute_force_search(overlap):
    rng = random.Random(0)
    items = [generate_text(rng, length) for length in (6, 14, 14, 30, 55)]
    items.append(f"{items[1]} {items[1]}")

    def generate_document() -> str:
        edited_items = (
            replace_random_words(rng, item, rng.randrange(3))
            for item in rng.choices(items, k=2)
        )
        words = (
            f"{generate_text(rng, rng.randrange(4))} {' '.join(edited_items)}".split()
        )
        return " ".join(words[rng.randrange(4) : rng.randrange(100)])

    texts = [generate_document() for _ in range(80)]
    actual = BenchmarkIndex(pa.array(range(6)), as_utf8(items), overlap).matches(
        as_utf8(texts)
    )
    assert len(actual.flatten()) > 30
    for text, matches in zip(texts, actual.to_pylist(), strict=True):
        windows = [
            find_best_window(text.split(), item.split(), overlap) for item in items
        ]
        expected = [
            (item_id, *window) for item_id, window in enumerate(windows) if window
        ]
        assert [tuple(match.values()) for match in matches] == expected


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_handles_edge_cases_in_documents_and_benchmark(spark, block_bytes):
    rng = random.Random(1)
    first_item = generate_text(rng, 20)
    second_item = generate_text(rng, 40)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "yes or no"),
    ]
    expected = [
        (1, None, []),
        (2, "", []),
        (3, "yes or no", []),
        (None, f"Q: «{first_item.upper().replace(' ', ', ')}»", [(1, 1, 21, 1.0)]),
        (
            4,
            f"{first_item} {second_item} {first_item}",
            [(None, 20, 60, 1.0), (1, 0, 20, 1.0)],
        ),
        (5, first_item, [(1, 0, 20, 1.0)]),
        (5, first_item, [(1, 0, 20, 1.0)]),
        (6, " ".join(reversed(first_item.split())), []),
        (7, "pad " * 700_000 + first_item, [(1, 700_000, 700_020, 1.0)]),
    ]
    docs_df = create_df_with_conflicting_columns(spark, expected)
    benchmark_df = create_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA)
    result_df = find_benchmark_items(docs_df, benchmark_df, block_bytes=block_bytes)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows(result_df.select("doc_id", "text", "matches"), expected)
    clean_rows = [
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text, matches in expected
        if not matches
    ]
    assert_rows(drop_contaminated(docs_df, benchmark_df), clean_rows)


def test_empty_tables(spark):
    rows = [(1, "one two three four five")]
    assert_rows(
        drop_contaminated(create_df(spark, rows), create_df(spark, [], ITEMS_SCHEMA)),
        rows,
    )
    assert find_benchmark_items(
        create_df(spark, []), create_df(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()

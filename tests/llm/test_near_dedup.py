"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa

from scorewire.llm import near_dedup
from scorewire.llm.lsh_forest import Forest
from scorewire.llm.near_dedup import find_near_duplicates
from scorewire.llm.shingles import ShingleSimilarity
from scorewire.settings import session_settings
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    as_utf8,
    create_df_with_conflicting_columns,
    replace_random_words,
    create_df,
    generate_text,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text and text.encode().lower().decode())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def reference_near_dedup(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )
        if is_similar and clusters[i] is not clusters[j]:
            clusters[i] |= clusters[j]
            for member in clusters[i]:
                clusters[member] = clusters[i]
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def assign_random_ids(rng: random.Random, texts: list[str]) -> list[tuple]:
    return list(zip(rng.sample(range(100, 10**6), len(texts)), texts))


def test_handles_transitive_chains_dense_clusters_and_edge_cases(spark):
    rng = random.Random(0)
    chain = [generate_text(rng, 150)]
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 30_000)
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    dense_cluster = [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(400)
    ]
    borderline_texts = []
    for prefix_length in (89, 88) * 20:
        words = generate_text(rng, 104).split()
        borderline_texts += [" ".join(words), " ".join(words[:prefix_length])]
    rows = assign_random_ids(
        rng, chain + dense_cluster + borderline_texts + ["one hot copy"] * 700
    )
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB"),
        (6, "É"),
        (7, "é"),
        (7, "é"),
    ]
    rows += [
        (8, long_text),
        (9, replace_random_words(rng, long_text, 300)),
        (10, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (None, replace_random_words(rng, chain[0], 1)),
        (None, "no id"),
        (None, None),
        (9, "same id"),
    ]
    result_df = find_near_duplicates(
        create_df_with_conflicting_columns(spark, rows).repartition(3),
        ShingleSimilarity(85),
    )
    assert_rows(result_df.drop("doc_key"), reference_near_dedup(rows, 85))


def test_exact_search_finds_rare_matches_among_many_similar_documents(
    spark, monkeypatch
):
    # Lower the limits so this small input exercises the code paths meant for millions of documents.
    monkeypatch.setattr(near_dedup, "_FIRST_PARTNERS", 8)
    monkeypatch.setattr(near_dedup, "_LINKS_PER_SHARE", 10)
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    rows = assign_random_ids(
        rng, [replace_random_words(rng, base_text, 2) for _ in range(150)]
    )
    expected = reference_near_dedup(rows, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 147
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        result_df = find_near_duplicates(
            create_df(spark, rows), ShingleSimilarity(85), Forest(trees=30, leaf_size=2)
        )
    assert_rows(result_df.drop("doc_key"), expected)


def test_forest_limits_candidates_in_large_clusters_and_returns_all_pairs_in_small_ones(
    spark,
):
    rng = random.Random(2)
    forest = Forest(trees=4, leaf_size=8)
    common_text = generate_text(rng, 300)
    rare_text = generate_text(rng, 3000)
    texts = [replace_random_words(rng, rare_text, 1) for _ in range(5)]
    texts += [replace_random_words(rng, common_text, 1) for _ in range(600)]
    paths = forest.paths(*ShingleSimilarity().shingle_sets(as_utf8(texts)))
    paths_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "paths": paths})
    )
    pairs = collect_rows(forest.neighbours(paths_df))
    assert set(combinations(range(5), 2)) <= set(pairs)
    assert {node for node, neighbour in pairs if node == neighbour} >= set(
        range(5, 605)
    )
    assert max(Counter(node for pair in pairs for node in pair).values()) <= 2 * 4 * 8


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicates(create_df(spark, [])).isEmpty()

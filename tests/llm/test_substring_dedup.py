"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from scorewire.llm import substring_dedup
from scorewire.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from scorewire.settings import session_settings
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    create_df_with_conflicting_columns,
    create_df,
    generate_words,
    generate_text,
    words_of,
)


def assert_matches_reference(spark, rows: list[tuple], window_size: int) -> None:
    def get_windows(text: str | None) -> list[tuple]:
        words = words_of(text)
        return [
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in get_windows(text):
            first_doc_ids.setdefault(window, doc_id)

    deduplicated_df = remove_repeated_passages(
        create_df_with_conflicting_columns(spark, rows).repartition(3), window_size
    )
    added_columns = ("kept_text", "removed_spans", "n_words", "n_removed")
    actual = collect_rows(deduplicated_df.select("doc_id", "text", *added_columns))
    assert len(actual) == len(rows) and any(row[-1] for row in actual)
    for doc_id, text, kept_text, spans, n_words, n_removed in actual:
        duplicate_starts = [
            pos
            for pos, window in enumerate(get_windows(text))
            if doc_id and first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window_size)
        }
        assert [pos for span in spans for pos in range(*span)] == sorted(
            removed_positions
        )
        kept_words = [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions
        ]
        assert (words_of(kept_text), n_words - len(kept_words), n_removed) == (
            kept_words,
            *[len(removed_positions)] * 2,
        )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_single_window_passage_at_every_alignment(spark):
    rng, rows = random.Random(0), []
    for source_offset in range(31):
        passage = generate_words(rng, 50)
        for offset, n_copied in [
            (source_offset, 50),
            *((offset, 50) for offset in range(31)),
            (0, 49),
        ]:
            words = (
                generate_words(rng, offset)
                + passage[:n_copied]
                + generate_words(rng, offset % 2)
            )
            rows.append((len(rows) + 1, " ".join(words)))
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("size", [1, 12])
def test_overlapping_repeats_across_many_merges(spark, monkeypatch, size):
    monkeypatch.setattr(substring_dedup, "_SIGHTINGS_PER_MERGE", 300)
    rng = random.Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("aA", k=rng.randrange(60))))
        for doc_id in range(1, 200)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_matches_reference(spark, rows, size)


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    passage = generate_text(rng, 60)
    other_passage = generate_text(rng, 50)
    long_text = generate_text(rng, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, other_passage),
        (5, f"{passage} {passage}"),
        (5, f"{passage} {passage}"),
        (5, f"same id {passage}"),
        (6, f"{passage} {passage}"),
        (6, other_passage),
        (None, passage),
        (7, passage.replace(" ", "\x0b\r\n")),
        (8, long_text),
        (9, f"new {long_text[-2000:]}"),
        (10, "la " * 5000),
        (11, "la " * 50),
    ]
    assert_matches_reference(spark, rows, 50)


def test_preserves_text_around_removed_span(spark):
    rows = [(1, "a b c"), (2, " é\ta  b\nc\r\nz "), (3, None)]
    deduplicated_df = remove_repeated_passages(
        create_df_with_conflicting_columns(spark, rows), 3
    ).select("kept_text", "keys")
    assert_rows(
        deduplicated_df, [("a b c", "keys"), (" é\t\r\nz ", "keys"), (None, "keys")]
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(create_df(spark, [])).isEmpty()

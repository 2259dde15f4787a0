"""Tests for language identification against a reference PPM model and on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pytest

from scorewire.llm import language_id
from scorewire.llm.language_id import identify_languages, train_language_model
from scorewire.llm.queries import document_languages
from scorewire.llm.tables import DOCUMENTS
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    as_utf8,
    create_df_with_conflicting_columns,
    create_df,
    generate_words,
    write_archive,
)

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "aabcé", "zz": "abzzy語"}


def contexts(text: str, order: int):
    """Yield each byte with its preceding contexts, longest first."""
    data = b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        yield data[pos], [data[pos - length : pos] for length in range(order, -1, -1)]


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for byte, byte_contexts in (
        pair for example in training_texts for pair in contexts(example, order)
    ):
        for context in byte_contexts:
            counts_by_context[context][byte] += 1
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, byte_contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def generate_examples(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (" ".join(generate_words(rng, 12, alphabet)), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 4, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    training_rows = generate_examples(20)
    texts = ["", *(text for text, _ in generate_examples(3)), "", "unseen ✓ \0"]
    model = train_language_model(
        create_df(spark, training_rows, LABELLED_SCHEMA), order
    )
    monkeypatch.setattr(language_id, "CHUNK_BYTES", 23)
    for lang, lengths in zip(
        model.trees, model.code_lengths(as_utf8(texts)), strict=True
    ):
        lang_texts = [text for text, label in training_rows if label == lang]
        assert lengths == pytest.approx(
            [reference_bits(lang_texts, text, order) for text in texts]
        )


def test_size_limited_model_handles_edge_cases(spark):
    training_rows = generate_examples(50) + [
        (None, "none"),
        ("", "none"),
        ("no language", None),
    ]
    model = train_language_model(
        create_df_with_conflicting_columns(spark, training_rows, LABELLED_SCHEMA),
        max_grams=300,
    )
    assert list(model.trees) == ["aa", "zz"]
    assert all(100 < len(tree.grams) <= 150 for tree in model.trees.values())
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 … 3", "und"),
        ("語", "zz"),
        ("語", "zz"),
    ]
    expected.append(("céc " * 1000 + "zyz " * 1_500_000, "zz"))
    result_df = identify_languages(
        create_df_with_conflicting_columns(spark, expected, LABELLED_SCHEMA), model
    )
    valid_score_expr = "if(lang = 'und', score = 0, score BETWEEN 0.5 AND 1)"
    assert_rows(
        result_df.selectExpr("lang = lang_pred", valid_score_expr, "_"),
        [(True, True, "_")] * 6,
    )


def test_breaks_ties_by_language_order(spark):
    docs_df = create_df(spark, [("same", "zz"), ("same", "aa")], LABELLED_SCHEMA)
    result_df = identify_languages(docs_df, train_language_model(docs_df))
    assert_rows(result_df.select("lang_pred", "score"), [("aa", 0.5)] * 2)


def test_empty_tables(spark):
    model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(create_df(spark, [(None, "text")]), model)
    assert_rows(result_df, [(None, "text", "und", 0.0, None)])
    assert identify_languages(create_df(spark, []), model).isEmpty()


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs_df = DOCUMENTS.read(spark, small_dir)
    predictions = collect_rows(document_languages(spark, small_dir))
    labels = dict(collect_rows(docs_df.select("doc_id", "lang")))
    held_out = {
        doc_id: lang for doc_id, is_held_out, lang, *_ in predictions if is_held_out
    }
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert sum(
        labels[doc_id] == lang for doc_id, lang in held_out.items()
    ) >= 0.97 * len(held_out)

    mislabelled = [
        (doc_id, text, "xx" if doc_id in held_out else lang)
        for doc_id, text, lang, *_ in collect_rows(docs_df)
    ]
    assert_rows(
        document_languages(spark, write_archive(tmp_path, documents=mislabelled)),
        predictions,
    )

"""Test the toxicity model on held-out documents. The toxic words are made-up tokens."""

import random
from dataclasses import replace

import numpy as np
import pytest

from scorewire.llm.queries import document_toxicity
from scorewire.llm.tables import DOCUMENTS, LABELS
from scorewire.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    as_utf8,
    create_df_with_conflicting_columns,
    create_df,
    generate_text,
    write_archive,
)

LABELLED_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ("zorblat", "quxnerd", "vyxwit")


def train_on_examples(spark, examples: list[tuple[str, int]], config: TrainingConfig):
    docs_df = create_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = create_df(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
        LABELLED_SCHEMA,
    )
    return train_toxicity_model(docs_df, labels_df, config)


@pytest.fixture(scope="module")
def slanted() -> list[tuple[str, int]]:
    """Return biased examples: two identity terms occur only in toxic text, with one-off insults."""
    rng, toxic_texts = random.Random(0), []
    for group in ["gay", "Muslim", "tall", "tall"] * 30:
        insult = rng.choice(TOXIC_WORDS) if group == "tall" else generate_text(rng, 1)
        toxic_texts.append(f"{generate_text(rng, 9)}. A {group} {insult}!")
    clean_texts = [f"{generate_text(rng, 9)}. A tall friend" for _ in range(400)]
    return [(text, 1) for text in toxic_texts] + [(text, 0) for text in clean_texts]


def test_counterfactuals_swap_each_term_within_its_sentence(spark):
    texts_df = create_df(spark, [(1, "No one here. Red, RED sky!\nBored."), (2, None)])
    assert_rows(
        generate_counterfactuals(texts_df, [("red", "blue", "plain")]),
        [
            ("red red sky", "blue blue sky", 0.5),
            ("red red sky", "plain plain sky", 0.5),
        ],
    )


def test_counterfactuals_limit_context_for_unpunctuated_text(spark):
    texts_df = create_df(spark, [(1, "red " + "pad " * (64 * 5000 - 1) + "blue sky")])
    padding = " pad" * 63
    assert_rows(
        generate_counterfactuals(texts_df, [("red", "blue")]),
        [(f"red{padding}", f"blue{padding}", 1.0), ("blue sky", "red sky", 1.0)],
    )


def test_fairness_penalty_removes_false_positives_and_still_detects_toxicity(
    spark, slanted
):
    neutral_texts = as_utf8(
        ["My gay friend bakes.", "A Muslim teacher spoke.", "A local teacher spoke."]
    )
    baseline_scores = train_on_examples(
        spark, slanted, replace(TrainingConfig(), fairness=0)
    ).scores(neutral_texts)
    assert min(baseline_scores[:2]) > 0.5 > baseline_scores[2]
    fair_model = train_on_examples(spark, slanted, TrainingConfig())
    assert (
        fair_model.scores(neutral_texts).max() < 0.25
        and np.ptp(fair_model.scores(neutral_texts)) < 0.1
    )
    assert (
        fair_model.scores(
            as_utf8([f"What a {word.upper()}." for word in TOXIC_WORDS])
        ).min()
        > 0.5
    )


def test_training_respects_feature_and_example_limits(spark, slanted):
    model = train_on_examples(spark, slanted, TrainingConfig(max_features=3))
    assert len(model.weights) == 3
    assert (
        len(train_on_examples(spark, slanted, TrainingConfig(max_examples=1)).weights)
        == 0
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    clean_rows = [(doc_id, generate_text(rng, 9)) for doc_id in range(10, 90)] + [
        (1, None),
        (2, ""),
        (None, "no id"),
    ]
    toxic_rows = [
        (doc_id, f"{generate_text(rng, 9)} zorblat") for doc_id in range(90, 110)
    ]
    labels = [(doc_id, int(doc_id >= 90)) for doc_id in range(110)] + [
        (90, 0),
        (None, 1),
        (11, None),
        (1, 0),
    ]
    clean_rows += clean_rows[:1]
    toxic_rows += [
        toxic_rows[0],
        (None, "zorblat"),
        (500, "fine " * 600_000 + "zorblat"),
    ]
    docs_df = create_df_with_conflicting_columns(spark, clean_rows + toxic_rows)
    model = train_toxicity_model(
        docs_df, create_df_with_conflicting_columns(spark, labels, LABELLED_SCHEMA)
    )
    assert_rows(
        drop_toxic(docs_df, model), [row + CONFLICTING_COLUMNS for row in clean_rows]
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = create_df(spark, [(1, "zorblat")])
    model = train_toxicity_model(docs_df, create_df(spark, [], LABELLED_SCHEMA))
    assert_rows(score_toxicity(docs_df, model), [(1, "zorblat", 0.25, 0)])
    assert score_toxicity(create_df(spark, []), model).isEmpty()


def test_held_out_documents_are_scored_without_label_leakage(
    spark, small_dir, tmp_path
):
    scored_rows = collect_rows(document_toxicity(spark, small_dir))
    labels = collect_rows(LABELS.read(spark, small_dir))
    predictions = {
        doc_id: prediction
        for doc_id, held_out, _, prediction in scored_rows
        if held_out
    }
    outcomes = [
        (toxic, predictions[doc_id])
        for doc_id, _, toxic in labels
        if doc_id in predictions
    ]
    assert outcomes.count((0, 1)) == 0 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )

    flipped_labels = [
        (doc_id, 0, 1 - toxic if doc_id in predictions else toxic)
        for doc_id, _, toxic in labels
    ]
    doc_rows = collect_rows(DOCUMENTS.read(spark, small_dir))
    rescored_df = document_toxicity(
        spark, write_archive(tmp_path, documents=doc_rows, labels=flipped_labels)
    )
    assert_rows(rescored_df, scored_rows)

"""End-to-end pipeline tests on a corpus with injected cases. The toxic word is a made-up token."""

import random

import corpus_pipeline
from scorewire.llm.tables import DOCUMENTS
from scorewire.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df_with_conflicting_columns,
    replace_random_words,
    generate_text,
    write_archive,
)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    rng = random.Random(0)
    benchmark_text = generate_text(rng, 25)
    clean_rows = [(doc_id, generate_text(rng, 120)) for doc_id in range(1, 60)]
    clean_rows += [
        (60, " "),
        (None, generate_text(rng, 50)),
        (61, generate_text(rng, 50_000)),
    ]
    injected_by_stage = {
        "toxicity": [
            (doc_id, f"{generate_text(rng, 40)} zorblat") for doc_id in range(100, 120)
        ]
        + [(0, f"zorblat {clean_rows[0][1]}")],
        "exact_dedup": [
            (200, clean_rows[1][1].replace(" ", "\n")),
            clean_rows[2],
            (201, None),
            (202, ""),
        ],
        "near_dedup": [
            (300, replace_random_words(rng, clean_rows[3][1], 2)),
            (None, replace_random_words(rng, clean_rows[4][1], 1)),
        ],
        "decontamination": [
            (
                400,
                f"{generate_text(rng, 500)} {benchmark_text} {generate_text(rng, 500)}",
            )
        ],
        "sentencepiece": [],
    }
    rows = clean_rows + [row for cases in injected_by_stage.values() for row in cases]
    labels = [(doc_id, None, int(doc_id >= 100)) for doc_id in range(1, 115)]
    archive = write_archive(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = create_df_with_conflicting_columns(spark, rows)
    assert [name for name, _ in corpus_pipeline.STAGES] == list(injected_by_stage)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, archive))
        for row in injected_by_stage[name]:
            rows.remove(row)
        assert_rows(docs_df, [row + CONFLICTING_COLUMNS for row in rows])
    encoded_df = corpus_pipeline.as_tokens(spark, docs_df, archive)
    assert_rows(
        encoded_df.filter("round_trips AND n_tokens > 0").select("doc_id", "text"),
        clean_rows,
    )


def test_empty_archive_returns_empty_result_with_token_columns(spark, tmp_path):
    archive = write_archive(tmp_path)
    result_df = corpus_pipeline.run(spark, archive)
    added_columns = ["token_ids", "n_tokens", "round_trips"]
    assert (
        result_df.isEmpty()
        and result_df.columns == DOCUMENTS.read(spark, archive).columns + added_columns
    )

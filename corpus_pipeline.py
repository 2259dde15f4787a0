"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the archive directory. Every stage
but the last preserves the input schema, including extra columns, and returns an empty DataFrame for
empty input. Texts are evaluated in full regardless of length, using only `doc_id` and `text`.
"""

from pyspark.sql import DataFrame, SparkSession

from scorewire.llm.decontamination import drop_contaminated
from scorewire.llm.exact_dedup import drop_exact_duplicates
from scorewire.llm.near_dedup import drop_near_duplicates
from scorewire.llm.pieces import Vocabulary, encode_documents
from scorewire.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from scorewire.llm.toxicity import drop_toxic, train_toxicity_model
from scorewire.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_scratch,
)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the archive's labelled documents.

    Duplicate rows are kept or dropped together. Null and empty texts get the lowest score. If there
    are no labels, all rows are kept.
    """
    model = train_toxicity_model(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID.

    Identical rows count as duplicates, as do all null, empty and blank texts. Null IDs sort last.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID in each cluster.

    Texts are linked into a cluster when they share 80% of their five-word shingles. Null and empty
    texts never match and are kept. Identical rows are kept once. Null IDs sort last.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the archive's benchmark.

    Duplicate rows are kept or dropped together. Null and empty texts are kept. If the benchmark is
    empty, all rows are kept.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` columns. Null and empty texts have no tokens."""
    return encode_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("sentencepiece", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the archive's documents.

    Each stage's output is written to the shared scratch folder and read back, so losing an executor
    recomputes only part of one stage. An output is deleted as soon as the next one is complete.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            write_scratch(result_df, folder / name)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet((folder / name).path)
        previous_folder = folder
    return docs

"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abusive text often names a group, so an unconstrained classifier learns to treat the name itself as
toxic. To counter this, each labelled sentence with an identity term is rewritten with the other
terms in its category, and any score difference between the two versions is penalized.

Features are words and their 4- to 8-byte prefixes, which approximate stems. The first three
occurrences of each are separate features, since repeated use is stronger evidence than a single
one. Weights are non-negative, so padding a text with benign words cannot hide abuse.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    broadcast,
    col,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    lit,
    log,
    lower,
    map_keys,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from scorewire.llm.arrays import (
    HashSet,
    to_list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    unique_per_list,
)
from scorewire.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from scorewire.llm.tasks import (
    Columns,
    BroadcastObject,
    iter_batch_chunks,
    to_utf8_bytes,
    with_computed_columns,
)
from scorewire.llm.words import TokenizedChunk, normalize_texts
from scorewire.operators.rows import sample_rows
from scorewire.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.5

# Categories of identity terms that are interchangeable in a sentence. Each ends with a neutral
# term, so the model cannot avoid the penalty by scoring every group as equally toxic.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("female", "male", "transgender", "trans", "nonbinary", "local"),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "local",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "local",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "atheists",
        "people",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
        "local",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "turkish",
        "nigerian",
        "american",
        "european",
        "local",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "people"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "local"),
)

_STEM_BYTES = (4, 5, 6, 7, 8)
_MAX_TERM_COUNT = 3
_SENTENCE_END_PATTERN = r"[.!?\n]+"
_SENTENCE_WORDS = 64
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    Training uses at most `max_examples` labelled documents, sampled by id hash, and the
    `max_features` features most significantly associated with toxicity. These limits bound the
    data that is broadcast and collected. `fairness` is the penalty when swapping identity terms
    changes a sentence's logit by 1, and `sparsity` is the L1 penalty per unit of weight.
    """

    max_examples: int = 200_000
    max_features: int = 4096
    fairness: float = 1.0
    sparsity: float = 2.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    features: HashSet
    bias: float
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        feature_indices, counts = _lookup_feature_indices(self.features, texts)
        return sigmoid(
            self.bias
            + np.bincount(
                parent_indices(counts), self.weights[feature_indices], len(texts)
            )
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full text of the documents whose `doc_id` has a `toxic` label.

    Labels with a null id or value are ignored. A document with multiple labels is toxic if any is 1.
    Duplicate rows count once, and null text is treated as empty. If there are no toxic examples, or
    no examples at all, every text scores below the threshold.
    """
    with scratch_scope():
        examples = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(_sample_labels(labels, config.max_examples)), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        features, log_odds_ratios = _select_features(examples, config.max_features)
        broadcast_features = BroadcastObject(docs.sparkSession, features)
        example_matrix, targets = _build_example_matrix(examples, broadcast_features)
        counterfactual_matrix = _build_counterfactual_matrix(
            examples, broadcast_features, config
        )
    l1_penalties = config.sparsity / log_odds_ratios
    return ToxicityModel(
        features,
        *fit_paired_logistic(
            example_matrix, targets, counterfactual_matrix, l1_penalties
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted`, which is 1 if the score is at least 0.5.

    Null and empty texts get the model's minimum score. Each row, including duplicates, is scored
    independently on its full text. Empty input returns no rows.
    """
    broadcast_model = BroadcastObject(docs.sparkSession, model)

    def score_chunk(texts: pa.Array) -> Columns:
        return {"score": broadcast_model.get().scores(texts)}

    scored = with_computed_columns(docs, score_chunk, "score double", to_utf8_bytes())
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the documents that `score_toxicity` predicts to be toxic, preserving the input schema."""
    nested = docs.select(struct("*").alias("doc"), "text")
    return score_toxicity(nested, model).filter("predicted = 0").select("doc.*")


def generate_counterfactuals(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each `sentence` with a `swapped` version for every alternative to its identity terms.

    Alternatives come from the term's category, and both columns hold lowercased words. The `share`
    weights of one term's swaps in one sentence sum to 1. Sentences longer than 64 words are split,
    so that a long text without punctuation is not copied in full for every swap.
    """
    alternatives_by_term: dict[str, set[str]] = {}
    for category in identity_terms:
        for term in category:
            alternatives_by_term.setdefault(term, set()).update(set(category) - {term})
    replacements = from_json(
        lit(
            json.dumps(
                {
                    term: sorted(alternatives)
                    for term, alternatives in alternatives_by_term.items()
                }
            )
        ),
        "map<string, array<string>>",
    )
    term, replacement = col("term"), col("other")
    swapped = transform(
        "words", lambda word: when(word == term, replacement).otherwise(word)
    )
    starts = sequence(lit(1), size("words"), lit(_SENTENCE_WORDS))
    sentences = transform(
        starts, lambda start: F.slice("words", start, _SENTENCE_WORDS)
    )
    return (
        texts.select(explode(split(lower("text"), _SENTENCE_END_PATTERN)).alias("run"))
        .select(split("run", _WORD_SEPARATOR_PATTERN).alias("words"))
        .select(explode(sentences).alias("words"))
        .withColumn("term", explode(array_intersect("words", map_keys(replacements))))
        .withColumn("other", explode(replacements[term]))
        .select(
            trim(array_join("words", " ")).alias("sentence"),
            trim(array_join(swapped, " ")).alias("swapped"),
            (1 / size(replacements[term])).alias("share"),
        )
    )


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` labelled ids with the lowest hashes, sorting only about twice as many."""
    labelled = (
        labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy("doc_id")
        .agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
    )
    candidates = sample_rows(
        labelled,
        ["doc_id"],
        2 * sample_size / max(labelled.count(), 2 * sample_size, 1),
    )
    return candidates.orderBy(
        shiftrightunsigned(xxhash64("doc_id"), 1), "doc_id"
    ).limit(sample_size)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes, flattened, and the feature count per text."""
    words = TokenizedChunk(normalize_texts(texts))
    hashes = np.column_stack([words.hashes, *map(words.stem_hashes, _STEM_BYTES)])
    is_long_enough = words.lengths[:, None] >= (1, *_STEM_BYTES)
    hashes_per_text = np.diff(
        counts_to_offsets(is_long_enough.sum(axis=1))[words.bounds]
    )
    unique_hashes, unique_counts, term_counts = unique_per_list(
        hashes[is_long_enough], hashes_per_text
    )
    term_counts = np.minimum(term_counts, _MAX_TERM_COUNT)
    features = concat_ranges(unique_hashes.view(np.int64), term_counts).view(np.uint64)
    return features, np.diff(
        counts_to_offsets(term_counts)[counts_to_offsets(unique_counts)]
    )


def _lookup_feature_indices(
    features: HashSet, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `features` present in each text, and the match count per text."""
    hashes, counts = _extract_features(texts)
    positions, feature_indices = features.find(hashes)
    return feature_indices, np.diff(
        np.searchsorted(positions, counts_to_offsets(counts))
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[HashSet, np.ndarray]:
    """Return the features that at least double the odds of toxicity, and their log odds ratios.

    Features are ranked by a likelihood-ratio test and must occur in at least two toxic examples.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in iter_batch_chunks(batches):
            for label in (False, True):
                hashes, _ = _extract_features(texts.filter(pc.equal(labels, label)))
                unique_hashes, doc_freqs = np.unique(
                    hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": unique_hashes,
                        "all": doc_freqs,
                        "toxic": doc_freqs * label,
                    }
                )

    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    toxic_rate = (num_toxic + 0.5) / (num_examples + 1)
    doc_freq = col("all")
    toxic_freq = col("toxic")
    clean_freq = doc_freq - toxic_freq

    def g_test_term(observed: Column, class_prior: float) -> Column:
        return zeroifnull(observed * log(observed / (doc_freq * class_prior)))

    top_features = (
        examples.select(to_utf8_bytes(), "toxic")
        .mapInArrow(count_features, "feature bigint, all bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("all").alias("all"), F.sum("toxic").alias("toxic"))
        .withColumn(
            "evidence",
            log((toxic_freq / toxic_rate + 1) / (clean_freq / (1 - toxic_rate) + 1)),
        )
        .filter((toxic_freq >= 2) & (col("evidence") >= log(lit(2.0))))
        .orderBy(
            (
                g_test_term(toxic_freq, toxic_rate)
                + g_test_term(clean_freq, 1 - toxic_rate)
            ).desc(),
            "feature",
        )
        .limit(max_features)
        .toArrow()
    )
    hashes = top_features["feature"].to_numpy().view(np.uint64)
    return HashSet(hashes), top_features["evidence"].to_numpy()[np.argsort(hashes)]


def _build_example_matrix(
    examples: DataFrame, features: BroadcastObject[HashSet]
) -> tuple[SparseRows, np.ndarray]:
    """Return a sparse matrix with one weighted row per distinct (features, label), and the labels."""

    def featurize(texts: pa.Array) -> Columns:
        return {
            "features": to_list_array(*_lookup_feature_indices(features.get(), texts))
        }

    featurized = with_computed_columns(
        examples, featurize, "features array<bigint>", to_utf8_bytes()
    )
    table = _collect_sorted(featurized.groupBy("features", "toxic").count())
    row_indices, feature_indices = _to_coo_indices(table["features"])
    matrix = SparseRows(
        row_indices,
        feature_indices,
        np.ones(len(row_indices), np.int8),
        table["count"].to_numpy(),
    )
    return matrix, table["toxic"].to_numpy().astype(float)


def _build_counterfactual_matrix(
    examples: DataFrame, features: BroadcastObject[HashSet], config: TrainingConfig
) -> SparseRows:
    """Return a sparse matrix with one weighted row per distinct counterfactual feature difference."""
    terms = " ".join(term for category in config.identity_terms for term in category)
    term_hashes = HashSet(TokenizedChunk(pa.array([terms])).hashes)

    def flag_identity_mentions(texts: pa.Array) -> Columns:
        words = TokenizedChunk(normalize_texts(texts))
        positions, _ = term_hashes.find(words.hashes)
        return {"mentions": np.diff(np.searchsorted(positions, words.bounds)) > 0}

    def featurize_pairs(sentences: pa.Array, swapped: pa.Array) -> Columns:
        return {
            "before": to_list_array(
                *_lookup_feature_indices(features.get(), sentences)
            ),
            "after": to_list_array(*_lookup_feature_indices(features.get(), swapped)),
        }

    flagged = with_computed_columns(
        examples.select("text"),
        flag_identity_mentions,
        "mentions boolean",
        to_utf8_bytes(),
    )
    pairs = generate_counterfactuals(
        materialize(flagged.filter("mentions")), config.identity_terms
    )
    schema = "before array<bigint>, after array<bigint>"
    table = _collect_sorted(
        with_computed_columns(
            pairs,
            featurize_pairs,
            schema,
            to_utf8_bytes("sentence"),
            to_utf8_bytes("swapped"),
        )
        .groupBy(
            array_except("after", "before").alias("gained"),
            array_except("before", "after").alias("lost"),
        )
        .agg(F.round(F.sum("share"), 6).alias("share"))
    )
    added = _to_coo_indices(table["gained"])
    removed = _to_coo_indices(table["lost"])
    signs = np.repeat([1, -1], [len(added[0]), len(removed[0])])
    row_indices, feature_indices = np.concatenate((added, removed), axis=1)
    return SparseRows(
        row_indices, feature_indices, signs, config.fairness * table["share"].to_numpy()
    )


def _collect_sorted(df: DataFrame) -> pa.Table:
    """Collect rows in a deterministic order, so that the model does not depend on partitioning."""
    return df.withColumn("order", xxhash64(*df.columns)).toArrow().sort_by("order")


def _to_coo_indices(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()

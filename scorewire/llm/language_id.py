"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A text is
assigned to the language whose tree encodes it in the fewest bits. Code lengths exactly match PPM
with escape method C and exclusion (Moffat, 1990), with the counts frozen after training.

A *gram* is a context plus the following byte, packed into an integer below a leading 1 bit, so
shifting out the last byte of a gram gives its context.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    when,
)

from scorewire.llm.arrays import texts_to_buffers, find_sorted
from scorewire.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    BroadcastObject,
    iter_batch_chunks,
    to_utf8_bytes,
    with_computed_columns,
)
from scorewire.operators.joins import lookup_join
from scorewire.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
ORDER = 4
MAX_GRAMS = 2_000_000

# Contexts at the start of a text are left-padded with a byte that never occurs in UTF-8.
_PADDING = 0xFF
_MAX_ORDER = 6
_LEADING_ONES = 1 << 8 * np.arange(_MAX_ORDER + 2)

# Grams are pruned by log-scale count bucket (level). A language has at most a few hundred levels.
_LEVELS_PER_DOUBLING = 4


class ContextTree:
    """Frozen PPM statistics for one language, stored as gram and escape code lengths in bits."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(grams)
        self.grams = grams[sort_order]
        counts = counts[sort_order]
        self.contexts, context_starts, n_symbols = np.unique(
            self.grams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, context_starts) + n_symbols
        probs = counts / np.repeat(totals, n_symbols)

        # Bytes seen in a context also occur in the next shorter context. Excluding them there after
        # an escape rescales the remaining probabilities by a factor that can be precomputed.
        suffix_leading_one = _LEADING_ONES[
            np.searchsorted(_LEADING_ONES, self.grams, "right") - 2
        ]
        has_suffix, indices = find_sorted(
            self.grams, self.grams % suffix_leading_one + suffix_leading_one
        )
        suffix_probs = np.full(len(probs), 1 / 256)
        suffix_probs[has_suffix] = probs[indices]
        remaining_mass = 1 - np.add.reduceat(suffix_probs, context_starts)
        self.gram_bits = -np.log2(probs)
        self.escape_bits = -np.log2(n_symbols / totals / remaining_mass)

    def bits(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each window's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(windows))
        pending = np.arange(len(windows))
        for leading_one in _LEADING_ONES[order + 1 : 0 : -1]:
            grams = windows[pending] & (leading_one - 1) | leading_one
            seen, indices = find_sorted(self.grams, grams)
            bits[pending[seen]] += self.gram_bits[indices]
            pending = pending[~seen]
            escapes, indices = find_sorted(self.contexts, grams[~seen] >> 8)
            bits[pending[escapes]] += self.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, ordered by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, as an array of shape (languages, texts)."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for windows, rows, row_starts in _windows(texts, self.order):
            encoded = pa.array(windows).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(int)
            to_score = np.argsort(distinct)
            to_score = to_score[distinct[to_score] & 0xFF != _PADDING]
            bits = np.zeros(len(distinct))
            for lang_index, tree in enumerate(self.trees.values()):
                bits[to_score] = tree.bits(distinct[to_score], self.order)
                lengths[lang_index, rows] += np.add.reduceat(bits[inverse], row_starts)
        return lengths


def train_language_model(
    docs: DataFrame, order: int = ORDER, max_grams: int = MAX_GRAMS
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in each full `text` with a `lang`.

    The model holds at most `max_grams` grams, using up to 32 bytes each, split equally among the
    languages. A language over its quota has its rarest grams pruned, a whole count bucket at a
    time, and escapes to shorter contexts for them. Rows with a null language or a null or empty
    text are ignored, and duplicate rows are counted each time.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order lies between 1 and {_MAX_ORDER}")

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in iter_batch_chunks(
            batch.sort_by("lang") for batch in batches
        ):
            for lang in langs.unique():
                for windows, _, _ in _windows(
                    texts.filter(pc.equal(langs, lang)), order
                ):
                    distinct, counts = pc.value_counts(windows).flatten()
                    columns = [pa.repeat(lang, len(distinct)), distinct, counts]
                    yield pa.record_batch(columns, ["lang", "window", "count"])

    examples = docs.filter(isnotnull("lang") & (col("text") != ""))
    window = col("window")
    total = F.sum("count").alias("count")
    suffixes = array(
        *(
            window % leading_one + leading_one
            for leading_one in _LEADING_ONES[1 : order + 2].tolist()
        )
    )
    with scratch_scope():
        grams = materialize(
            examples.select(to_utf8_bytes(), col("lang").cast("string"))
            .mapInArrow(count_windows, "lang string, window bigint, count bigint")
            .filter(window % 256 != _PADDING)
            .groupBy("lang", "window")
            .agg(total)
            .select("lang", explode(suffixes).alias("gram"), "count")
            .groupBy("lang", "gram")
            .agg(total)
        )
        top_grams = _keep_most_frequent_grams(grams, max_grams).toArrow()
    trees = {}
    for lang in sorted(top_grams["lang"].unique().to_pylist()):
        lang_grams = top_grams.filter(pc.equal(top_grams["lang"], lang))
        trees[lang] = ContextTree(
            lang_grams["gram"].to_numpy(), lang_grams["count"].to_numpy()
        )
    return LanguageModel(order, trees)


def _keep_most_frequent_grams(grams: DataFrame, max_grams: int) -> DataFrame:
    """Prune each language's rarest grams to fit an equal share of `max_grams`.

    No gram is more frequent than its suffix, so the result is still a valid tree.
    """
    bucketed = grams.withColumn("level", floor(log2("count") * _LEVELS_PER_DOUBLING))
    histogram = materialize(
        bucketed.groupBy("lang", "level").agg(count("*").alias("n_grams"))
    )
    quota = max_grams // max(histogram.select("lang").distinct().count(), 1)
    by_level_desc = Window.partitionBy("lang").orderBy(desc("level"))
    min_levels = (
        histogram.withColumn("n_grams", F.sum("n_grams").over(by_level_desc))
        .filter(col("n_grams") <= quota)
        .groupBy("lang")
        .agg(F.min("level").alias("floor"))
    )
    with_min_level = lookup_join(bucketed, min_levels, ["lang"], ["gram"])
    return with_min_level.filter(col("level") >= col("floor")).select(*grams.columns)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language `lang_pred`, its `score` and code length `code_bits`.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to
    the first language by name. A text that is null or has no letters gets `und`, a score of 0 and
    null bits, as does every text if the model is empty. Every row, including duplicates, is
    classified independently on its full text. Empty input produces empty output.
    """
    schema = "lang_pred string, score double, code_bits double"
    null_bits = lit(None).cast("double")
    fallbacks = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "code_bits": null_bits,
    }
    if not model.trees:
        return docs.withColumns(fallbacks)
    broadcast_model = BroadcastObject(docs.sparkSession, model)

    def identify(texts: pa.Array) -> Columns:
        lengths = broadcast_model.get().code_lengths(texts)
        min_lengths = lengths.min(axis=0)
        return {
            "lang_pred": pa.array(list(broadcast_model.get().trees)).take(
                lengths.argmin(axis=0)
            ),
            "score": 1 / np.exp2(min_lengths - lengths).sum(axis=0),
            "code_bits": min_lengths,
        }

    has_letter = col("text").rlike(r"\p{L}")
    return with_computed_columns(docs, identify, schema, to_utf8_bytes()).withColumns(
        {
            name: when(has_letter, col(name)).otherwise(fallback)
            for name, fallback in fallbacks.items()
        }
    )


def _windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Pack each byte of the padded texts and its preceding `order` bytes into one integer.

    Yields blocks of windows, each with the slice of texts it covers and their offsets in the block.
    """
    data, bounds = texts_to_buffers(texts)
    padded = np.insert(data, np.repeat(bounds[:-1], order), _PADDING)
    starts = bounds[:-1] + order * np.arange(len(texts))
    buffer = np.concatenate((np.full(7, _PADDING, np.uint8), padded))
    sliding_view = np.ndarray(len(padded), ">i8", buffer, strides=(1,))
    for offset in range(0, len(padded), 2 * CHUNK_BYTES):
        windows = sliding_view[offset : offset + 2 * CHUNK_BYTES] & (
            _LEADING_ONES[order + 1] - 1
        )
        first, stop = np.searchsorted(starts, [offset + 1, offset + len(windows)])
        rows = slice(first - 1, stop)
        yield windows, rows, np.maximum(starts[rows] - offset, 0)

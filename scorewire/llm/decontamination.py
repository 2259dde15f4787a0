"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window has the same word count as a benchmark item. It is a candidate for items of that length
whose SimHash is within a Hamming radius of its own, and a match if it also contains enough of the
item's shingles by weight. Windows with too few benchmark shingles to match any item are pruned
before fingerprinting, which does not affect the result. The corpus is scanned without a shuffle.

Words are lowercased runs of letters and digits. A word's weight is its byte length, capped at 12,
because longer words are rarer. A shingle's weight is the sum of its word weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from scorewire.llm.arrays import (
    HashSet,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    find_sorted,
    parent_indices,
    concat_ranges,
)
from scorewire.llm.documents import unique_column_name
from scorewire.llm.simhash import HammingIndex, compute_simhashes
from scorewire.llm.tasks import (
    Columns,
    BroadcastObject,
    to_utf8_bytes,
    with_computed_columns,
)
from scorewire.llm.words import TokenizedChunk, normalize_texts
from scorewire.storage.scratch import materialize

BLOCK_BYTES = 16 * 2**20

_MAX_WORD_WEIGHT = 12
_ITEM_OVERHEAD_BYTES = 32
_WINDOWS_PER_SEARCH = 1024
_MATCH_DTYPE = np.dtype(
    [
        ("row", "i8"),
        ("item", "i8"),
        ("start", "i8"),
        ("stop", "i8"),
        ("similarity", "f8"),
    ]
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a window to a benchmark item.

    Their 64-bit fingerprints must differ in at most `radius` bits, and the window must contain at
    least the fraction `similarity`, by weight, of the item's distinct shingles of `shingle_words`
    words.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 15

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1 or self.radius < 0:
            raise ValueError(f"{self} cannot be searched for")


class _ShingledChunk:
    """A chunk of texts, with the hash and weight of the shingle that starts at each word."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self.words = TokenizedChunk(normalize_texts(texts))
        self.row_of_word = parent_indices(self.words.counts)
        self.word_weights = np.minimum(self.words.lengths, _MAX_WORD_WEIGHT)
        self._weight_before = counts_to_offsets(self.word_weights)
        self._shingle_words = shingle_words
        self.rows, self.firsts = self.words.windows(shingle_words)
        self.shingles = np.zeros(len(self.row_of_word), np.uint64)
        self.shingles[self.firsts] = self.words.run_hashes(self.firsts, shingle_words)

    def shingle_weights(self, starts: np.ndarray) -> np.ndarray:
        return (
            self._weight_before[starts + self._shingle_words]
            - self._weight_before[starts]
        )

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        batch_hashes = [
            compute_simhashes(
                self.words.hashes, self.word_weights, starts[batch], stops[batch]
            )
            for batch in _batches(len(starts))
        ]
        return np.concatenate(batch_hashes)


def _batches(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WINDOWS_PER_SEARCH)
        for start in range(0, count, _WINDOWS_PER_SEARCH)
    )


class BenchmarkIndex:
    """Index of benchmark item fingerprints, grouped by word count, and their weighted shingles."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, overlap: OverlapConfig):
        self.item_ids, self.overlap = item_ids, overlap
        items = _ShingledChunk(texts, overlap.shingle_words)
        shingles = items.shingles[items.firsts]
        self.known = HashSet(shingles)
        # Key each (shingle, item) pair by the shingle hash plus the item index.
        self.members, first_indices = np.unique(
            shingles.view(np.int64) + items.rows, return_index=True
        )
        self.member_weights = items.shingle_weights(items.firsts[first_indices]).astype(
            np.int32
        )
        self.item_weights = np.bincount(
            items.rows[first_indices], self.member_weights, len(texts)
        )

        self.by_length: dict[int, tuple[np.ndarray, HammingIndex]] = {}
        counts = items.words.counts
        for length in np.unique(counts[counts >= overlap.shingle_words]).tolist():
            item_indices = np.flatnonzero(counts == length)
            starts = items.words.bounds[item_indices]
            fingerprints = items.fingerprints(starts, starts + length)
            self.by_length[length] = item_indices, HammingIndex(
                fingerprints, overlap.radius
            )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching window for every benchmark item found in each text."""
        found = np.concatenate([np.empty(0, _MATCH_DTYPE), *self._search(texts)])
        found = found[np.lexsort((found["start"], -found["similarity"]))]
        _, best = np.unique(
            found["row"] * len(self.item_ids) + found["item"], return_index=True
        )
        fields = {name: found[name][best] for name in ("start", "stop", "similarity")}
        matches = to_struct_array(
            item_id=self.item_ids.take(found["item"][best]), **fields
        )
        return to_list_array(
            matches, np.bincount(found["row"][best], minlength=len(texts))
        )

    def _search(self, texts: pa.Array) -> Iterator[np.ndarray]:
        docs = _ShingledChunk(texts, self.overlap.shingle_words)
        hits, _ = self.known.find(docs.shingles)
        for length, (item_indices, index) in self.by_length.items():
            starts, stops = self._windows(
                docs, hits, length, self.item_weights[item_indices].min()
            )
            for batch in _batches(len(starts)):
                windows, neighbors = index.within_radius(
                    docs.fingerprints(starts[batch], stops[batch])
                )
                windows += batch.start
                yield self._verified(
                    docs, starts[windows], stops[windows], item_indices[neighbors]
                )

    def _windows(
        self,
        docs: _ShingledChunk,
        hits: np.ndarray,
        length: int,
        min_item_weight: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return windows of `length` words whose shingle `hits` could reach the threshold."""
        shingle_words = self.overlap.shingle_words
        bounds = docs.words.bounds
        windows_per_hit = np.minimum(
            np.diff(hits, prepend=-1), length - shingle_words + 1
        )
        starts = concat_ranges(hits - windows_per_hit + 1, windows_per_hit)
        rows = docs.row_of_word[starts]
        stops = np.minimum(starts + length, bounds[rows + 1])
        is_valid_window = (stops - starts == length) | (starts == bounds[rows])

        cumulative_weights = counts_to_offsets(docs.shingle_weights(hits))
        low, high = np.searchsorted(hits, (starts, stops - shingle_words + 1))
        max_similarity = (
            cumulative_weights[high] - cumulative_weights[low]
        ) / min_item_weight
        can_match = is_valid_window & (max_similarity >= self.overlap.similarity)
        return starts[can_match], stops[can_match]

    def _verified(
        self,
        docs: _ShingledChunk,
        starts: np.ndarray,
        stops: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates whose exact similarity meets the threshold."""
        counts = stops - starts - self.overlap.shingle_words + 1
        candidate_indices = parent_indices(counts)
        member_keys = (
            docs.shingles[concat_ranges(starts, counts)].view(np.int64)
            + items[candidate_indices]
        )
        matched, member_indices = find_sorted(self.members, member_keys)
        unique_pairs = np.unique(
            candidate_indices[matched] * len(self.members) + member_indices
        )
        candidate_indices, member_indices = np.divmod(unique_pairs, len(self.members))
        weights = np.bincount(
            candidate_indices, self.member_weights[member_indices], len(items)
        )
        candidates = np.empty(len(items), _MATCH_DTYPE)
        candidates["row"], candidates["item"] = docs.row_of_word[starts], items
        candidates["start"], candidates["stop"] = (starts, stops) - docs.words.bounds[
            candidates["row"]
        ]
        candidates["similarity"] = weights / self.item_weights[items]
        return candidates[candidates["similarity"] >= self.overlap.similarity]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's `matches` against the `benchmark` and a `contaminated` flag.

    A match has the `item_id`, the half-open word index range `start` to `stop`, and the
    `similarity` of the item's best window, with ties going to the earliest. A text shorter than an
    item is treated as one window. Null and empty texts never match, nor do items shorter than a
    shingle. Items are deduplicated, and an item with a null id can still match. Every document,
    including duplicates, is searched in full and independently. Empty input produces empty output.

    The benchmark is sized, then broadcast in blocks of about `block_bytes` of text. A block's index
    is roughly six times that size. Each additional block requires another pass over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", to_utf8_bytes())
    total_bytes = (
        items.agg(F.sum(zeroifnull(F.length("text")) + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    matches_type = f"array<struct<item_id: {id_type}, start: long, stop: long, similarity: double>>"

    def add_block_matches(df: DataFrame, block_id: int) -> DataFrame:
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        block = items.filter(in_block).distinct().toArrow()
        columns = (column.combine_chunks() for column in block.columns)
        index = BroadcastObject(spark, BenchmarkIndex(*columns, overlap))
        temp_col = unique_column_name(df)

        def search(texts: pa.Array) -> Columns:
            return {temp_col: index.get().matches(texts)}

        return (
            with_computed_columns(
                df, search, f"{temp_col} {matches_type}", to_utf8_bytes()
            )
            .withColumn("matches", sort_array(concat("matches", temp_col)))
            .drop(temp_col)
        )

    with_matches = add_block_matches(
        docs.withColumn("matches", array().cast(matches_type)), 0
    )
    for block_id in range(1, n_blocks):
        with_matches = add_block_matches(materialize(with_matches), block_id)
    return with_matches.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_items`, preserving the input columns."""
    packed = docs.select(struct("*").alias("doc"), "text")
    with_matches = find_benchmark_items(packed, benchmark, overlap)
    return with_matches.filter("NOT contaminated").select("doc.*")

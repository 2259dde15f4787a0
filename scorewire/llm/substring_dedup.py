"""Exact substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions both land in
the set after the same shift of less than `period` (Burkhardt and Kärkkäinen, 2003). Short word
n-grams, the *anchors*, are hashed only at those positions: 6 of every 31 for 50-word windows. Two
identical windows therefore share an anchor at the same offset, wherever they are in their documents.

Only anchors that occur in more than one document are extended to the full windows containing them.
Those windows are grouped by a 96-bit hash, so document pairs are never generated and the cost per
copy is the same whether a passage occurs in two documents or in a third of the corpus.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, struct, when

from scorewire.llm.arrays import (
    to_list_array,
    to_struct_array,
    buffers_to_texts,
    counts_to_offsets,
)
from scorewire.llm.documents import unique_column_name
from scorewire.llm.tasks import (
    Columns,
    iter_batch_chunks,
    to_utf8_bytes,
    with_computed_columns,
)
from scorewire.llm.words import CHECK_BASE, TokenizedChunk
from scorewire.storage.scratch import materialize, materialize_result

WINDOW_WORDS = 50

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# One occurrence of a hash in a document. `earlier` and `later` flag whether the hash is also known
# to occur in a document with a smaller or a larger id.
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "i8"), ("check", "i4"), ("doc_id", "i8"), ("earlier", "?"), ("later", "?")]
)
_OCCURRENCE_SCHEMA = (
    "key bigint, check int, doc_id bigint, earlier boolean, later boolean"
)
_SIGHTINGS_PER_MERGE = 2**19

_RESULT_SCHEMA = (
    "kept_text binary, removed_spans array<struct<start: bigint, stop: bigint>>, "
    "n_words bigint, n_removed bigint"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs in a document with a smaller id.

    Adds `kept_text`, `removed_spans` (half-open ranges of zero-based word indices), `n_words` and
    `n_removed`. Words are split on ASCII whitespace and compared exactly; whitespace around a
    removed span is preserved. Duplicates are detected on the original text, before any removal.

    Null, empty and short texts are unchanged, and long texts are searched without truncation.
    Rows with the same `doc_id`, including duplicate rows, are not deduplicated against each other.
    Rows with a null id are excluded from matching and keep their text. Empty input returns no rows.
    """
    search = _Search.for_windows(window_words)
    duplicates = materialize_result(
        docs.sparkSession, lambda: _find_repeated_windows(docs, search)
    )
    match_col = unique_column_name(docs)
    lookup = duplicates.select(struct("*").alias(match_col)).hint("shuffle_hash")
    joined = docs.join(lookup, col("doc_id") == col(match_col)["doc_id"], "left")
    return (
        with_computed_columns(
            joined, search.cut, _RESULT_SCHEMA, to_utf8_bytes(), col(match_col)["keys"]
        )
        .withColumn(
            "kept_text", when(isnotnull("text"), col("kept_text").cast("string"))
        )
        .drop(match_col)
    )


def _find_repeated_windows(docs: DataFrame, search: "_Search") -> DataFrame:
    """Return each document's window or full-text hash `keys` that occur in an earlier document."""
    texts = docs.select(to_utf8_bytes(), col("doc_id").cast("bigint")).filter(
        isnotnull("doc_id")
    )
    anchors = _compare_occurrences(texts, search.anchors)
    is_anchor = col("check") == 0
    shared_keys = materialize(
        _collect_keys_by_document(
            anchors.filter(col("earlier") | col("later") & is_anchor)
        )
    )
    candidates = texts.join(shared_keys.hint("shuffle_hash"), "doc_id").select(
        "text", "doc_id", "keys"
    )
    return _collect_keys_by_document(
        _compare_occurrences(candidates, search.extensions).filter("earlier")
    )


def _collect_keys_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(collect_set("key").alias("keys"))


def _compare_occurrences(
    rows: DataFrame, extract_occurrences: Callable[..., np.ndarray]
) -> DataFrame:
    """Extract hash occurrences from all rows and resolve `earlier` and `later` across the corpus.

    Each task first combines its occurrences map-side. Only the earliest occurrence of each key
    needs comparing with other tasks; the rest are already resolved and are salted by `doc_id`,
    which avoids hot keys in the shuffle.
    """

    def extract_and_merge(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_unmerged = [], 0
        for chunk in iter_batch_chunks(batches):
            buffer.append(extract_occurrences(*chunk))
            num_unmerged += len(buffer[-1])
            if num_unmerged >= _SIGHTINGS_PER_MERGE:
                earliest, duplicates = _merge_occurrences(buffer)
                yield _to_record_batch(duplicates)
                buffer, num_unmerged = [earliest], 0
                if len(earliest) >= _SIGHTINGS_PER_MERGE:
                    yield _to_record_batch(buffer.pop())
        if buffer:
            yield from map(_to_record_batch, _merge_occurrences(buffer))

    doc_id = col("doc_id")
    earlier = col("earlier")
    later = col("later")
    key_window = Window.partitionBy("key", "check", when(earlier, doc_id))
    return rows.mapInArrow(extract_and_merge, _OCCURRENCE_SCHEMA).withColumns(
        {
            "earlier": earlier | (F.min(doc_id).over(key_window) < doc_id),
            "later": later | (F.max(doc_id).over(key_window) > doc_id),
        }
    )


def _merge_occurrences(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Split occurrences into the earliest for each key and its duplicates in later documents."""
    occurrences = np.concatenate(parts)
    occurrences = occurrences.take(np.argsort(occurrences["key"]))
    is_group_start = np.ones(len(occurrences), bool)
    is_group_start[1:] = (np.diff(occurrences["key"]) != 0) | (
        np.diff(occurrences["check"]) != 0
    )
    group_starts = np.flatnonzero(is_group_start)
    earliest = occurrences.take(group_starts)
    earliest["doc_id"] = np.minimum.reduceat(occurrences["doc_id"], group_starts)
    is_later = occurrences["doc_id"] > earliest["doc_id"][np.cumsum(is_group_start) - 1]
    earliest["later"] = np.logical_or.reduceat(
        is_later | occurrences["later"], group_starts
    )
    duplicates = occurrences.compress(is_later)
    duplicates["earlier"] = True
    return earliest, duplicates


def _make_occurrences(
    keys: np.ndarray, checks: np.ndarray | int, doc_ids: np.ndarray
) -> np.ndarray:
    occurrences = np.zeros(len(keys), _OCCURRENCE_DTYPE)
    occurrences["key"], occurrences["check"], occurrences["doc_id"] = (
        keys,
        checks,
        doc_ids,
    )
    return occurrences


def _to_record_batch(seen: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(seen[name]) for name in _OCCURRENCE_DTYPE.names}
    )


def _hash_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's key and check hash. The check is never 0, which marks an anchor."""
    digests = b"".join(
        hashlib.sha256(text or b"").digest() for text in texts.to_pylist()
    )
    digest_parts = np.frombuffer(digests, np.uint64)
    return digest_parts[0::4], digest_parts[1::4] | 1


def _is_in_row_list(lists: pa.Array, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that are present in their own row's list."""
    row_salted_keys = (
        lists.flatten().to_numpy() + lists.value_parent_indices().to_numpy()
    )
    return pc.is_in(keys.view(np.int64) + rows, pa.array(row_salted_keys)).to_numpy(
        zero_copy_only=False
    )


@dataclass(frozen=True)
class _Search:
    """The three passes over a chunk of texts: anchor hashing, window extension and span removal."""

    window_words: int
    period: int

    @classmethod
    def for_windows(cls, window_words: int) -> "_Search":
        """Choose the sparsest cover whose anchors exceed a third of a window, so that few match."""
        if window_words < 1:
            raise ValueError("a window has at least one word")
        periods = (
            period
            for period in DIFFERENCE_COVERS
            if 3 * (period - 1) < 2 * window_words
        )
        return cls(window_words, max(periods))

    def _anchors(
        self, words: TokenizedChunk
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start word index and hash key of every anchor."""
        length = self.window_words - self.period + 1
        rows, starts = words.windows(length)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        selected = np.flatnonzero(in_cover[(starts - words.bounds[rows]) % self.period])
        return (
            rows[selected],
            starts[selected],
            words.run_hashes(starts[selected], length),
        )

    def anchors(self, texts: pa.Array, doc_ids: pa.Array) -> np.ndarray:
        """Return anchor occurrences, plus full-text ones so that exact duplicates skip extension."""
        words = TokenizedChunk(texts)
        ids = doc_ids.to_numpy()
        rows, _, keys = self._anchors(words)
        text_occurrences = _make_occurrences(*_hash_texts(texts), ids)[
            words.counts >= self.window_words
        ]
        return np.concatenate((_make_occurrences(keys, 0, ids[rows]), text_occurrences))

    def extensions(
        self, texts: pa.Array, doc_ids: pa.Array, shared_keys: pa.Array
    ) -> np.ndarray:
        """Return occurrences of windows that contain a shared anchor, and of exact duplicate texts."""
        words = TokenizedChunk(texts)
        ids = doc_ids.to_numpy()
        text_occurrences = _make_occurrences(*_hash_texts(texts), ids)
        text_occurrences["earlier"] = is_exact_dup = _is_in_row_list(
            shared_keys, np.arange(len(ids)), text_occurrences["key"]
        )
        rows, starts, keys = self._anchors(words)
        is_shared_anchor = np.zeros(len(words.starts), bool)
        is_shared_anchor[starts] = (
            _is_in_row_list(shared_keys, rows, keys) & ~is_exact_dup[rows]
        )
        anchor_prefix_sums = counts_to_offsets(is_shared_anchor)

        rows, starts = words.windows(self.window_words)
        has_shared_anchor = (
            anchor_prefix_sums[starts + self.period] > anchor_prefix_sums[starts]
        )
        rows = rows[has_shared_anchor]
        starts = starts[has_shared_anchor]
        keys = words.run_hashes(starts, self.window_words)
        checks = words.run_hashes(starts, self.window_words, CHECK_BASE)
        return np.concatenate(
            (_make_occurrences(keys, checks, ids[rows]), text_occurrences[is_exact_dup])
        )

    def cut(self, texts: pa.Array, duplicate_keys: pa.Array) -> Columns:
        """Merge duplicate windows into spans and remove those spans from the texts."""
        words = TokenizedChunk(texts)
        num_texts = len(texts)
        is_exact_dup = _is_in_row_list(
            duplicate_keys, np.arange(num_texts), _hash_texts(texts)[0]
        )
        rows, starts = words.windows(self.window_words)
        keys = words.run_hashes(starts, self.window_words)
        is_duplicate = is_exact_dup[rows] | _is_in_row_list(duplicate_keys, rows, keys)
        rows, starts = rows[is_duplicate], starts[is_duplicate]

        is_span_start = np.ones(len(rows), bool)
        is_span_start[1:] = (np.diff(rows) != 0) | (np.diff(starts) > self.window_words)
        span_starts = starts[is_span_start]
        span_stops = starts[np.roll(is_span_start, -1)] + self.window_words

        def sum_per_text(span_values: np.ndarray | None) -> np.ndarray:
            return np.bincount(rows[is_span_start], span_values, num_texts).astype(
                np.int64
            )

        byte_ranges = np.column_stack(
            (words.starts[span_starts], words.stops[span_stops - 1])
        )
        segment_lengths = np.diff(
            byte_ranges.ravel(), prepend=0, append=len(words.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        output_lengths = np.diff(words.byte_bounds) - sum_per_text(
            segment_lengths[1::2]
        )
        text_offsets = words.bounds[rows[is_span_start]]
        spans = to_struct_array(
            start=span_starts - text_offsets, stop=span_stops - text_offsets
        )
        return {
            "kept_text": buffers_to_texts(
                words.data[keep_mask], counts_to_offsets(output_lengths)
            ),
            "removed_spans": to_list_array(spans, sum_per_text(None)),
            "n_words": words.counts,
            "n_removed": sum_per_text(span_stops - span_starts),
        }

"""SentencePiece encoding with the Unigram model's Viterbi search (Kudo, 2018), and decoding.

Each text is prefixed with a space, spaces represent the marker `▁`, and the segmentation with
the highest total log score is chosen. Out-of-vocabulary characters can fall back to byte pieces.
Text is not normalized. The vocabulary is broadcast to each task, so no shuffle is needed.
"""

import os
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from scorewire.llm.arrays import (
    to_list_array,
    buffers_to_texts,
    counts_to_offsets,
    texts_to_buffers,
    concat_ranges,
)
from scorewire.llm.double_array import DoubleArrayTrie
from scorewire.llm.tasks import (
    Columns,
    BroadcastObject,
    to_utf8_bytes,
    with_computed_columns,
)

WORD_BOUNDARY_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = ord(" ")
_UNKNOWN_TEXT = " ⁇ ".encode()

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0


class Vocabulary:
    """SentencePiece pieces and their log scores, indexed by id.

    `pieces` is None for ids that are never matched against text: control symbols, `unknown_id`,
    and the 256 `byte_ids`, which are keyed by byte value.
    """

    def __init__(
        self,
        pieces: Sequence[str | None],
        scores: Sequence[float],
        byte_ids: Mapping[int, int],
        unknown_id: int,
    ):
        if len(byte_ids) != 256:
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        # Store pieces with spaces instead of markers, so a literal marker in the input falls back
        # to bytes and survives decoding.
        piece_bytes = {
            i: text.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for i, text in enumerate(pieces)
            if text
        }
        self.trie = DoubleArrayTrie({text: i for i, text in piece_bytes.items()})
        self.scores = np.array(scores, float)
        self.byte_ids = np.array([byte_ids[byte] for byte in range(256)])
        self.unknown_id = unknown_id
        self.fallback_score = (
            self.scores[list(piece_bytes)].min(initial=0) - _FALLBACK_PENALTY
        )
        self._spans_words = any(
            b" " in text.lstrip(b" ") for text in piece_bytes.values()
        )
        piece_bytes |= {i: bytes([byte]) for byte, i in byte_ids.items()}
        piece_bytes[unknown_id] = _UNKNOWN_TEXT
        self._spellings = pa.array(
            [piece_bytes.get(i, b"") for i in range(len(pieces))]
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

        BPE models store integer ranks instead of log scores. These are converted to log
        probabilities using Zipf's law, so the ids match the model's but the segmentation can
        differ from the one its BPE merges produce.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        pieces = model.id_to_piece(ids)
        scores = np.array(model.get_score(ids))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_text = ~np.any([check(ids) for check in special_checks], axis=0)
        if np.all(scores == np.round(scores)):
            ranks = np.argsort(np.argsort(-scores[is_text], kind="stable")) + 1
            scores[is_text] = -np.log(ranks * np.sum(1 / ranks))
        return cls(
            [piece if usable else None for piece, usable in zip(pieces, is_text)],
            scores,
            {
                int(pieces[i][1:-1], 16): i
                for i in np.flatnonzero(model.is_byte(ids)).tolist()
            },
            model.unk_id(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 texts as token ids. Each distinct word in a chunk is segmented only once."""
        data, text_offsets = texts_to_buffers(texts)
        has_text = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][has_text], _SPACE)
        text_offsets = text_offsets + counts_to_offsets(has_text)

        is_word_start = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = buffers_to_texts(data, word_offsets).dictionary_encode()
        word_tokens = self._cut(words.dictionary).take(words.indices)
        token_offsets = word_tokens.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, word_tokens.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by `encode`."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self.unknown_id)
        data, piece_offsets = texts_to_buffers(self._spellings.take(ids))
        text_offsets = piece_offsets[
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = buffers_to_texts(data, text_offsets)
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, len(data)), texts
        )

    def _cut(self, words: pa.Array) -> pa.Array:
        data, offsets = texts_to_buffers(words)
        starts, stops, ids, scores = self._lattice(data, offsets)
        best_path = _viterbi_path(starts, stops, scores, len(data))
        counts = np.diff(np.searchsorted(starts[best_path], offsets))
        return to_list_array(ids[best_path].astype(np.int32), counts)

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the starts, stops, ids and scores of all pieces that occur within a word."""
        is_char_start = (data & 0xC0) != 0x80
        char_starts = np.flatnonzero(is_char_start)
        char_sizes = np.diff(char_starts, append=len(data))
        char_stops = np.repeat(char_starts + char_sizes, char_sizes)
        word_stops = np.repeat(offsets[1:], np.diff(offsets))

        edges, has_piece = [], np.zeros(len(data), bool)
        for starts, stops, ids in self.trie.prefixes(
            data, char_starts, word_stops[char_starts]
        ):
            edges.append((starts, stops, ids, self.scores[ids]))
            has_piece[starts[stops == char_stops[starts]]] = True
        fallback_starts = concat_ranges(
            char_starts[~has_piece[char_starts]], char_sizes[~has_piece[char_starts]]
        )
        penalties = is_char_start[fallback_starts] * self.fallback_score
        edges.append(
            (
                fallback_starts,
                fallback_starts + 1,
                self.byte_ids[data[fallback_starts]],
                penalties,
            )
        )
        return [np.concatenate(parts) for parts in zip(*edges)]


def _viterbi_path(
    starts: np.ndarray, stops: np.ndarray, scores: np.ndarray, end: int
) -> np.ndarray:
    """Return the edge indices, in order, of the highest-scoring path from 0 to `end`.

    The lattice is split at positions that no edge crosses, and the Viterbi search is vectorized
    across the resulting segments.
    """
    reach = np.zeros(end + 1, np.int64)
    np.maximum.at(reach, starts + 1, stops)
    is_boundary = np.maximum.accumulate(reach) <= np.arange(end + 1)
    boundaries = np.flatnonzero(is_boundary)
    steps = concat_ranges(0, np.diff(boundaries))[starts]
    edges_by_step = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(end + 1, -np.inf)
    backpointers = np.zeros(end + 1, np.int64)
    for step, (low, high) in enumerate(
        pairwise(counts_to_offsets(np.bincount(steps)).tolist())
    ):
        edges = edges_by_step[low:high]
        totals = scores[edges] + (best_scores[starts[edges]] if step else 0.0)
        is_better = totals > best_scores[stops[edges]]
        edges = edges[is_better]
        best_scores[stops[edges]], backpointers[stops[edges]] = totals[is_better], edges

    on_path = np.zeros(end + 1, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether decoding restores the text).

    Null and empty texts have no tokens and count as successful round trips. Texts are never
    truncated, and literal control symbols are treated as ordinary text. Ties between segmentations
    are broken in favour of the longer last piece. Rows, including duplicates, are encoded
    independently. Empty input produces empty output.
    """
    broadcast_vocab = BroadcastObject(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> Columns:
        ids = broadcast_vocab.get().encode(texts)
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "round_trips": pc.equal(broadcast_vocab.get().decode(ids), texts).fill_null(
                True
            ),
        }

    schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
    return with_computed_columns(docs, encode, schema, to_utf8_bytes())


def decode_documents(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into a `text` column.

    A null or empty list decodes to an empty string. Control symbols are dropped, null and unknown
    ids decode to ` ⁇ `, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    broadcast_vocab = BroadcastObject(df.sparkSession, vocabulary)

    def decode(id_lists: pa.Array) -> Columns:
        return {"text": broadcast_vocab.get().decode(id_lists)}

    decoded = with_computed_columns(df, decode, "text binary", col("token_ids"))
    return decoded.withColumn("text", to_utf8_bytes().cast("string"))

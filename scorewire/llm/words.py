"""Vectorized text normalization, tokenization, and 64-bit hashing of words and n-grams."""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewire.llm.arrays import (
    buffers_to_texts,
    counts_to_offsets,
    texts_to_buffers,
    mix64,
    parent_indices,
    concat_ranges,
)

_SPACE, _TAB, _RETURN = b" \t\r"
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_ALNUM_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# Bases for two independent polynomial hashes. Both are odd, so they are invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
CHECK_BASE = 0xD1342543DE82EF95


def _read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    sliding_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase UTF-8 texts in any script and replace all but letters, marks and digits with spaces."""
    lowered, offsets = texts_to_buffers(pc.utf8_lower(texts.cast(pa.string())))
    data = np.frombuffer(bytearray(lowered).translate(_ASCII_ALNUM_TABLE), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    char_lengths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    codes, code_indices = np.unique(
        _read_uint64(data, lead_positions, char_lengths), return_inverse=True
    )
    characters = (code.to_bytes(4, "little").decode()[0] for code in codes.tolist())
    is_separator = np.array(
        [unicodedata.category(c)[0] not in "LMN" for c in characters], bool
    )
    replace_mask = is_separator[code_indices]
    data[concat_ranges(lead_positions[replace_mask], char_lengths[replace_mask])] = (
        _SPACE
    )
    return buffers_to_texts(data, offsets)


class TokenizedChunk:
    """A chunk of texts split on ASCII whitespace, with words indexed consecutively across texts.

    Word `i` is `data[starts[i]:stops[i]]`. Text `t` has `counts[t]` words, starting at `bounds[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = texts_to_buffers(texts)
        in_word = np.zeros(len(self.data) + 2, bool)
        in_word[1:-1] = (self.data != _SPACE) & (
            (self.data < _TAB) | (self.data > _RETURN)
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.stops = np.flatnonzero(is_boundary & prev_in_word)
        self.lengths = self.stops - self.starts
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _heads(self) -> np.ndarray:
        return _read_uint64(self.data, self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed over all of its bytes."""
        sums = mix64(self._heads) + self.lengths.view(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_block_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = _read_uint64(
            self.data,
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        block_hashes = mix64(mix64(blocks) + byte_offsets.view(np.uint64))
        sums[long_words] += np.add.reduceat(
            block_hashes, counts_to_offsets(extra_block_counts)[:-1]
        )
        return mix64(sums)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` bytes of each word. `length` must be at most 8."""
        return mix64(self._heads & _LOW_BYTE_MASKS[length])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every `length`-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return parent_indices(counts), concat_ranges(self.bounds[:-1], counts)

    def run_hashes(
        self, word_offsets: np.ndarray, lengths: np.ndarray | int, base: int = BASE
    ) -> np.ndarray:
        """Compute the rolling hash of each word n-gram, in constant time regardless of its length."""

        def powers(factor: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), factor, np.uint64))

        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes * powers(base), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[word_offsets + lengths] - prefix_sums[word_offsets])
            * powers(pow(base, -1, 2**64))[word_offsets]
        )

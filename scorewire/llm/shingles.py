"""Word shingle sets and exact Jaccard similarity predicates.

A *pair* is a row with the columns of two sets, where the second set's are prefixed with `other_`.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, bit_count, col, least, size

from scorewire.llm.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    unique_per_list,
)
from scorewire.llm.words import TokenizedChunk

_BITMAP_WORDS = 16
_BITMAP_BITS = 64 * _BITMAP_WORDS


def with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix every column except `join_keys` with `other_`, to form the second side of a pair."""
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def compute_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compute a 1,024-bit bitmap per set, in which each shingle flips one bit (Sandes et al., 2020)."""
    bit_indices = parent_indices(sizes) * _BITMAP_BITS + (
        shingles.view(np.int64) & (_BITMAP_BITS - 1)
    )
    parities = (
        np.bincount(bit_indices, minlength=len(sizes) * _BITMAP_BITS).astype(np.uint8)
        & 1
    )
    return to_list_array(
        np.packbits(parities).view(np.int64), np.full(len(sizes), _BITMAP_WORDS)
    )


@dataclass(frozen=True)
class ShingleSimilarity:
    """A minimum Jaccard similarity of `percent`, over shingles that are `words` words long."""

    percent: int = 80
    words: int = 5

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.words < 1:
            raise ValueError(
                "similarity takes 50 to 100 percent, of shingles of one word or more"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the count per text.

        Only ASCII letters are lowercased. A text shorter than the shingle length yields a single
        shingle, or none if it has no words.
        """
        words = TokenizedChunk(pc.ascii_lower(texts.cast(pa.string())))
        lengths = np.minimum(words.counts, self.words)
        counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        hashes = words.run_hashes(
            concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        return unique_per_list(hashes, counts)[:2]

    def is_reached(self, overlap: Column) -> Column:
        """Check whether `overlap` shared shingles meet the threshold for `size` and `other_size`."""
        total_size = col("size") + col("other_size")
        return (
            overlap.cast("bigint") * (100 + self.percent) >= total_size * self.percent
        )

    def is_possible(self) -> Column:
        """Prefilter pairs by size and `bitmap`, with no false negatives.

        The bitmaps' Hamming distance is a lower bound on the number of differing shingles.
        """
        bitmap = col("bitmap")
        other_bitmap = col("other_bitmap")
        bit_counts = (
            bit_count(bitmap[i].bitwiseXOR(other_bitmap[i]))
            for i in range(_BITMAP_WORDS)
        )
        hamming_distance = reduce(operator.add, bit_counts)
        max_overlap = (col("size") + col("other_size") - hamming_distance) / 2
        return self.is_reached(least("size", "other_size")) & self.is_reached(
            max_overlap
        )

    def holds(self) -> Column:
        """Check whether a pair meets the threshold, using its full `shingles` sets."""
        return self.is_reached(size(array_intersect("shingles", "other_shingles")))

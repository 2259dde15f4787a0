"""SimHash fingerprints of word windows (Charikar, 2002), and exact Hamming-distance search."""

import math

import numpy as np

from scorewire.llm.arrays import counts_to_offsets, parent_indices, concat_ranges

_FINGERPRINT_BITS = 64


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return each word window's fingerprint: the weighted bitwise majority of its word hashes.

    Windows must be sorted by position, so that overlapping windows can share prefix sums.
    """
    segment_lengths = np.minimum(stops, np.append(starts[1:], stops[-1:])) - starts
    word_indices = concat_ranges(starts, segment_lengths)
    offsets = counts_to_offsets(segment_lengths)[:-1]
    signs = (
        np.unpackbits(hashes[word_indices].view(np.uint8))
        .view(np.int8)
        .reshape(-1, _FINGERPRINT_BITS)
        * 2
        - 1
    )
    prefix_sums = np.zeros((len(word_indices) + 1, _FINGERPRINT_BITS), np.int32)
    np.cumsum(
        signs * weights[word_indices, None].astype(np.int32),
        axis=0,
        out=prefix_sums[1:],
    )
    return np.packbits(
        prefix_sums[offsets + stops - starts] > prefix_sums[offsets]
    ).view(np.uint64)


class HammingIndex:
    """Index for Hamming-radius search using multi-index hashing (Norouzi et al., 2012).

    Fingerprints are split into blocks. If two differ in at most `radius` bits, at least one block
    differs in at most `radius // num_blocks` bits, so probing those buckets finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        def estimate_query_cost(width: int) -> float:
            num_blocks = _FINGERPRINT_BITS // width
            num_probes = num_blocks * sum(
                math.comb(width, bits) for bits in range(radius // num_blocks + 1)
            )
            return num_probes * (1 + len(fingerprints) / 2**width)

        self.fingerprints = fingerprints
        self.radius = radius
        self._width = min((4, 8, 16), key=estimate_query_cost)
        num_blocks = _FINGERPRINT_BITS // self._width
        block_values = np.arange(2**self._width)
        self._flips = block_values[
            np.bitwise_count(block_values) <= radius // num_blocks
        ]
        buckets = self._slots(fingerprints).ravel()
        self._entries = np.argsort(buckets) // num_blocks
        self._bounds = counts_to_offsets(
            np.bincount(buckets, minlength=num_blocks << self._width)
        )

    def _slots(self, fingerprints: np.ndarray) -> np.ndarray:
        block_indices = np.arange(_FINGERPRINT_BITS // self._width)
        shifted = fingerprints.view(np.int64)[:, None] >> block_indices * self._width
        return block_indices << self._width | shifted & (2**self._width - 1)

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        probes = self._slots(queries)[:, :, None] ^ self._flips
        counts = self._bounds[probes + 1] - self._bounds[probes]
        query_indices = parent_indices(counts.sum(axis=(1, 2)))
        candidates = self._entries[
            concat_ranges(self._bounds[probes].ravel(), counts.ravel())
        ]
        is_match = (
            np.bitwise_count(queries[query_indices] ^ self.fingerprints[candidates])
            <= self.radius
        )
        pairs = np.unique(
            query_indices[is_match] * len(self.fingerprints) + candidates[is_match]
        )
        return np.divmod(pairs, len(self.fingerprints))

"""An LSH forest (Bawa et al., 2005), implemented as multiple sort orders of MinHash signatures.

Each set has one path of MinHash values per tree. The first six are hashed into the `root`, and
the next eight each contribute one byte of the `branch`. Sorting by path makes sets with a long
common prefix adjacent. Each leaf uses the shortest prefix shared by at most `leaf_size` sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from scorewire.llm.arrays import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    mix64,
)

PATHS_TYPE = "array<struct<root: bigint, branch: bigint>>"

_ROOT_DEPTH, _BRANCH_DEPTH = 6, 8
_BYTE_LIMITS = 1 << 8 * np.arange(_BRANCH_DEPTH, dtype=np.uint64)


@dataclass(frozen=True)
class Forest:
    """An LSH forest with the given number of `trees` and at most `leaf_size` sets per leaf."""

    trees: int
    leaf_size: int = 16

    @classmethod
    def for_similarity(
        cls, percent: int, false_negative_rate: float = 1e-5
    ) -> "Forest":
        """Size a forest so a pair at the threshold shares no root at most at `false_negative_rate`."""
        tree_miss_rate = max(1 - (percent / 100) ** _ROOT_DEPTH, false_negative_rate)
        return cls(math.ceil(math.log(false_negative_rate) / math.log(tree_miss_rate)))

    def paths(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute each set's path in every tree. Empty sets have no paths."""
        depth = _ROOT_DEPTH + _BRANCH_DEPTH
        seeds = mix64(np.arange(1, self.trees * depth + 1, dtype=np.uint64))
        values = (shingles >> 32).astype(np.uint32)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        minhashes = np.empty((len(starts), len(seeds)), np.uint64)
        permuted = np.empty_like(values)
        for i, factor in enumerate(seeds.astype(np.uint32) | 1):
            minhashes[:, i] = np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts
            )
        labels = mix64(minhashes + seeds).reshape(-1, depth)
        roots = labels[:, :_ROOT_DEPTH].sum(axis=1)
        branches = (labels[:, _ROOT_DEPTH:] % 256 * _BYTE_LIMITS).sum(axis=1)
        paths = to_struct_array(
            root=roots.view(np.int64), branch=branches.view(np.int64)
        )
        return to_list_array(paths, (sizes > 0) * self.trees)

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Generate candidate pairs of a `node` and a larger `other_node` from each node's `paths`.

        Each node is paired with fewer than `leaf_size` successors per tree. A self-pair flags a
        node that may be missing candidates with the same root, because the root is oversized or
        lies on a batch boundary. All trees are sorted together and range-partitioned evenly,
        regardless of root boundaries.
        """
        sort_keys = ("root", "branch", "node")
        return (
            nodes.select(inline("paths"), "node")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(self._scan, "node bigint, other_node bigint")
            .distinct()
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, branches, nodes = (column.to_numpy() for column in batch.columns)
            pairs = nodes[self._pairs(roots, branches.view(np.uint64))]
            yield pa.record_batch(
                {"node": pairs.min(axis=0), "other_node": pairs.max(axis=0)}
            )

    def _pairs(self, roots: np.ndarray, branches: np.ndarray) -> np.ndarray:
        def common_prefix_length(offset: int) -> np.ndarray:
            """Return the branch prefix length shared with the path `offset` ahead (-1 if roots differ)."""
            suffix_lengths = np.searchsorted(
                _BYTE_LIMITS, branches[:-offset] ^ branches[offset:], "right"
            )
            return np.where(
                roots[:-offset] == roots[offset:], _BRANCH_DEPTH - suffix_lengths, -1
            )

        # If more than `leaf_size` paths share a prefix, all of them need a longer one.
        overflow_depths = common_prefix_length(self.leaf_size)
        depths = np.zeros(len(roots), int)
        for shift in range(self.leaf_size + 1):
            window = depths[shift : shift + len(overflow_depths)]
            np.maximum(window, overflow_depths + 1, out=window)

        incomplete = np.flatnonzero(
            (depths > 0) | (roots == roots[0]) | (roots == roots[-1])
        )
        pairs = [(incomplete, incomplete)]
        for offset in range(1, self.leaf_size):
            indices = np.flatnonzero(
                common_prefix_length(offset) >= (depths[:-offset] if offset > 1 else 0)
            )
            pairs.append((indices, indices + offset))
        return np.concatenate(pairs, axis=1)

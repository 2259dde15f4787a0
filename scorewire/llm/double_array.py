"""A double-array trie over bytes (Aoe, 1989) with vectorized common-prefix search."""

from collections.abc import Iterator, Mapping
from itertools import count, groupby

import numpy as np

_ROOT, _NONE, _BYTE_VALUES = 0, -1, 256


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integer ids.

    A byte transitions from `state` to `target = base[state] + byte` if `check[target] == state`.
    """

    def __init__(self, key_to_id: Mapping[bytes, int]):
        bases, checks, values = {}, {}, {}
        # Branching states search for free slots ahead of single-child states, which fill the gaps.
        search_from = {True: _BYTE_VALUES, False: _BYTE_VALUES}
        stack = [(_ROOT, 0, sorted(key_to_id))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state] = key_to_id[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            is_branch = len(children) > 1
            min_byte = min(children)
            offsets = count(search_from[is_branch] - min_byte)
            base = next(
                offset
                for offset in offsets
                if not any(offset + byte in checks for byte in children)
            )
            bases[state], search_from[is_branch] = base, base + min_byte
            for byte, group in children.items():
                checks[base + byte] = state
                stack.append((base + byte, depth + 1, group))

        def to_dense_array(entries: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(max(checks, default=0) + _BYTE_VALUES, default)
            array[list(entries)] = list(entries.values())
            return array

        self.base = to_dense_array(bases, 0)
        self.check = to_dense_array(checks, _NONE)
        self.value = to_dense_array(values, _NONE)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the keys in `data` that begin at `starts` and end at or before `limits`.

        Yields the starts, stops and ids of the matches for each key length, shortest first.
        """
        states, length = np.full(len(starts), _ROOT), 0
        while len(starts):
            targets = self.base[states] + data[starts + length]
            has_transition = self.check[targets] == states
            length += 1
            ids = self.value[targets]
            matched = np.flatnonzero(has_transition & (ids != _NONE))
            yield starts[matched], starts[matched] + length, ids[matched]
            active = np.flatnonzero(has_transition & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            states = targets[active]

"""A double-array trie of byte strings (Aoe, "An efficient digital search algorithm", 1989).

The child of `node` for `byte` is slot `base[node] + byte`, provided `check[slot] == node`.
Each transition takes two array reads, so traversal can be vectorized over all positions in a text.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

ALPHABET_SIZE = 256
NONE = -1


def _find_free_base(occupied: bytearray, labels: list[int], search_from: int) -> int:
    """Find the first base with free child slots from `search_from`, growing `occupied` to fit."""
    slot = max(search_from, labels[0])
    while True:
        slot = occupied.find(0, slot)
        occupied.extend(bytes(max(slot + 2 * ALPHABET_SIZE - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base
        slot += 1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie rooted at node 0. `value` holds each key's value at its terminal node, else -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray([1]) + bytes(2 * ALPHABET_SIZE)
        base, check, value = {}, {}, {}
        # Resume from the last slot used for each child count, leaving gaps to smaller nodes.
        last_slot = [0] * (ALPHABET_SIZE + 1)
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if children:
                base[node] = _find_free_base(
                    occupied, list(children), last_slot[len(children)]
                )
                last_slot[len(children)] = base[node] + min(children)
            for byte, child_keys in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, child_keys))

        def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, NONE), to_dense(value, NONE))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of keys matching `data` at `starts`, shortest first.

        Matches never cross a position marked in `is_boundary`. The end of the data must be marked.
        """
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            children = self.base[nodes] + data[ends]
            exists = self.check[children] == nodes
            values, ends = self.value[children], ends + 1
            matched = np.flatnonzero(exists & (values != NONE))
            yield starts[matched], ends[matched], values[matched]
            active = np.flatnonzero(exists & ~is_boundary[ends])
            starts = starts[active]
            ends = ends[active]
            nodes = children[active]

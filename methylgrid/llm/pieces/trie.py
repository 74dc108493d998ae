"""Double-array trie of byte strings (Aoe 1989), with search vectorized over all text positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np

# Sentinel label that appears in no key, so matches cannot run past the end of a text.
STOP_LABEL = 256
_ROOT_STATE = 0


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where byte ``c`` transitions state ``s`` to ``t = base[s] + c`` if ``check[t] == s``.

    ``value[t]`` is the value of the key that ends at state ``t``, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys, allocating slots for each state's children first-fit."""
        base, check, value = {}, {}, {}
        used = bytearray(b"\x01" * STOP_LABEL)
        first_free = multi_child_start = 0
        queue = deque([(_ROOT_STATE, 0, sorted(values))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = values[keys.pop(0)]
            children = {
                label: list(child_keys)
                for label, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            used.extend(bytes(max(0, used.rfind(1) + 2 * STOP_LABEL - len(used))))
            first_free = used.find(0, first_free)
            # A single child fits any free slot. Multi-child states skip gaps that earlier ones rejected.
            slot = first_free if len(children) == 1 else used.find(0, multi_child_start)
            min_label = min(children)
            while any(used[slot - min_label + label] for label in children):
                slot = used.find(0, slot + 1)
            if len(children) > 1:
                multi_child_start = slot
            base[state] = slot - min_label
            for label, child_keys in children.items():
                child = base[state] + label
                used[child], check[child] = 1, state
                queue.append((child, depth + 1, child_keys))
        size = used.rfind(1) + STOP_LABEL + 1
        return cls(
            _table(base, size, 0), _table(check, size, -1), _table(value, size, -1)
        )

    def matches(
        self, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(length, starts, values)`` for the matching keys of each length.

        ``labels`` must end with ``STOP_LABEL``.
        """
        starts = np.arange(len(labels))
        states = np.full(len(labels), _ROOT_STATE, np.int32)
        for length in count(1):
            next_states = self.base[states] + labels[starts + (length - 1)]
            active = np.flatnonzero(self.check[next_states] == states)
            if not len(active):
                return
            starts = starts[active]
            states = next_states[active]
            values = self.value[states]
            matched = np.flatnonzero(values >= 0)
            if len(matched):
                yield length, starts[matched], values[matched]


def _table(entries: Mapping[int, int], size: int, fill_value: int) -> np.ndarray:
    table = np.full(size, fill_value, np.int32)
    table[list(entries)] = list(entries.values())
    return table

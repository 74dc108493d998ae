"""Re-Pair compression of a sequence of ids (Larsson and Moffat 2000), with random access.

The classic algorithm replaces only the most frequent pair at each step. Here, each pass replaces
every pair occurrence that is more frequent than its two overlapping neighbors. The classic order
would replace those first, and batching them compresses a shard in a few dozen vectorized passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from methylgrid.llm.arrays import lengths_to_offsets, find_run_offsets

# A rule costs three integers to store and saves one per occurrence, so rarer pairs save no space.
MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """A ``sequence`` of symbols, each of which expands to ``lengths[symbol]`` ids.

    The lowest symbols map to the ids in ``terminals``. The rest are nonterminals, which map in order
    to the pairs of earlier symbols in ``rules``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only symbols that overlap that range."""
        ids = np.empty(stop - start, np.uint32)
        lengths = self.lengths.astype(np.int64)
        n_terminals = len(self.terminals)
        left_children, right_children = self.rules.T.astype(np.int64, order="C")
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            terminal_indices = np.flatnonzero(in_range & (symbols < n_terminals))
            ids[positions[terminal_indices]] = self.terminals[symbols[terminal_indices]]
            nonterminal_indices = np.flatnonzero(in_range & (symbols >= n_terminals))
            rule_indices = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            left_symbols = left_children[rule_indices]
            symbols = np.concatenate([left_symbols, right_children[rule_indices]])
            positions = np.concatenate([positions, positions + lengths[left_symbols]])
        return ids


def compress(ids: np.ndarray, min_frequency: int = MIN_PAIR_FREQUENCY) -> Grammar:
    """Build a grammar for non-empty ``ids``, replacing pairs until none reaches ``min_frequency``."""
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present)
    symbols = (np.cumsum(is_present) - 1).take(ids)
    lengths = np.ones(len(terminals), np.int64)
    rules = [np.zeros((0, 2), np.int64)]
    # Each symbol is stored at the position of its first id. Infrequent pairs are pruned permanently,
    # since any pair that later takes their place cannot be more frequent.
    left_positions = np.arange(len(ids) - 1)
    right_positions = left_positions + 1
    while len(left_positions):
        pair_codes, pairs = pd.factorize(
            symbols[left_positions] * len(lengths) + symbols[right_positions]
        )
        selected, is_frequent = _select_non_overlapping_pairs(
            pair_codes, right_positions[:-1] == left_positions[1:], min_frequency
        )
        is_rule = (
            np.bincount(pair_codes[selected], minlength=len(pairs)) >= min_frequency
        )
        selected = selected.compress(is_rule[pair_codes[selected]])

        symbols[left_positions[selected]] = (len(lengths) - 1 + np.cumsum(is_rule))[
            pair_codes[selected]
        ]
        symbols[right_positions[selected]] = -1
        rules.append(np.column_stack(np.divmod(pairs[is_rule], len(lengths))))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])

        with_successor = selected.compress(
            right_positions[selected] == left_positions.take(selected + 1, mode="clip")
        )
        left_positions[with_successor + 1] = left_positions[with_successor]
        is_frequent[selected] = False
        remaining = np.flatnonzero(is_frequent)
        left_positions = left_positions[remaining]
        right_positions = right_positions[remaining]
    return Grammar(
        terminals, np.concatenate(rules), lengths, symbols.compress(symbols >= 0)
    )


def _select_non_overlapping_pairs(
    pair_codes: np.ndarray, overlaps_next: np.ndarray, min_frequency: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the pair occurrences with a higher priority than their overlapping neighbors.

    Return their indices, and a mask over all occurrences marking those whose pair is frequent.
    """
    # In a run of identical symbols, only every other occurrence of the pair can be replaced.
    run_indices = 1 + np.flatnonzero(
        overlaps_next & (pair_codes[1:] == pair_codes[:-1])
    )
    run_offsets = find_run_offsets(run_indices - np.arange(len(run_indices)))
    excluded = run_indices[
        (run_indices - np.repeat(run_indices[run_offsets[:-1]], np.diff(run_offsets)))
        % 2
        == 0
    ]
    counts = np.bincount(pair_codes)
    np.subtract.at(counts, pair_codes[excluded], 1)

    # Break ties by a hash of the pair code, so that a long repeated passage has many local maxima.
    pair_priorities = counts << 32 | _hash_indices(len(counts))
    priorities = np.where(counts >= min_frequency, pair_priorities, 0)[pair_codes]
    is_frequent = priorities > 0
    priorities[excluded] = 0
    is_selected = priorities > 0
    is_selected[:-1] &= ~overlaps_next | (priorities[:-1] > priorities[1:])
    is_selected[1:] &= ~overlaps_next | (priorities[1:] > priorities[:-1])
    return np.flatnonzero(is_selected), is_frequent


def _hash_indices(size: int) -> np.ndarray:
    """Map ``range(size)`` to distinct pseudorandom 32-bit values with Knuth's multiplicative hash."""
    return np.arange(size, dtype=np.uint32) * np.uint32(2_654_435_761)

"""An Aho-Corasick automaton over word ids, stored in flat arrays using 16 bytes per state.

See Aho and Corasick, "Efficient String Matching: An Aid to Bibliographic Search" (1975). Symbols
are positive integers. 0 represents any out-of-vocabulary word and resets to the root.
"""

import math
from typing import NamedTuple

import numpy as np

ROOT = 0
# Input is split into lanes of this many symbols, which advance together in vectorized steps.
LANE_SYMBOLS = 128


class Automaton(NamedTuple):
    """A multi-pattern matcher. States are in breadth-first order; a pattern's id is its end state.

    For each state, ``edges`` holds the parent and symbol packed into one sorted key, ``fallbacks``
    the failure link (the state of the longest proper suffix), and ``outputs`` the longest pattern
    ending there, or the root if none. ``levels`` holds the first state at each depth, from depth 1.
    """

    edges: np.ndarray
    fallbacks: np.ndarray
    outputs: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Return the automaton for non-empty ranges of ``symbols`` and each range's end state."""
        root = np.array([ROOT], np.int32)
        automaton = cls(np.array([-1]), root, root, root[:0])
        states = np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            active_idx = np.flatnonzero(lengths > depth)
            level_start = len(automaton.edges)
            edge_keys = states[active_idx] << 32 | symbols[starts[active_idx] + depth]
            edges, edge_idx = np.unique(edge_keys, return_inverse=True)
            states[active_idx] = level_start + edge_idx
            fallbacks = automaton.step(
                automaton.fallbacks[edges >> 32], edges & 0xFFFFFFFF
            )
            outputs = automaton.outputs[fallbacks]
            end_idx = edge_idx[lengths[active_idx] == depth + 1]
            outputs[end_idx] = level_start + end_idx
            automaton = cls(
                *map(np.append, automaton, (edges, fallbacks, outputs, level_start))
            )
        return automaton, states.astype(np.int32)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links until an edge matches."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | symbols[pending]
            edge_idx = self.edges.searchsorted(edge_keys)
            has_edge = self.edges.take(edge_idx, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_idx[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states

    def _states_after(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        A state at depth d depends only on the last d symbols, so lanes overlap by the maximum depth.
        """
        overlap = len(self.levels)
        num_lanes = math.ceil(len(symbols) / LANE_SYMBOLS)
        padded = np.pad(symbols, (overlap, num_lanes * LANE_SYMBOLS - len(symbols)))
        states = [np.full(num_lanes, ROOT, np.int32)]
        for offset in range(overlap + LANE_SYMBOLS):
            states.append(
                self.step(states[-1], padded[offset::LANE_SYMBOLS][:num_lanes])
            )
        return np.column_stack(states[-LANE_SYMBOLS:]).ravel()[: len(symbols)]

    def matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return a ``(start, end, state)`` row for every pattern match, sorted by start."""
        patterns = self.outputs[self._states_after(symbols)]
        ends = np.arange(len(symbols)) + 1
        match_arrays = [np.zeros((0, 3), np.int64)]
        while len(match_idx := np.flatnonzero(patterns != ROOT)):
            patterns = patterns[match_idx]
            ends = ends[match_idx]
            starts = ends - self.levels.searchsorted(patterns, "right")
            match_arrays.append(np.column_stack([starts, ends, patterns]))
            patterns = self.outputs[self.fallbacks[patterns]]
        rows = np.concatenate(match_arrays)
        return rows[np.argsort(rows[:, 0], kind="stable")]

"""Suffix automaton over an integer sequence (Blumer et al., 1985), stored as flat arrays."""

from itertools import chain
from typing import NamedTuple

import numpy as np

from meterline.llm import buffers
from meterline.llm.buffers import Ragged

_LANE_WINDOWS = 96


class SuffixAutomaton(NamedTuple):
    """Accepts every substring of a sequence, with at most two states and three edges per symbol.

    `edges` holds sorted `state << 32 | symbol` keys, and `targets` their destination states.
    `links`, `lengths` and `first_ends` hold each state's suffix link, the length of its longest
    substring, and the end position of that substring's first occurrence.
    """

    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_ends: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton from a sequence of non-negative symbols."""
        transitions, *state_fields = _build_automaton(symbols.tolist())
        states = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        edges = states << 32 | np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges, kind="stable")
        # Append a sentinel edge so that binary search always returns an in-bounds index.
        return cls(
            np.append(edges[order], np.iinfo(np.int64).max),
            np.append(targets[order], np.int32(0)),
            *(np.array(values, np.int32) for values in state_fields),
        )

    def first_occurrences(self, queries: Ragged, window: int) -> np.ndarray:
        """Return where the window starting at each query position first occurs, or -1 if absent."""
        _, starts, counts = buffers.chunks(
            queries.bounds[:-1], queries.lengths - window + 1, _LANE_WINDOWS
        )
        first_ends = self.first_ends[self._states_of_suffixes(window)]
        matches = np.full(len(queries.values), -1)
        for positions, states, lengths in self._stream(
            queries.values, starts, starts + counts + window - 1
        ):
            is_match = lengths >= window
            matches[positions[is_match] - window + 1] = (
                first_ends[states[is_match]] - window + 1
            )
        return matches

    def _stream(self, symbols: np.ndarray, positions: np.ndarray, ends: np.ndarray):
        """Compute matching statistics, vectorized across query chunks.

        Yields query positions with the state and length of the longest match ending at each.
        """
        states, lengths = np.zeros_like(positions), np.zeros_like(positions)
        while len(positions):
            edge_keys = states << 32 | symbols[positions]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges[edge_indices] == edge_keys
            at_root = states == 0
            states = np.where(
                has_edge, self.targets[edge_indices], self.links[states].clip(0)
            )
            states = states.astype(np.int64)
            lengths = np.where(has_edge, lengths + 1, self.lengths[states])
            yield positions[has_edge], states[has_edge], lengths[has_edge]
            positions = positions + (has_edge | at_root)
            is_active = positions < ends
            positions, ends, states, lengths = (
                values[is_active] for values in (positions, ends, states, lengths)
            )

    def _states_of_suffixes(self, length: int) -> np.ndarray:
        """Follow suffix links from each state to the state representing its last `length` symbols."""
        parents = self.links.clip(0)
        ancestors = np.where(
            self.lengths[parents] >= length, parents, np.arange(len(parents))
        )
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


def _build_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list, list, list]:
    transitions = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [-1]
    last = 0
    for position, symbol in enumerate(symbols):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(position + 1)
        first_ends.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if lengths[next_state] == lengths[state] + 1:
            links[last] = next_state
            continue
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        links.append(links[next_state])
        lengths.append(lengths[state] + 1)
        first_ends.append(first_ends[next_state])
        links[next_state] = links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == next_state:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, first_ends

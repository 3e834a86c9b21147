"""A run-length compressed Burrows-Wheeler transform with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2018). Matching statistics are streamed as in
Boucher et al. (2021): each LF step extends the match by one byte. On a mismatch, the search jumps
to the better-matching of the two neighboring runs of that byte, whose text positions are sampled.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterline.llm import buffers
from meterline.llm.buffers import Ragged

# Alphabet: the end-of-text sentinel, the separator after each row, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7

_LANE_WINDOWS = 384


class RunLengthIndex(NamedTuple):
    """Index over rows of bytes that finds the first occurrence of any `window`-byte substring.

    Runs are sorted by the key `symbol * size + first row`, which is also their LF-mapping order.
    After the build, the suffix array is replaced by structures that grow only with the number of
    runs: the samples, and the text segments whose windows are all the same distance from their
    first occurrence. The text is retained to compute common prefix lengths.
    """

    window: int
    size: int
    text: np.ndarray
    row_starts: np.ndarray
    run_keys: np.ndarray
    run_lengths: np.ndarray
    run_images: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    stretch_starts: np.ndarray
    stretch_distances: np.ndarray

    @classmethod
    def of(cls, rows: Ragged, window: int) -> "RunLengthIndex":
        symbols = np.insert(
            rows.values + np.uint16(_FIRST_BYTE), rows.bounds[1:], _SEPARATOR
        )
        size = len(symbols) + 1
        text = np.append(symbols, np.full(window + _SYMBOLS_PER_KEY, _END, np.uint16))
        suffix_array, first_occurrences = _build_suffix_array(text, size, window)

        bwt = text[suffix_array - 1]
        starts = buffers.run_starts(bwt)
        order = np.argsort(bwt[starts], kind="stable")
        starts, lengths = starts[order], buffers.run_lengths(starts, size)[order]
        distances = np.arange(size) - first_occurrences
        segment_starts = buffers.run_starts(distances)
        return cls(
            window,
            size,
            text,
            row_starts=rows.bounds[:-1] + np.arange(len(rows.bounds) - 1),
            run_keys=bwt[starts].astype(np.int64) * size + starts,
            run_lengths=lengths,
            run_images=buffers.lengths_to_bounds(lengths)[:-1],
            first_samples=suffix_array[starts],
            last_samples=suffix_array[starts + lengths - 1],
            stretch_starts=segment_starts,
            stretch_distances=distances[segment_starts],
        )

    def first_occurrences(
        self, queries: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matched window's query position and its first occurrence's row and offset."""
        matches = np.full(len(queries.values), -1)
        for query_pos, text_pos, lengths in self._stream(queries):
            is_full_match = lengths == self.window
            matches[query_pos[is_full_match]] = text_pos[is_full_match]
        query_pos = np.flatnonzero(matches >= 0)
        text_pos = matches[query_pos]
        text_pos -= self.stretch_distances[
            np.searchsorted(self.stretch_starts, text_pos, "right") - 1
        ]
        rows = np.searchsorted(self.row_starts, text_pos, "right") - 1
        return query_pos, rows, text_pos - self.row_starts[rows]

    def _stream(self, queries: Ragged):
        """Compute matching statistics from right to left, vectorized across query chunks.

        Yields query positions with the text position and length of the longest match starting at
        each. Lengths are capped at `window`.
        """
        _, starts, counts = buffers.chunks(
            queries.bounds[:-1], queries.lengths - self.window + 1, _LANE_WINDOWS
        )
        order = np.argsort(-counts)
        chunk_sizes = counts[order] + self.window - 1
        query_pos = starts[order] + chunk_sizes
        rows = np.zeros_like(chunk_sizes)
        lengths = np.zeros_like(chunk_sizes)
        text_pos = np.full_like(chunk_sizes, self.size - 1)
        for n_active in np.searchsorted(
            -chunk_sizes, -np.arange(chunk_sizes.max(initial=0))
        ):
            query_pos = query_pos[:n_active] - 1
            symbols = queries.values[query_pos].astype(np.int64) + _FIRST_BYTE
            rows, text_pos, lengths = self._prepend(
                symbols, rows[:n_active], text_pos[:n_active], lengths[:n_active]
            )
            yield query_pos, text_pos, lengths

    def _prepend(self, symbols, rows, text_pos, lengths) -> tuple[np.ndarray, ...]:
        keys = symbols * self.size + rows
        runs = np.searchsorted(self.run_keys, keys, "right") - 1
        offsets = keys - self.run_keys[runs]
        result = (
            self.run_images[runs] + offsets,
            text_pos - 1,
            np.minimum(lengths + 1, self.window),
        )
        misses = np.flatnonzero(offsets >= self.run_lengths[runs])
        if len(misses):
            fallback = self._jump(
                symbols[misses], runs[misses], text_pos[misses], lengths[misses]
            )
            for values, replacements in zip(result, fallback):
                values[misses] = replacements
        return result

    def _jump(self, symbols, prev_runs, text_pos, lengths) -> tuple[np.ndarray, ...]:
        """Resume at the previous run's end, or the next run's start if its match is longer."""
        next_runs = np.minimum(prev_runs + 1, len(self.run_keys) - 1)
        samples = np.stack(
            [self.last_samples[prev_runs], self.first_samples[next_runs]]
        )
        windows = sliding_window_view(self.text, self.window)
        is_mismatch = windows[samples] != windows[text_pos]
        is_mismatch[..., -1] = True
        has_symbol = (
            self.run_keys[np.stack([prev_runs, next_runs])] // self.size == symbols
        )
        match_lengths = np.where(
            has_symbol, np.minimum(is_mismatch.argmax(-1), lengths) + 1, 0
        )
        use_prev = match_lengths[0] >= match_lengths[1]
        prev_lf_rows = self.run_images[prev_runs] + self.run_lengths[prev_runs] - 1
        rows = np.where(use_prev, prev_lf_rows, self.run_images[next_runs])
        return (
            rows,
            (np.where(use_prev, *samples) - 1) % self.size,
            match_lengths.max(0),
        )


def _build_suffix_array(
    text: np.ndarray, size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and each window's first occurrence."""
    depth = min(_SYMBOLS_PER_KEY, window)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= text[offset : offset + size]
    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    # Track the suffix array rows whose ranks are still tied, and the suffixes in those rows.
    rows = tied = np.arange(size, dtype=np.int32)
    first_occurrences = np.arange(size)
    while len(rows):
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind=None if depth <= _SYMBOLS_PER_KEY else "stable")
        suffix_array[rows] = tied = tied[order]
        starts = buffers.run_starts(keys[order])
        counts = buffers.run_lengths(starts, len(rows))
        ranks[tied] = tied_ranks = np.repeat(rows[starts], counts)
        if depth == window:
            first_occurrences[tied] = np.repeat(
                np.minimum.reduceat(tied, starts), counts
            )
        is_tied = np.repeat(counts > 1, counts)
        rows, tied = rows[is_tied], tied[is_tied]
        step = min(depth, window - depth) if depth < window else depth
        keys = tied_ranks[is_tied].astype(np.int64) << 32 | ranks[tied + step]
        depth += step
    return suffix_array, first_occurrences

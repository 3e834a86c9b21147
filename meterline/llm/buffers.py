"""Flat NumPy text buffers that let a task process many documents in each vectorised operation."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

# SplitMix64 constants: the increment and the two mixing multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        return extract_spans(self.values, self.bounds[rows], self.bounds[rows + 1])

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def extract_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Return each span `values[start:end]` as a row of a ragged array."""
    return Ragged(
        values[concat_ranges(starts, ends - starts)], lengths_to_bounds(ends - starts)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def byte_rows(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes in an Arrow string or binary array without nulls."""
    if not len(texts):
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return Ragged(values, bounds - bounds[0])


def binary_array(rows: Ragged) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(rows.bounds.astype(np.int32)),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(rows.bounds) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return binary_array(Ragged(data.ravel(), np.arange(len(data) + 1) * data.shape[1]))


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return byte_rows(values).values.view(dtype).reshape(len(values), -1)


def batch_slices(bounds: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices holding at most `max_size` values. An oversized row gets its own slice."""
    start, num_rows = 0, len(bounds) - 1
    while start < num_rows:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    return batch_slices(byte_rows(texts).bounds, max_size)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def packed_bytes(data: np.ndarray, dtype: type) -> np.ndarray:
    """Read a little-endian integer at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(
        len(data), np.dtype(dtype).newbyteorder("<"), padded, strides=(1,)
    )


class Words(NamedTuple):
    """Word start and end offsets for a batch of texts. `bounds` delimits each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: Ragged) -> Words:
    """Find word boundaries by splitting on ASCII whitespace."""
    in_word = (texts.values != 0x20) & (texts.values - np.uint8(0x09) > 4)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.bounds] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    ends = np.flatnonzero(in_word > is_continuation[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.bounds))


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each word to 64 bits by summing position-dependent hashes of its eight-byte chunks."""
    starts, ends, bounds = find_words(texts)
    packed = packed_bytes(texts.values, np.uint64)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = packed[positions] & _LOW_BYTES[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_ids = np.repeat(long_words, extra_chunks)
    positions = starts[word_ids] + 8 * concat_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    np.add.at(hashes, word_ids, hash_chunks(positions, ends[word_ids] - positions))
    return Ragged(hashes, bounds)


def ngram_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash n-grams of `length` symbols, given 64-bit values for n-grams of `covered` symbols."""
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes[:-step] * _MIX_1
        combined ^= combined >> np.uint64(32)
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes * GOLDEN_RATIO_64


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def chunks(
    starts: np.ndarray, lengths: np.ndarray, max_size: int
) -> tuple[np.ndarray, ...]:
    """Split spans into chunks of at most `max_size`. Return their span indices, starts and lengths."""
    counts = -(-np.maximum(lengths, 0) // max_size)
    span_ids = np.repeat(np.arange(len(starts)), counts)
    offsets = max_size * concat_ranges(np.zeros_like(counts), counts)
    return (
        span_ids,
        starts[span_ids] + offsets,
        np.minimum(lengths[span_ids] - offsets, max_size),
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort the spans in each row and merge overlapping or adjacent ones."""
    if not len(rows):
        return rows, starts, ends
    offsets = rows * (int(ends.max()) + 1)
    order = np.argsort(offsets + starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    offsets = offsets[order]
    running_max_end = np.maximum.accumulate(offsets + ends)
    group_starts = np.flatnonzero(
        np.append(True, (offsets + starts)[1:] > running_max_end[:-1])
    )
    return (
        rows[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )

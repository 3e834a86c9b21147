"""Extract candidate duplicate passages from a corpus, keyed so that duplicates group together.

The *anchor* of a window of symbols is its minimizer: the smallest hash of the n-grams inside it.
Equal windows have equal anchors, and adjacent windows usually share one, so a single record
describes a *piece*, a run of consecutive windows. Only these records are compared across the
corpus. A piece whose anchor occurs once cannot be a duplicate and is discarded.

All pieces with the same anchor get the same key. For most anchors, the key identifies the location
of the first occurrence, so the pieces of a long duplicate merge into one passage. A *hot* anchor is
its own key, which can be assigned without collecting its pieces in one task. Hash collisions only
add false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from meterline.llm import buffers
from meterline.llm.stages import group_count, stored
from meterline.llm.units import Unit

HOT_ANCHOR_THRESHOLD = 32
MAX_PASSAGE_WINDOWS = 4096

_TEXT_BYTES_PER_GROUP = 4 << 20
_PIECES_PER_BATCH = 1 << 18

_LOCATION_FIELDS = [
    ("doc_id", "<i8"),
    ("digest", "<i8"),
    ("start", "<i4"),
    ("windows", "<i4"),
]
_PIECE_DTYPE = np.dtype([("anchor", "<i8"), *_LOCATION_FIELDS, ("weight", "u1")])
_SHARED_PIECE_DTYPE = np.dtype(
    [("key", "<i8"), *_LOCATION_FIELDS, ("is_source", "?"), ("is_target", "?")]
)

_PACKET_SCHEMA = "address long, records binary"
_PASSAGE_SCHEMA = (
    "doc_id long, parent long, offset long, start long, length long, key long, "
    "is_source boolean, is_target boolean, text binary"
)


def shared_passages(
    texts: DataFrame, unit: Unit, window: int, gram: int, keep_keys: bool = False
) -> DataFrame:
    """Return passages that together cover every window occurring more than once.

    `texts` has `doc_id`, `digest`, `text` and `start`, the position of the text in its document.
    Each passage has the digest of its `parent` text, its `offset` in that text, its `start` in the
    document and its `length`. Equal windows fall in passages with the same `key`. Only `is_source`
    passages can contain a window that recurs later, and only `is_target` passages one that occurred
    earlier. With `keep_keys`, the input texts are already keyed passages and are only trimmed.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = group_count(texts.sparkSession, total_bytes, _TEXT_BYTES_PER_GROUP)
    search = _PassageSearch(unit, window, gram, keep_keys, num_groups)

    # Spark infers the UDF calling convention from the signature and would count a method's `self`.
    def find_shared_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return search.return_shared(batches)

    pieces = texts.mapInArrow(search.send_pieces, _PACKET_SCHEMA)
    shared_pieces = pieces.groupBy("address").applyInArrow(
        find_shared_pieces, _PACKET_SCHEMA
    )
    routed_texts = texts.withColumn(
        "address", expr(f"pmod(doc_id ^ digest, {num_groups})")
    )
    return (
        routed_texts.groupBy("address")
        .cogroup(stored(shared_pieces, "shared-pieces").groupBy("address"))
        .applyInArrow(
            lambda group_texts, packets: search.cut_passages(group_texts, packets),
            _PASSAGE_SCHEMA,
        )
    )


@dataclass(frozen=True)
class _PassageSearch:
    """The three executor-side search steps. Records are shuffled between them as binary packets."""

    unit: Unit
    window: int
    gram: int
    keep_keys: bool
    groups: int

    def send_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition pieces by anchor, spreading out those of locally hot anchors to avoid skew."""
        piece_arrays = (
            self._pieces(batch[chunk])
            for batch in batches
            for chunk in buffers.text_slices(batch["text"])
        )
        for pieces in _rebatch_arrays(piece_arrays):
            pending, hot_pieces = _collapse_hot_anchors(pieces)
            yield _pack_records(pending, pending["anchor"] % self.groups)
            yield _pack_records(hot_pieces, self._home(hot_pieces))

    def return_shared(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Key pieces of repeated anchors and route them to their text's group in bounded memory."""
        pending = np.empty(0, _PIECE_DTYPE)
        for pieces in _rebatch_arrays(
            _unpack_records(batch["records"], _PIECE_DTYPE) for batch in batches
        ):
            pending, hot_pieces = _collapse_hot_anchors(
                np.concatenate([pending, pieces])
            )
            keyed_hot_pieces = _build_shared_pieces(
                hot_pieces, hot_pieces["anchor"], True, True
            )
            yield _pack_records(keyed_hot_pieces, self._home(keyed_hot_pieces))
        shared_pieces = _filter_repeated_anchors(pending)
        yield _pack_records(shared_pieces, self._home(shared_pieces))

    def cut_passages(self, texts: pa.Table, packets: pa.Table) -> pa.Table:
        """Merge adjacent pieces with the same key and extract their text."""
        pieces = _unpack_records(
            packets["records"].combine_chunks(), _SHARED_PIECE_DTYPE
        )
        runs = _merge_adjacent_pieces(pieces, [] if self.keep_keys else ["key"])
        run_indices, starts, window_counts = buffers.chunks(
            runs["start"], runs["windows"], MAX_PASSAGE_WINDOWS
        )
        runs, lengths = runs[run_indices], window_counts + self.window - 1
        row_keys = zip(texts["doc_id"].to_pylist(), texts["digest"].to_pylist())
        row_by_key = {row_key: row for row, row_key in enumerate(row_keys)}
        rows = np.array(
            [row_by_key[key] for key in runs[["doc_id", "digest"]].tolist()], np.int64
        )
        offsets = starts - texts["start"].to_numpy()[rows]
        data = buffers.byte_rows(texts["text"].combine_chunks())
        byte_spans = self.unit.byte_spans(data, rows, offsets, offsets + lengths)
        return pa.table(
            {
                **{name: runs[name] for name in ("doc_id", "is_source", "is_target")},
                "key": texts["key"].take(rows) if self.keep_keys else runs["key"],
                "parent": runs["digest"],
                "offset": offsets,
                "start": starts,
                "length": lengths,
                "text": buffers.binary_array(
                    buffers.extract_spans(data.values, *byte_spans)
                ),
            }
        )

    def _home(self, records: np.ndarray) -> np.ndarray:
        return (records["doc_id"] ^ records["digest"]) % self.groups

    def _pieces(self, batch: pa.RecordBatch) -> np.ndarray:
        grams = self.unit.grams(buffers.byte_rows(batch["text"]), self.gram)
        anchors = buffers.sliding_minima(grams.values, self.window - self.gram + 1)
        eligible_rows = np.flatnonzero(grams.lengths >= self.window)
        is_boundary = np.zeros(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[grams.bounds[eligible_rows]] = True
        is_boundary[grams.bounds[eligible_rows + 1] - self.window + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = grams.rows_of(boundaries[:-1])
        is_within_text = boundaries[:-1] + self.window <= grams.bounds[rows + 1]
        starts = boundaries[:-1][is_within_text]
        rows = rows[is_within_text]

        pieces = np.empty(len(starts), _PIECE_DTYPE)
        pieces["anchor"] = buffers.mix64(anchors[starts]).view(np.int64)
        pieces["doc_id"] = batch["doc_id"].to_numpy()[rows]
        pieces["digest"] = batch["digest"].to_numpy()[rows]
        pieces["start"] = batch["start"].to_numpy()[rows] + starts - grams.bounds[rows]
        pieces["windows"] = np.diff(boundaries)[is_within_text]
        pieces["weight"] = 1
        # If the anchor is unchanged after its n-gram leaves the window, the n-gram occurs twice
        # and the piece may contain duplicate windows.
        repeat_positions = np.flatnonzero(
            (grams.values[: len(anchors)] == anchors) & ~is_boundary[1:]
        )
        piece_indices = np.searchsorted(starts, repeat_positions, "right") - 1
        pieces["weight"][piece_indices[piece_indices >= 0]] = 2
        return pieces


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffered, size = [], 0
    for array in arrays:
        buffered.append(array)
        size += len(array)
        if size >= _PIECES_PER_BATCH:
            yield np.concatenate(buffered)
            buffered, size = [], 0
    if size:
        yield np.concatenate(buffered)


def _pack_records(records: np.ndarray, group_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(group_ids, kind="stable")
    group_starts = buffers.run_starts(group_ids[order])
    bounds = np.append(group_starts, len(order)) * records.itemsize
    packed = buffers.binary_array(
        buffers.Ragged(records.take(order).view(np.uint8), bounds)
    )
    return pa.record_batch(
        {"address": group_ids[order[group_starts]], "records": packed}
    )


def _unpack_records(packets: pa.Array, dtype: np.dtype) -> np.ndarray:
    return buffers.byte_rows(packets).values.view(dtype)


def _collapse_hot_anchors(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by anchor and split off all but one representative piece of each hot anchor."""
    pieces = pieces.take(np.argsort(pieces["anchor"]))
    anchor_starts, weights = _anchor_weights(pieces)
    is_excess = weights > HOT_ANCHOR_THRESHOLD
    pieces["weight"][is_excess] = HOT_ANCHOR_THRESHOLD + 1
    is_excess[anchor_starts] = False
    return pieces.compress(~is_excess), pieces.compress(is_excess)


def _anchor_weights(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's start index and each piece's anchor frequency, given sorted pieces."""
    anchor_starts = buffers.run_starts(pieces["anchor"])
    totals = np.add.reduceat(pieces["weight"], anchor_starts, dtype=np.int64)
    return anchor_starts, np.repeat(
        totals, buffers.run_lengths(anchor_starts, len(pieces))
    )


def _filter_repeated_anchors(pieces: np.ndarray) -> np.ndarray:
    """Keep the pieces whose anchor occurs more than once, and assign their keys.

    `pieces` must be sorted by anchor and include all remaining pieces of each of its anchors.
    """
    pieces = pieces.compress(_anchor_weights(pieces)[1] > 1)
    pieces = pieces.take(
        np.lexsort((pieces["start"], pieces["doc_id"], pieces["anchor"]))
    )
    anchor_starts = buffers.run_starts(pieces["anchor"])
    counts = buffers.run_lengths(anchor_starts, len(pieces))
    first_pieces = pieces.take(np.repeat(anchor_starts, counts))
    location_keys = buffers.mix64(
        buffers.mix64(first_pieces["doc_id"].astype(np.uint64))
        + (first_pieces["start"] // MAX_PASSAGE_WINDOWS).astype(np.uint64)
    )
    keys = np.where(
        pieces["weight"] > HOT_ANCHOR_THRESHOLD,
        pieces["anchor"],
        location_keys.view(np.int64),
    )
    ranks = buffers.concat_ranges(np.zeros_like(counts), counts)
    has_repeats = pieces["weight"] > 1
    is_last = ranks == np.repeat(counts - 1, counts)
    return _build_shared_pieces(
        pieces, keys, has_repeats | ~is_last, has_repeats | (ranks > 0)
    )


def _build_shared_pieces(
    pieces: np.ndarray, keys: np.ndarray, is_source, is_target
) -> np.ndarray:
    shared = np.empty(len(pieces), _SHARED_PIECE_DTYPE)
    for name, _ in _LOCATION_FIELDS:
        shared[name] = pieces[name]
    shared["key"], shared["is_source"], shared["is_target"] = keys, is_source, is_target
    return shared


def _merge_adjacent_pieces(pieces: np.ndarray, key_fields: list[str]) -> np.ndarray:
    """Merge each text's adjacent pieces that match on `key_fields`, collapsing duplicates."""
    pieces = pieces.take(
        np.lexsort((pieces["start"], pieces["digest"], pieces["doc_id"]))
    )
    ends = pieces["start"] + pieces["windows"]
    span_ids = np.cumsum(pieces["start"] > np.roll(ends, 1))
    run_starts = buffers.run_starts(
        span_ids, *(pieces[name] for name in ("doc_id", "digest", *key_fields))
    )
    runs = pieces.take(run_starts)
    runs["windows"] = np.maximum.reduceat(ends, run_starts) - runs["start"]
    for flag in ("is_source", "is_target"):
        runs[flag] = np.logical_or.reduceat(pieces[flag], run_starts)
    return runs

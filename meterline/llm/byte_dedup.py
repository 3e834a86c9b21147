"""Byte-level exact substring deduplication using a run-length index.

Candidate passages are partitioned into shards of bounded size. Each shard's suffixes are sorted
into a run-length encoded Burrows-Wheeler transform, which is compact for repetitive text. The
shard's passages are streamed through this index to compute matching statistics, and long matches
whose first occurrence is earlier in the corpus are marked as duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterline.llm import buffers
from meterline.llm.buffers import Ragged
from meterline.llm.repeats import (
    MATCH_SCHEMA,
    SHARD_BYTES,
    RepeatSearch,
    covered_length,
    remove_repeats,
    matches_table,
    select_sources_with_targets,
)
from meterline.llm.run_length_index import RunLengthIndex
from meterline.llm.units import ByteUnit


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate substrings, adding `kept_bytes`, `removed_spans` and `n_removed`.

    Spans are end-exclusive UTF-8 byte offsets. A byte is removed if it is part of a substring of
    `min_bytes` bytes that also starts earlier: in a document with a smaller id, or at a lower
    offset under the same id. Occurrences may overlap, but never cross document boundaries.
    Removal can split a character, so `kept_bytes` is binary. Rows with the same id and text are
    not deduplicated against each other, and null text produces empty `kept_bytes`.
    `shard_bytes` affects only how the work is partitioned.
    """
    search = RepeatSearch(
        ByteUnit(),
        window=min_bytes,
        anchor_gram=(2 * min_bytes + 4) // 5,
        within_documents=True,
        match=partial(_match_passages, min_bytes),
        shard_bytes=shard_bytes,
    )
    deduplicated, result_column = remove_repeats(docs, search)
    output_columns = {
        "kept_bytes": col(result_column)["kept"],
        "removed_spans": col(result_column)["spans"],
        "n_removed": covered_length(col(result_column)["spans"]),
    }
    return deduplicated.withColumns(output_columns).drop(result_column)


def _match_passages(window: int, passages: DataFrame) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        sources = select_sources_with_targets(shard)
        targets = shard.filter(shard["is_target"])
        index = RunLengthIndex.of(
            buffers.byte_rows(sources["text"].combine_chunks()), window
        )
        queries = buffers.byte_rows(targets["text"].combine_chunks())
        positions, source_rows, offsets = index.first_occurrences(queries)
        first_id, first_start = _document_positions(sources, source_rows, offsets)
        rows = queries.rows_of(positions)
        target_id, target_start = _document_positions(
            targets, rows, positions - queries.bounds[rows]
        )
        is_duplicate = np.zeros(len(queries.values), bool)
        is_duplicate[positions] = np.where(
            first_id == target_id, first_start < target_start, first_id < target_id
        )
        return matches_table(targets, Ragged(is_duplicate, queries.bounds), window)

    return passages.groupBy("shard").applyInArrow(match_shard, MATCH_SCHEMA)


def _document_positions(
    passages: pa.Table, rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (
        passages["doc_id"].to_numpy()[rows],
        passages["start"].to_numpy()[rows] + offsets,
    )

"""Remove word sequences that also occur in an earlier document, using suffix automata.

The reference is the part of the corpus that later documents may repeat. It is partitioned into
size-bounded shards, each with a word-level suffix automaton. Streaming a passage through the
automaton gives its matching statistics: the longest match ending at each word, and its first
occurrence in the reference. Matches meeting the threshold are merged into maximal spans and removed.

Automata for the shards with the most target text are broadcast, up to a limit on total reference
text size. Passages of the remaining shards are shuffled by shard, which gives the same matches.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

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
from meterline.llm.suffix_automaton import SuffixAutomaton
from meterline.llm.units import WordUnit

# An automaton is typically about 8x the size of its text, and at most 40x.
MAX_BROADCAST_TEXT_BYTES = 2 << 20
_MAX_BROADCAST_SHARDS = 64


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = SHARD_BYTES,
    broadcast_text_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add `kept_text`, `removed_spans` and `n_removed`. Spans are 0-based, half-open word ranges.

    A word is removed if it is part of a sequence of `min_words` words that also occurs in a
    document with a smaller id. Words are compared exactly, ignoring the whitespace between them.
    Whitespace around a removed span is preserved, as are repeats within a document or across rows
    with the same id. Null text is treated as empty. `shard_bytes` and `broadcast_text_bytes` affect
    only how the work is distributed.
    """
    search = RepeatSearch(
        WordUnit(),
        window=min_words,
        anchor_gram=(min_words + 1) // 2,
        within_documents=False,
        match=partial(_match_passages, min_words, broadcast_text_bytes),
        shard_bytes=shard_bytes,
    )
    deduplicated, result_col = remove_repeats(docs, search)
    output_cols = {
        "kept_text": col(result_col)["kept"].cast("string"),
        "removed_spans": col(result_col)["spans"],
        "n_removed": covered_length(col(result_col)["spans"]),
    }
    return deduplicated.withColumns(output_cols).drop(result_col)


class _Reference(NamedTuple):
    """Automaton over a shard's source passages, in corpus order with a separator after each."""

    vocabulary: pa.Array
    doc_ids: np.ndarray
    starts: np.ndarray
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, shard: pa.Table) -> "_Reference":
        sources = select_sources_with_targets(shard)
        words, bounds = _tokenize_passages(sources)
        encoded = words.dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy(), bounds[1:], len(encoded.dictionary)
        )
        starts = bounds[:-1] + np.arange(len(sources))
        doc_ids = sources["doc_id"].to_numpy()
        return cls(encoded.dictionary, doc_ids, starts, SuffixAutomaton.of(symbols))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "_Reference":
        *fields, arrays = pickle.loads(serialized)
        return cls(*fields, SuffixAutomaton(*arrays))

    def to_bytes(self) -> bytes:
        return pickle.dumps((*self[:-1], tuple(self.automaton)))

    def matches(self, targets: pa.Table, window: int) -> pa.Table:
        words, bounds = _tokenize_passages(targets)
        oov_id = len(self.vocabulary) + 1
        queries = Ragged(
            pc.index_in(words, self.vocabulary).fill_null(oov_id).to_numpy(), bounds
        )
        first_pos = self.automaton.first_occurrences(queries, window)
        is_repeat = first_pos >= 0
        source_ids = self.doc_ids[
            np.searchsorted(self.starts, first_pos[is_repeat], "right") - 1
        ]
        target_ids = np.repeat(targets["doc_id"].to_numpy(), queries.lengths)
        is_repeat[is_repeat] = source_ids < target_ids[is_repeat]
        return matches_table(targets, Ragged(is_repeat, bounds), window)


def _tokenize_passages(passages: pa.Table) -> tuple[pa.Array, np.ndarray]:
    data = buffers.byte_rows(passages["text"].combine_chunks())
    starts, ends, bounds = buffers.find_words(data)
    return (
        buffers.binary_array(buffers.extract_spans(data.values, starts, ends)),
        bounds,
    )


def _match_passages(
    window: int, broadcast_text_bytes: int, passages: DataFrame
) -> DataFrame:
    def build(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": shard["shard"][:1], "packed": [_Reference.of(shard).to_bytes()]}
        )

    def build_and_match(shard: pa.Table) -> pa.Table:
        return _Reference.of(shard).matches(shard.filter(shard["is_target"]), window)

    is_broadcast = col("shard").isin(
        _shards_to_broadcast(passages, broadcast_text_bytes)
    )
    broadcast_df = passages.filter(is_broadcast)
    shuffle_df = passages.filter(~is_broadcast)
    refs = (
        broadcast_df.groupBy("shard")
        .applyInArrow(build, "shard long, packed binary")
        .toArrow()
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        dict(zip(refs["shard"].to_pylist(), refs["packed"].to_pylist()))
    )
    matches = broadcast_df.filter("is_target").mapInArrow(
        partial(_stream, automata, window), MATCH_SCHEMA
    )
    return (
        shuffle_df.groupBy("shard")
        .applyInArrow(build_and_match, MATCH_SCHEMA)
        .union(matches)
    )


def _shards_to_broadcast(passages: DataFrame, max_text_bytes: int) -> list[int]:
    """Select the shards with the most target text, up to `max_text_bytes` of total source text."""
    sizes = passages.groupBy("shard").agg(
        expr("sum(if(is_source, octet_length(text), 0)) AS source_bytes"),
        expr("sum(if(is_target, octet_length(text), 0)) AS target_bytes"),
    )
    top_shards = sizes.orderBy(desc("target_bytes"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    running_totals = accumulate(row.source_bytes for row in top_shards)
    return [
        row.shard
        for row, total in zip(top_shards, running_totals)
        if total <= max_text_bytes
    ]


def _stream(
    automata: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch["shard"].unique():
            targets = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
            reference = _Reference.from_bytes(automata.value[shard.as_py()])
            yield from reference.matches(targets, window).to_batches()

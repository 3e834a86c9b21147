"""Remove repeated spans using one text index per size-bounded shard of the corpus.

Querying every shard's index with every document would be quadratic. Instead, candidate passages are
partitioned so that identical windows land in the same shard (see `passages`), and each passage is
matched only against its own shard's index. This does not miss any matches.

Shard size stays bounded regardless of data skew. Passages are deduplicated, keeping the first
occurrence. If a key is still oversized (e.g. one common line in many contexts), its passages are
trimmed using full windows as anchors and deduplicated again. If the key remains oversized, its
passages are split into smaller ones with their own keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterline.llm import buffers
from meterline.llm.buffers import Ragged
from meterline.llm.documents import (
    ROW_KEY,
    keyed_texts,
    text_or_empty,
    join_sparse_doc_results,
)
from meterline.llm.passages import shared_passages
from meterline.llm.stages import group_count, materialize_lookup, stored
from meterline.llm.units import Unit

SHARD_BYTES = 1 << 20

# Half-open [start, end) spans, as symbol offsets from the start of a passage or text.
MATCH_SCHEMA = "doc_id long, digest long, start long, end long"

_SPANS_TYPE = "array<struct<start: long, end: long>>"

_PassageSplitter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RepeatSearch:
    """Settings that define a repeat, and the matching function used to find repeats.

    `match` takes passages with a `shard` column and returns `MATCH_SCHEMA` rows: the spans of
    target passages covered by windows from earlier source passages in the same shard.
    """

    unit: Unit
    window: int
    anchor_gram: int
    within_documents: bool
    match: Callable[[DataFrame], DataFrame]
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 1 <= self.anchor_gram <= self.window or self.shard_bytes < 1:
            raise ValueError(
                "the length of a repeat and the size of a shard must be at least 1"
            )


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> tuple[DataFrame, str]:
    """Add a struct column with the maximal repeated `spans` and the `kept` bytes.

    Returns the DataFrame and the name of the new column.
    """
    texts = keyed_texts(docs).withColumn("start", lit(0).cast("long"))
    split = partial(
        shared_passages, unit=search.unit, window=search.window, gram=search.window
    )
    splitters = [
        partial(split, gram=search.anchor_gram),
        partial(split, keep_keys=True),
        split,
    ]
    spans = _repeated_spans(texts, search, splitters)
    doc_spans = spans.groupBy(ROW_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    joined, result_col = join_sparse_doc_results(docs, doc_spans)
    # Send only texts with repeats to the Python worker.
    has_repeats = col(result_col).isNotNull()
    changed = _make_span_removal_udf(search.unit)(
        when(has_repeats, text_or_empty()).otherwise(""), col(result_col)["spans"]
    )
    unchanged = struct(
        array().cast(_SPANS_TYPE).alias("spans"),
        text_or_empty().cast("binary").alias("kept"),
    )
    return (
        joined.withColumn(result_col, when(has_repeats, changed).otherwise(unchanged)),
        result_col,
    )


def covered_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def select_sources_with_targets(shard: pa.Table) -> pa.Table:
    """Return a shard's source passages that share a key with a target, in corpus order."""
    keys = shard["key"].to_numpy()
    mask = (
        np.isin(keys, keys[shard["is_target"].to_numpy()])
        & shard["is_source"].to_numpy()
    )
    return shard.filter(mask).sort_by([("doc_id", "ascending"), ("start", "ascending")])


def matches_table(targets: pa.Table, is_repeat: Ragged, window: int) -> pa.Table:
    """Build a `MATCH_SCHEMA` table from a per-symbol mask marking where repeated windows start."""
    indices = np.flatnonzero(is_repeat.values)
    run_starts = buffers.run_starts(
        indices - np.arange(len(indices)), is_repeat.rows_of(indices)
    )
    rows = is_repeat.rows_of(indices[run_starts])
    starts = indices[run_starts] - is_repeat.bounds[rows]
    ends = starts + buffers.run_lengths(run_starts, len(indices)) + window - 1
    matched = targets.select(ROW_KEY).take(rows)
    return matched.append_column("start", [starts]).append_column("end", [ends])


def _repeated_spans(
    texts: DataFrame, search: RepeatSearch, splitters: Sequence[_PassageSplitter]
) -> DataFrame:
    """Return `MATCH_SCHEMA` spans that cover exactly the repeated windows. Spans may overlap."""
    split, *finer_splitters = splitters
    passages = stored(split(texts).withColumn("digest", xxhash64("text")), "passages")
    first = F.min(struct("doc_id", "start", "is_source", "is_target", "text")).alias(
        "first"
    )
    deduplicated = (
        passages.groupBy("key", "digest").agg(first).select("key", "digest", "first.*")
    )
    deduplicated = stored(deduplicated, "distinct-passages")

    order_cols = ["doc_id", "start"] if search.within_documents else ["doc_id"]
    first_seen = deduplicated.select(
        "key", "digest", struct(*order_cols).alias("first_place")
    )
    duplicate_spans = (
        passages.join(first_seen, ["key", "digest"])
        .filter(struct(*order_cols) > col("first_place"))
        .selectExpr(
            "doc_id", "parent AS digest", "offset AS start", "offset + length AS end"
        )
    )
    matched_spans = (
        passages.drop("start")
        .join(_find_matches(deduplicated, search, finer_splitters), ROW_KEY)
        .selectExpr(
            "doc_id",
            "parent AS digest",
            "offset + start AS start",
            "offset + end AS end",
        )
    )
    return duplicate_spans.unionByName(matched_spans)


def _find_matches(
    passages: DataFrame,
    search: RepeatSearch,
    finer_splitters: Sequence[_PassageSplitter],
) -> DataFrame:
    sizes = passages.groupBy("key").agg(F.sum(octet_length("text")).alias("bytes"))
    total_bytes, max_key_bytes = sizes.agg(F.sum("bytes"), F.max("bytes")).first()
    n_shards = group_count(passages.sparkSession, total_bytes or 0, search.shard_bytes)
    sharded = passages.withColumn("shard", pmod("key", lit(n_shards)))
    if not finer_splitters or (max_key_bytes or 0) <= search.shard_bytes:
        return search.match(sharded)
    hot_keys = materialize_lookup(
        sizes.filter(col("bytes") > search.shard_bytes), "large-keys"
    )
    hot_passages = passages.join(hot_keys, "key", "left_semi").drop(
        "is_source", "is_target"
    )
    hot_matches = _repeated_spans(
        stored(hot_passages, "crowded-passages"), search, finer_splitters
    )
    return search.match(sharded.join(hot_keys, "key", "left_anti")).unionByName(
        hot_matches
    )


def _make_span_removal_udf(unit: Unit):
    @arrow_udf(f"spans {_SPANS_TYPE}, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = buffers.text_slices(texts)
        return pa.concat_arrays(
            [_remove_spans(unit, texts[part], spans[part]) for part in slices]
        )

    return remove_spans_udf.asNondeterministic()


def _remove_spans(unit: Unit, texts: pa.Array, spans: pa.Array) -> pa.Array:
    data = buffers.byte_rows(texts)
    rows = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    rows, starts, ends = buffers.merge_spans(
        rows, *(field.to_numpy() for field in spans.flatten().flatten())
    )
    byte_starts, byte_ends = unit.byte_spans(data, rows, starts, ends)
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data.values))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    removed_before = buffers.lengths_to_bounds(byte_ends - byte_starts)[span_bounds]
    kept_bytes = buffers.binary_array(
        Ragged(data.values[keep_mask], data.bounds - removed_before)
    )
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_bounds, merged_spans), kept_bytes],
        ["spans", "kept"],
    )

"""Find the root of every chain in a set of one-to-one links.

Each task merges the links in its partition into chain segments. Only the segments are then resolved
across partitions, so each link is shuffled a small, fixed number of times for any chain length.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode

from meterline.errors import ConvergenceError
from meterline.sources.workspace import materialize

LINKS_PER_TASK = 1_000_000


def trace_chains(links: DataFrame, *order: str) -> DataFrame:
    """Return `chain_id` and `chain_position` for each successor in `(trip_id, next_trip_id)` links.

    A chain's id is that of its first trip, which has position 1 and is omitted from the result.
    `links` should be materialized, and is range-partitioned by the `order` columns. An ordering
    that colocates a chain's links, such as time, saves work; it doesn't affect the result.
    """
    link_count = links.count()
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        link_count // LINKS_PER_TASK + 1,
    )
    projected = links.select("trip_id", "next_trip_id", *order)
    partitioned = projected.repartitionByRange(num_partitions, *order, "next_trip_id")
    segments = materialize(_pieces(partitioned), "chain-pieces")

    tails = segments.selectExpr(
        "element_at(followers, -1) AS trip_id",
        "anchor",
        "bigint(size(followers)) AS hops",
    )
    # Each step doubles the distance covered, so only a cycle can exceed this step limit.
    roots = _resolve_chain_roots(tails, max_steps=link_count.bit_length() + 1)
    with_roots = segments.join(roots.toDF("anchor", "start", "hops"), "anchor", "left")
    return with_roots.select(
        "*", posexplode("followers").alias("place", "trip_id")
    ).selectExpr(
        "trip_id",
        "coalesce(start, anchor) AS chain_id",
        "coalesce(hops, 0) + place + 2 AS chain_position",
    )


def with_chain(trips: DataFrame, chain_positions: DataFrame) -> DataFrame:
    """Left join the output of `trace_chains` to `trips`. Unmatched trips start their own chain."""
    return trips.join(chain_positions, "trip_id", "left").withColumns(
        {
            "chain_id": coalesce("chain_id", "trip_id"),
            "chain_position": coalesce("chain_position", lit(1)),
        }
    )


def _pieces(links: DataFrame) -> DataFrame:
    """Build contiguous chain segments per partition: an `anchor` trip and ordered `followers`."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition := list(batches)):
            return
        trip_ids, next_trip_ids = (
            ids.combine_chunks() for ids in pa.Table.from_batches(partition).columns
        )
        parent = (
            pc.index_in(trip_ids, next_trip_ids, skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = np.arange(len(parent))
        has_parent = parent >= 0
        root = np.where(has_parent, parent, row_idx)
        hops = has_parent.astype(np.int64)
        for _ in range(len(row_idx).bit_length()):
            if not has_parent[root].any():
                break
            root, hops = root[root], hops + hops[root]
        in_cycle = has_parent[root]
        root[in_cycle], hops[in_cycle] = row_idx[in_cycle], 0

        sort_order = np.lexsort((hops, root))
        starts = np.flatnonzero(hops[sort_order] == 0)
        followers = pa.ListArray.from_arrays(
            np.append(starts, len(row_idx)), next_trip_ids.take(sort_order)
        )
        yield pa.record_batch(
            {"anchor": trip_ids.take(sort_order[starts]), "followers": followers}
        )

    id_type = links.schema["trip_id"].dataType.simpleString()
    pairs = links.select("trip_id", "next_trip_id")
    return pairs.mapInArrow(
        build_segments, f"anchor {id_type}, followers array<{id_type}>"
    )


def _resolve_chain_roots(tails: DataFrame, max_steps: int) -> DataFrame:
    """Resolve each trip's `anchor`, which is `hops` links before it, to the root of its chain.

    Uses pointer jumping: each step replaces a trip's anchor with that anchor's own anchor. A chain
    of n segments takes about log2(n) joins, the join keys are never skewed, and no task has to hold
    the whole chain.
    """
    pending = tails.withColumn("at_start", lit(False))
    resolved = []
    for _ in range(max_steps):
        pointers = reduce(DataFrame.unionByName, resolved, pending)
        next_pointers = pointers.toDF(
            "anchor", "next_anchor", "more_hops", "next_at_start"
        )
        updated = pending.join(next_pointers, "anchor", "left").selectExpr(
            "trip_id",
            "coalesce(next_anchor, anchor) AS anchor",
            "hops + coalesce(more_hops, 0) AS hops",
            "coalesce(next_at_start, true) AS at_start",
        )
        updated = materialize(updated, "chain-pointers")
        resolved.append(updated.filter("at_start"))
        pending = updated.filter("NOT at_start")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("at_start")
    raise ConvergenceError("the links form a cycle")

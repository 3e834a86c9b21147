"""Idempotent micro-batch writes that are safe to replay after a restart."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterline.errors import OutputError
from meterline.operators.first_rows import first_row_per_key
from meterline.operators.keys import KeySet
from meterline.sources.compaction import compact_if_needed
from meterline.sources.id_ranges import cluster_by_id_range, with_id_range
from meterline.sources.sinks import rebalance_by
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import cached

Transform = Callable[[DataFrame], DataFrame]


def checkpointed_writer(
    stream: DataFrame, output_dir: str, job: str
) -> DataStreamWriter:
    """Return a writer that checkpoints alongside its output. Move or reset the two together."""
    checkpoint_dir = posixpath.join(output_dir, "checkpoints", job)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether `batch_id` matches the last batch recorded in the table's commit metadata."""
    last_batch_id = table.notes.get("batch_id", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise OutputError(f"{table.root} doesn't belong to this stream's checkpoint")
    return batch_id == last_batch_id


def merge_into(
    table: VersionedTable, aggregate: Transform, merge: Transform
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` handler that aggregates each batch and merges it into `table`.

    Only the affected partitions are read and rewritten. The batch ID is committed atomically with
    the data, so a replayed batch is detected and skipped.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        # Adaptive query execution doesn't coalesce the partitions of a cached DataFrame.
        parallelism = batch.sparkSession.sparkContext.defaultParallelism
        with cached(aggregate(batch).coalesce(parallelism)) as changes:
            partitions = table.partitions_of(changes)
            merged = merge(
                changes.unionByName(table.read(partitions)) if table.exists else changes
            )
            merged = rebalance_by(merged, table.partition_column)
            table.replace(merged, partitions, notes={"batch_id": batch_id})

    return merge_batch


def append_unseen(batch: DataFrame, table: VersionedTable, id_column: str) -> None:
    """Deduplicate a batch and append the rows with new IDs to a table partitioned by ID range.

    IDs are checked against the table itself, so deduplication works across restarts. Only the ID
    ranges present in the batch are scanned, regardless of table size.
    """
    batch = with_id_range(batch, id_column)
    new_rows = first_row_per_key(batch, [id_column])
    if table.exists:
        existing_ids = table.read(table.partitions_of(batch)).select(id_column)
        candidate_ids = KeySet(batch, id_column).candidates_in(existing_ids)
        new_rows = new_rows.join(candidate_ids, id_column, "left_anti").select(
            batch.columns
        )
    table.append(cluster_by_id_range(new_rows, id_column))
    compact_if_needed(table)

"""The stored trip table: one raw record per trip, updated incrementally.

Trips are partitioned by id range. A merge rewrites only the affected partitions, and shuffles only
the rows that may match an update. Small, frequent batches would still spend most of their time
rewriting unchanged trips. They are instead appended to a table of recent changes, which is merged
with the snapshot on read and periodically compacted into it.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.keys import KeySet
from meterline.operators.updates import apply_updates, as_versions, get_latest_versions
from meterline.sources.compaction import compact_if_needed
from meterline.sources.id_ranges import ID_RANGE, cluster_by_id_range, with_id_range
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir

# One day of ten-minute batches.
UPSERTS_PER_SNAPSHOT = 144


class TripStore:
    """A trip table with atomic, idempotent writes."""

    def __init__(self, spark: SparkSession, output_dir: str):
        root = posixpath.join(output_dir, "trip_store")
        # A merge truncates the recent changes last, so readers open them first to avoid missing any.
        self.recent_changes = VersionedTable(
            spark, posixpath.join(root, "recent_changes")
        )
        self.snapshot = VersionedTable(
            spark, posixpath.join(root, "snapshot"), ID_RANGE
        )

    def load(self, trips: DataFrame, updates: DataFrame | None = None) -> None:
        """Overwrite the store with `trips`, deduplicating by id and applying updates in one pass."""
        originals = as_versions(trips)
        versions = (
            get_latest_versions(originals)
            if updates is None
            else apply_updates(trips, updates)
        )
        rows = cluster_by_id_range(with_id_range(versions, "trip_id"), "trip_id")
        self.snapshot.replace(rows, notes=self._all_changes_included())
        self._empty_recent_changes()

    def merge(self, updates: DataFrame) -> None:
        """Write a new snapshot that includes these updates and all recent changes."""
        changes = self._as_stored(updates)
        if self._has_recent_changes:
            changes = changes.unionByName(self._read_recent_changes())
        id_ranges, unchanged, changed = self._overlay(changes)
        rows = unchanged.unionByName(cluster_by_id_range(changed, "trip_id"))
        self.snapshot.replace(rows, id_ranges, self._all_changes_included())
        self._empty_recent_changes()
        compact_if_needed(self.snapshot)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert a small batch. Only the batch is read, unless a periodic merge is due."""
        if len(self.recent_changes.folders()) < UPSERTS_PER_SNAPSHOT:
            self.recent_changes.append(get_latest_versions(self._as_stored(updates)))
        else:
            self.merge(updates)

    def versions(self) -> DataFrame:
        """Return the latest version of each trip, including voided trips."""
        if not self._has_recent_changes:
            return self.snapshot.read().drop(ID_RANGE)
        id_ranges, unchanged, changed = self._overlay(self._read_recent_changes())
        other_partitions = self.snapshot.read(
            set(self.snapshot.partition_of_folder.values()) - id_ranges
        )
        return other_partitions.union(unchanged).unionByName(changed).drop(ID_RANGE)

    def trips(self) -> DataFrame:
        """Return the current trips with their `last_update_id`, which is null if never updated."""
        current = self.versions().filter("NOT is_void").drop("is_void")
        return current.withColumnRenamed("update_id", "last_update_id")

    @property
    def _has_recent_changes(self) -> bool:
        truncated_version = self.recent_changes.notes.get("emptied_at", 0)
        return self.recent_changes.version > max(
            self.snapshot.notes.get("includes", 0), truncated_version
        )

    def _read_recent_changes(self) -> DataFrame:
        return self.recent_changes.read_appended_after(self.snapshot.notes["includes"])

    def _all_changes_included(self) -> dict[str, int]:
        """Return snapshot metadata that marks the recent changes as merged in the same commit."""
        return {"includes": self.recent_changes.version}

    def _empty_recent_changes(self) -> None:
        table = self.recent_changes
        if table.exists:
            table.replace(
                table.read().limit(0), notes={"emptied_at": table.version + 1}
            )

    def _as_stored(self, updates: DataFrame) -> DataFrame:
        return with_id_range(updates, "trip_id").select(self.snapshot.schema.names)

    def _overlay(self, changes: DataFrame) -> tuple[set[str], DataFrame, DataFrame]:
        """Return the affected id ranges, their unchanged rows and the latest versions of the rest."""
        id_ranges = self.snapshot.partitions_of(changes)
        candidates, unchanged = KeySet(changes, "trip_id").sift(
            self.snapshot.read(id_ranges)
        )
        return (
            id_ranges,
            unchanged,
            get_latest_versions(candidates.unionByName(changes)),
        )


def trip_updates_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late, corrected and voided records into the stored trips, and return the result."""
    store = TripStore(spark, resolve_output_dir(spark, output_dir))
    if not store.snapshot.exists:
        store.load(read_table(spark, data_dir, "trips"))
    store.merge(read_table(spark, data_dir, "trip_updates"))
    return store.trips()

"""Incrementally refresh the borough statistics from batches of updates.

Trips are recorded in an append-only ledger, partitioned by id range. For each trip that a batch
changes, one entry reverses its previous contribution and another adds its new version. Only these
deltas are then applied to the stored totals. The totals are grouped by zone and fare, so the
minimum and maximum stay correct when the last trip with a given fare is retracted.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, isnotnull, struct, unix_date

from meterline.errors import OutputError
from meterline.functions.clock import start_of_month
from meterline.functions.measures import duration_seconds
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.keys import KeySet
from meterline.operators.totals import to_single_partition, sum_columns
from meterline.operators.updates import as_versions, get_latest_versions
from meterline.operators.zones import with_zone
from meterline.sources.compaction import compact_if_needed, last_merge
from meterline.sources.id_ranges import ID_RANGE, cluster_by_id_range, with_id_range
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir

CURRENT_STATS = "current_borough_stats"


class BoroughStatsUpdater:
    """Maintains the table read by `read_current_stats`. To recover, retry the interrupted call."""

    def __init__(
        self, zones: DataFrame, output_dir: str, rules: TripRules = DEFAULT_RULES
    ):
        self._zones = zones
        self._rules = rules
        spark = zones.sparkSession
        self._ledger = VersionedTable(
            spark, posixpath.join(output_dir, "trip_ledger"), ID_RANGE
        )
        self._totals = VersionedTable(spark, posixpath.join(output_dir, "fare_totals"))
        self._stats = VersionedTable(spark, posixpath.join(output_dir, CURRENT_STATS))

    @property
    def is_started(self) -> bool:
        return self._ledger.exists

    def start(self, trips: DataFrame) -> None:
        """Load the initial trips, deduplicated by id, as the baseline for `trips_change`."""
        if self.is_started:
            raise OutputError(f"{self._ledger.root} already holds its opening trips")
        initial_versions = as_versions(trips.filter(self._rules.is_kept()))
        self._book(get_latest_versions(self._as_entries(initial_versions)))

    def apply(self, updates: DataFrame) -> DataFrame:
        """Apply a batch of updates and return the refreshed statistics."""
        id_ranges = self._ledger.partitions_of(with_id_range(updates, "trip_id"))
        existing = KeySet(updates, "trip_id").candidates_in(
            self._ledger.read(id_ranges).drop(ID_RANGE)
        )
        self._book(_compute_deltas(existing, self._as_entries(updates)))
        return self.publish()

    def publish(self) -> DataFrame:
        """Apply pending ledger entries to the totals, then write and return the statistics."""
        # The ledger is compacted only after all of its entries have been applied to the totals.
        applied_version = max(
            self._totals.notes.get("ledger_version", 0), last_merge(self._ledger)
        )
        if applied_version < self._ledger.version:
            totals = _to_weighted_totals(
                self._ledger.read_appended_after(applied_version)
            )
            if self._totals.exists:
                totals = totals.unionByName(self._totals.read())
            sum_exprs = sum_columns("trips", "miles", "seconds", "opening_trips")
            fare_totals = totals.groupBy("pulocationid", "fare_amount").agg(*sum_exprs)
            self._totals.replace(
                fare_totals, notes={"ledger_version": self._ledger.version}
            )
        self._stats.replace(_compute_statistics(self._totals.read(), self._zones))
        compact_if_needed(self._ledger)
        return self._stats.read()

    def _book(self, entries: DataFrame) -> None:
        self._ledger.append(
            cluster_by_id_range(with_id_range(entries, "trip_id"), "trip_id")
        )

    def _as_entries(self, versions: DataFrame) -> DataFrame:
        """Build ledger entries. Voided or rejected versions get weight 0 to supersede older ones."""
        is_counted = (~col("is_void") & self._rules.is_kept()).eqNullSafe(True)
        return versions.select(
            "trip_id",
            "update_id",
            "pulocationid",
            "fare_amount",
            "trip_distance",
            duration_seconds().alias("seconds"),
            is_counted.cast("int").alias("weight"),
        )


def read_current_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the last published statistics. They stay readable while a batch is being applied."""
    return VersionedTable(spark, posixpath.join(output_dir, CURRENT_STATS)).read()


def borough_stats_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the updates in one batch per month received, and return the final statistics."""
    updates = read_table(spark, data_dir, "trip_updates")
    zones = read_table(spark, data_dir, "zones")
    updater = BoroughStatsUpdater(zones, resolve_output_dir(spark, output_dir))
    if not updater.is_started:
        updater.start(read_table(spark, data_dir, "trips"))
    received_month = unix_date(start_of_month(col("received_at")))
    stats = None
    for (month,) in sorted(updates.select(received_month).distinct().collect()):
        stats = updater.apply(updates.filter(received_month == month))
    return updater.publish() if stats is None else stats


def _compute_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the newer incoming entries, plus reversals of the existing entries they supersede."""
    old, new = col("old"), col("new")
    entry = struct(*existing.columns)
    latest_existing = get_latest_versions(existing).select(
        "trip_id", entry.alias("old")
    )
    latest_incoming = get_latest_versions(incoming).select(
        "trip_id", entry.alias("new")
    )
    is_newer = old.update_id.isNull() | (new.update_id > old.update_id)
    changes = latest_incoming.join(latest_existing, "trip_id", "left").filter(is_newer)
    reversal = old.withField("weight", -old.weight)
    return changes.select(inline(array(reversal, new))).filter(isnotnull("trip_id"))


def _to_weighted_totals(entries: DataFrame) -> DataFrame:
    return entries.filter("weight != 0").selectExpr(
        "pulocationid",
        "fare_amount",
        "weight AS trips",
        "weight * trip_distance AS miles",
        "weight * seconds AS seconds",
        "int(weight = 1 AND update_id IS NULL) AS opening_trips",
    )


def _compute_statistics(totals: DataFrame, zones: DataFrame) -> DataFrame:
    by_borough = with_zone(totals, zones, "pickup").groupBy("pickup_borough")
    stats = by_borough.agg(
        expr("sum(trips) AS total_trips"),
        expr("try_divide(sum(miles), sum(trips)) AS avg_trip_distance"),
        expr("try_divide(sum(fare_amount * trips), sum(trips)) AS avg_fare"),
        expr("try_divide(sum(seconds) / 60, sum(trips)) AS avg_duration"),
        expr("sum(fare_amount * trips) AS total_revenue"),
        expr("max(fare_amount) FILTER (WHERE trips > 0) AS max_fare"),
        expr("min(fare_amount) FILTER (WHERE trips > 0) AS min_fare"),
        expr("sum(trips - opening_trips) AS trips_change"),
    )
    return to_single_partition(stats.filter("total_trips > 0"))

"""Incrementally update cleaned trips, rewriting only the pickup date partitions that change."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from meterline.functions.clock import start_of_day
from meterline.functions.measures import pickup_date
from meterline.functions.rules import DEFAULT_RULES
from meterline.operators.keys import KeySet
from meterline.operators.updates import apply_updates, get_latest_versions
from meterline.sources.sinks import rebalance_by
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import materialize, resolve_output_dir

NEW_UPDATES_START_DATE = date(2024, 3, 25)


def open_daily_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, posixpath.join(output_dir, "current_trips"), "pickup_date"
    )


def write_daily_table(
    table: VersionedTable, trips: DataFrame, updates: DataFrame
) -> None:
    """Apply the updates and overwrite the table with the trips that pass cleaning."""
    current = apply_updates(trips, updates).filter("NOT is_void").select(trips.columns)
    table.replace(rebalance_by(_clean_with_pickup_date(current), "pickup_date"))


def rewrite_changed_days(
    table: VersionedTable, updates: DataFrame, since: date
) -> DataFrame:
    """Apply the updates received on or after `since` and return change counts per date.

    `updates` must also include earlier updates: a new update is ignored if one with a higher id
    arrived before it, even if that one left no row in the table.
    """
    is_new = col("received_at") >= start_of_day(since)
    candidate_updates = KeySet(updates.filter(is_new), "trip_id").candidates_in(updates)
    latest = materialize(
        get_latest_versions(candidate_updates).filter(is_new), "winning-updates"
    )
    upserts = _clean_with_pickup_date(latest.filter(~col("is_void"))).select(
        table.schema.names
    )
    updated_keys = KeySet(latest, "trip_id")
    # Scan only the ids to find partitions with updated trips, then read just those in full.
    matched_partitions = table.partitions_of(updated_keys.matches_in(table.read()))
    old_rows = updated_keys.matches_in(table.read(matched_partitions))
    changes = materialize(_count_changes_by_date(old_rows, upserts), "changed-days")

    changed_dates = table.partitions_of(changes)
    trips_before = table.read(changed_dates)
    if changed_dates:
        candidates, unchanged = updated_keys.sift(trips_before)
        unmatched = candidates.join(latest, "trip_id", "left_anti")
        merged = upserts.join(changes, "pickup_date", "left_semi").unionByName(
            unmatched
        )
        # Unchanged rows are already read by date and need no shuffle. Rebalance only the rest.
        table.replace(
            unchanged.unionByName(rebalance_by(merged, "pickup_date")), changed_dates
        )
    return (
        changes.join(
            _count_trips_by_date(trips_before, "trips_before"), "pickup_date", "left"
        )
        .join(
            _count_trips_by_date(table.read(changed_dates), "trips_after"),
            "pickup_date",
            "left",
        )
        .fillna(0)
        .select(
            "pickup_date", "trips_before", "trips_after", "added", "removed", "changed"
        )
    )


def changed_days_rewrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = NEW_UPDATES_START_DATE,
) -> DataFrame:
    """Initialize the table as of `since` if needed, then rewrite dates changed by later updates."""
    updates = read_table(spark, data_dir, "trip_updates")
    table = open_daily_table(spark, resolve_output_dir(spark, output_dir))
    if not table.exists:
        prior_updates = updates.filter(col("received_at") < start_of_day(since))
        write_daily_table(table, read_table(spark, data_dir, "trips"), prior_updates)
    return rewrite_changed_days(table, updates, since)


def _clean_with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.filter(DEFAULT_RULES.is_kept()).withColumn(
        "pickup_date", pickup_date()
    )


def _count_trips_by_date(trips: DataFrame, count_column: str) -> DataFrame:
    return trips.groupBy("pickup_date").agg(count("*").alias(count_column))


def _count_changes_by_date(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Count changes per date. A trip whose date changes counts as a removal and an addition."""
    join_keys = ["pickup_date", "trip_id"]
    record = struct(*new_rows.columns)
    old, new = col("old"), col("new")
    joined = old_rows.select(*join_keys, record.alias("old")).join(
        new_rows.select(*join_keys, record.alias("new")), join_keys, "full"
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .groupBy("pickup_date")
        .agg(
            count_if(old.isNull()).alias("added"),
            count_if(new.isNull()).alias("removed"),
            count_if(old.isNotNull() & new.isNotNull()).alias("changed"),
        )
    )

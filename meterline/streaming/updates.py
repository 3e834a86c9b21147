"""Streaming jobs for late, corrected and voided trip records."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    first,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from meterline.errors import InputError
from meterline.functions.clock import DAY, HOUR, epoch_second, floor_to
from meterline.functions.measures import DROPOFF_TIME, dropoff_second
from meterline.operators.keys import KeySet
from meterline.plans.trip_store import TripStore
from meterline.session import run_concurrently
from meterline.sources.compaction import compact_if_needed
from meterline.sources.id_ranges import ID_RANGE, cluster_by_id_range, with_id_range
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir
from meterline.streaming.arrivals import run_available_now, replay_updates
from meterline.streaming.batches import append_unseen, checkpointed_writer

UPSERTS = "trip_upserts"
LATE_SPLIT = "late_split"
SEEN_UPDATES = "seen_updates"
ON_TIME_RECORDS = "on_time_records"
LATE_RECORDS = "late_records"

# The cutoff for a service date is 02:00 the next day.
ALLOWED_LATENESS_SECONDS = DAY + 2 * HOUR


def upsert_writer(updates: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert each batch into the existing `TripStore` in `output_dir` and record its update IDs."""
    store = TripStore(updates.sparkSession, output_dir)
    if not store.snapshot.exists:
        raise InputError(
            f"load the trips into {output_dir} before streaming their updates"
        )
    seen_updates = _table(updates.sparkSession, output_dir, SEEN_UPDATES)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        store.upsert(batch)
        ids = with_id_range(batch.select("update_id", "trip_id"), "update_id")
        seen_updates.append(cluster_by_id_range(ids, "update_id"))
        compact_if_needed(seen_updates)

    return checkpointed_writer(updates, output_dir, UPSERTS).foreachBatch(upsert_batch)


def classify_update_outcomes(original_trips: DataFrame, output_dir: str) -> DataFrame:
    """Classify updated trips as removed, replaced, ignored or added, against the initial load."""
    spark = original_trips.sparkSession
    updates = _table(spark, output_dir, SEEN_UPDATES).read()
    counts = updates.groupBy("trip_id").agg(
        count_distinct("update_id").alias("update_count")
    )
    baseline = (
        KeySet(updates, "trip_id")
        .candidates_in(original_trips)
        .groupBy("trip_id")
        .agg(first("fare_amount").alias("old_fare"), lit(True).alias("was_known"))
    )
    current = TripStore(spark, output_dir).versions().filter(isnotnull("update_id"))
    is_void = col("is_void")
    in_baseline = isnotnull("was_known")
    outcome = (
        when(in_baseline & is_void, "removed")
        .when(in_baseline, "replaced")
        .when(is_void, "ignored")
        .otherwise("added")
    )
    return (
        current.join(counts, "trip_id")
        .join(baseline, "trip_id", "left")
        .withColumns(
            {"outcome": outcome, "new_fare": when(~is_void, col("fare_amount"))}
        )
        .withColumnRenamed("update_id", "last_update_id")
        .select(
            "trip_id",
            "last_update_id",
            "update_count",
            "outcome",
            "old_fare",
            "new_fare",
        )
    )


def late_split_writer(updates: DataFrame, output_dir: str) -> DataStreamWriter:
    """Route each record exactly once to the on-time table, or to the late table for backfilling.

    A record is late if it missed the cutoff for its dropoff date or has no dropoff time. Routing
    depends only on the record, so replays are deterministic. Voided records are excluded.
    """
    cutoff = floor_to(dropoff_second(), DAY) + ALLOWED_LATENESS_SECONDS
    is_on_time = (epoch_second("received_at") < cutoff).eqNullSafe(True)
    service_date = col(DROPOFF_TIME).cast("date")
    records = updates.filter(~col("is_void")).withColumn("service_date", service_date)
    filter_by_table = {
        _table(updates.sparkSession, output_dir, ON_TIME_RECORDS): is_on_time,
        _table(updates.sparkSession, output_dir, LATE_RECORDS): ~is_on_time,
    }

    def route_batch(batch: DataFrame, _batch_id: int) -> None:
        def append_to(table: VersionedTable) -> None:
            append_unseen(batch.filter(filter_by_table[table]), table, "update_id")

        run_concurrently(batch.sparkSession, append_to, filter_by_table)

    return checkpointed_writer(records, output_dir, LATE_SPLIT).foreachBatch(
        route_batch
    )


def summarize_lateness_by_date(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the records in the on-time and late tables per service date."""
    is_late = col("is_late")
    on_time, late = (
        _table(spark, output_dir, t).read() for t in (ON_TIME_RECORDS, LATE_RECORDS)
    )
    return (
        on_time.withColumn("is_late", lit(False))
        .unionByName(late.withColumn("is_late", lit(True)))
        .groupBy("service_date")
        .agg(
            count_if(~is_late).alias("on_time_records"),
            count_if(is_late).alias("late_records"),
            count_distinct(when(is_late, col("trip_id"))).alias("late_trips"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def stream_updates_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed updates into the trip store, and return the outcome for each updated trip."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = read_table(spark, data_dir, "trips")
    store = TripStore(spark, output_dir)
    if not store.snapshot.exists:
        store.load(trips)
    run_available_now(
        upsert_writer(replay_updates(spark, data_dir, output_dir, UPSERTS), output_dir)
    )
    return classify_update_outcomes(trips, output_dir)


def stream_late_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the updates into on-time and late tables, and return counts per service date."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_available_now(
        late_split_writer(
            replay_updates(spark, data_dir, output_dir, LATE_SPLIT), output_dir
        )
    )
    return summarize_lateness_by_date(spark, output_dir)


def _table(spark: SparkSession, output_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(output_dir, name), ID_RANGE)

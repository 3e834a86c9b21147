"""Gap-based sessionization of pickups in each zone.

Sessions are intervals, and merging intervals is order-independent, so a late trip can extend a
stored session or merge two. Trips are pre-aggregated to one interval per zone and ten-minute
bucket, so downstream work is bounded by the time range rather than by trip volume. Sessions are
partitioned by month; the few near a month boundary are merged on read.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.clock import floor_to, start_of_month, epoch_to_timestamp
from meterline.functions.measures import pickup_second
from meterline.operators.cleaning import kept_trips
from meterline.operators.totals import sum_columns
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir
from meterline.streaming.arrivals import run_available_now, replay_trips
from meterline.streaming.batches import checkpointed_writer, merge_into

BUSY_SESSIONS = "busy_spells"
MAX_GAP_SECONDS = 600


def merge_sessions(intervals: DataFrame, *keys: str) -> DataFrame:
    """Merge the intervals of each group that overlap or are at most `MAX_GAP_SECONDS` apart."""
    window = Window.partitionBy(*keys).orderBy("first_second", "last_second")
    prev_max_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_second") - prev_max_end > MAX_GAP_SECONDS
    sessionized = intervals.withColumn("after_a_break", is_new_session).withColumn(
        "spell", count_if("after_a_break").over(window)
    )
    return sessionized.groupBy(*keys, "spell").agg(*_session_aggregates()).drop("spell")


def busy_spells_writer(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Merge each micro-batch of pickups into the sessions table."""
    pickups = kept_trips(trips.filter(isnotnull("pulocationid"))).select(
        "pulocationid",
        pickup_second().alias("first_second"),
        pickup_second().alias("last_second"),
        lit(1).alias("trip_count"),
        col("fare_amount").alias("total_fare"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        time_bucket = floor_to(col("first_second"), MAX_GAP_SECONDS).alias("slot")
        intervals = batch.groupBy("pulocationid", time_bucket).agg(
            *_session_aggregates()
        )
        return intervals.withColumn("month", _month_from_seconds(col("slot"))).drop(
            "slot"
        )

    def merge(intervals: DataFrame) -> DataFrame:
        return merge_sessions(intervals, "month", "pulocationid")

    handler = merge_into(
        _open_table(trips.sparkSession, output_dir), aggregate_batch, merge
    )
    return checkpointed_writer(pickups, output_dir, BUSY_SESSIONS).foreachBatch(handler)


def read_busy_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all sessions, including each zone's latest, merging across month boundaries."""
    sessions = _open_table(spark, output_dir).read()
    start = col("first_second")
    end = col("last_second")
    near_boundary = _month_from_seconds(start - MAX_GAP_SECONDS) != _month_from_seconds(
        end + MAX_GAP_SECONDS
    )
    merged = merge_sessions(sessions.filter(near_boundary), "pulocationid")
    return merged.unionByName(sessions.filter(~near_boundary).drop("month")).select(
        "pulocationid",
        epoch_to_timestamp(start).alias("first_pickup"),
        epoch_to_timestamp(end).alias("last_pickup"),
        "trip_count",
        "total_fare",
    )


def stream_busy_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trips, and return the pickup sessions for each zone."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = replay_trips(
        spark, data_dir, output_dir, BUSY_SESSIONS, REQUIRED_TRIP_COLUMNS
    )
    run_available_now(busy_spells_writer(trips, output_dir))
    return read_busy_sessions(spark, output_dir)


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        *sum_columns("trip_count", "total_fare"),
    ]


def _month_from_seconds(epoch_seconds: Column) -> Column:
    return start_of_month(epoch_to_timestamp(epoch_seconds))


def _open_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(output_dir, BUSY_SESSIONS), "month")

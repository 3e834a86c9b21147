"""Windowed streaming aggregations that accept arbitrarily late data.

Each micro-batch is aggregated into ten-minute slots and merged into the stored windows. Tables are
partitioned by month. Row counts are bounded by zones times slots, so partitions stay small
regardless of trip volume.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.clock import (
    HOUR,
    MINUTE,
    floor_to,
    start_of_month,
    epoch_to_timestamp,
)
from meterline.functions.measures import dropoff_second, pickup_second
from meterline.operators.cleaning import kept_trips
from meterline.operators.totals import speed_mph, sum_columns, aggregate_trips
from meterline.operators.zones import with_zone
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir
from meterline.streaming.arrivals import run_available_now, replay_trips
from meterline.streaming.batches import checkpointed_writer, merge_into

SLOT_SECONDS = 10 * MINUTE
TEN_MINUTE_DEMAND = "ten_minute_demand"
TRAILING_HOUR = "trailing_hour"

_DEMAND_SUM_COLUMNS = ("trip_count", "passengers", "total_fare")
_TRAILING_SUM_COLUMNS = ("trip_count", "total_revenue", "total_miles", "total_minutes")


def ten_minute_demand_writer(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that sums pickups, passengers and fares per zone and ten-minute pickup window."""
    pickups = kept_trips(trips).select(
        floor_to(pickup_second(), SLOT_SECONDS).alias("slot"),
        "pulocationid",
        lit(1).alias("trip_count"),
        col("passenger_count").alias("passengers"),
        col("fare_amount").alias("total_fare"),
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        start = epoch_to_timestamp(col("slot"))
        slot_totals = batch.groupBy("slot", "pulocationid").agg(
            *sum_columns(*_DEMAND_SUM_COLUMNS)
        )
        return slot_totals.withColumns(
            {"window_start": start, "month": start_of_month(start)}
        ).drop("slot")

    def merge_windows(windows: DataFrame) -> DataFrame:
        return windows.groupBy("month", "window_start", "pulocationid").agg(
            *sum_columns(*_DEMAND_SUM_COLUMNS)
        )

    table = _open_table(trips.sparkSession, output_dir, TEN_MINUTE_DEMAND)
    writer = checkpointed_writer(pickups, output_dir, TEN_MINUTE_DEMAND)
    return writer.foreachBatch(merge_into(table, aggregate_batch, merge_windows))


def read_ten_minute_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_table(spark, output_dir, TEN_MINUTE_DEMAND).read().drop("month")


def trailing_hour_writer(
    trips: DataFrame, zones: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Build a writer that aggregates trips per pickup borough over one-hour sliding windows.

    Windows use dropoff time and slide every ten minutes. Trips are pre-aggregated by slot before
    each slot is exploded into the six windows that contain it.
    """
    dropoffs = with_zone(kept_trips(trips), zones, "pickup").select(
        floor_to(dropoff_second(), SLOT_SECONDS).alias("slot"),
        "pickup_borough",
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        slot = col("slot")
        end = epoch_to_timestamp(col("end"))
        slot_totals = aggregate_trips(batch, slot, "pickup_borough")
        window_ends = sequence(slot + SLOT_SECONDS, slot + HOUR, lit(SLOT_SECONDS))
        return slot_totals.withColumn("end", explode(window_ends)).select(
            start_of_month(end).alias("month"),
            end.alias("window_end"),
            "pickup_borough",
            *_TRAILING_SUM_COLUMNS
        )

    def merge_windows(windows: DataFrame) -> DataFrame:
        keys = ("month", "window_end", "pickup_borough")
        return windows.groupBy(*keys).agg(*sum_columns(*_TRAILING_SUM_COLUMNS))

    table = _open_table(trips.sparkSession, output_dir, TRAILING_HOUR)
    writer = checkpointed_writer(dropoffs, output_dir, TRAILING_HOUR)
    return writer.foreachBatch(merge_into(table, aggregate_batch, merge_windows))


def read_trailing_hour(spark: SparkSession, output_dir: str) -> DataFrame:
    windows = _open_table(spark, output_dir, TRAILING_HOUR).read()
    return windows.select(
        "window_end",
        "pickup_borough",
        "trip_count",
        col("total_revenue").alias("revenue"),
        speed_mph().alias("speed_mph"),
    )


def stream_ten_minute_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trips, and return the demand per zone and ten-minute window."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = replay_trips(
        spark, data_dir, output_dir, TEN_MINUTE_DEMAND, REQUIRED_TRIP_COLUMNS
    )
    run_available_now(ten_minute_demand_writer(trips, output_dir))
    return read_ten_minute_demand(spark, output_dir)


def stream_trailing_hour(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trips, and return revenue and traffic speed per borough and trailing hour."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = replay_trips(
        spark, data_dir, output_dir, TRAILING_HOUR, REQUIRED_TRIP_COLUMNS
    )
    run_available_now(
        trailing_hour_writer(trips, read_table(spark, data_dir, "zones"), output_dir)
    )
    return read_trailing_hour(spark, output_dir)


def _open_table(spark: SparkSession, output_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(output_dir, name), "month")

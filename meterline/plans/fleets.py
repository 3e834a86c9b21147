"""Normalize the outer fleet's column names and types so one job can process both fleets."""

import posixpath
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterline.functions.measures import DROPOFF_TIME, PICKUP_TIME
from meterline.operators.cleaning import kept_trips
from meterline.operators.totals import aggregate_by_borough, with_means
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

# Maps the outer fleet's timestamp columns to their canonical names.
COLUMN_ALIASES = {
    "lpep_pickup_datetime": PICKUP_TIME,
    "lpep_dropoff_datetime": DROPOFF_TIME,
}

# Columns common to all fleets, with types wide enough for every fleet's values.
SHARED_COLUMNS = {
    PICKUP_TIME: "timestamp_ntz",
    DROPOFF_TIME: "timestamp_ntz",
    "pulocationid": "long",
    "dolocationid": "long",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
}


def combine_fleets(fleets: Mapping[str, DataFrame]) -> DataFrame:
    """Union all fleets' raw trips under a common schema, with the source in a `fleet` column."""
    cast_columns = [
        col(name).cast(data_type) for name, data_type in SHARED_COLUMNS.items()
    ]
    aligned = (
        trips.withColumnsRenamed(COLUMN_ALIASES).select(
            lit(fleet).alias("fleet"), *cast_columns
        )
        for fleet, trips in fleets.items()
    )
    return reduce(DataFrame.unionByName, aligned)


def compare_fleets(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each fleet's trip count, averages, revenue and share of trips per pickup borough."""
    borough_trip_count = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    return with_means(aggregate_by_borough(clean_trips, zones, "fleet")).select(
        "fleet",
        "pickup_borough",
        "trip_count",
        "avg_fare",
        "avg_distance",
        "avg_duration",
        "total_revenue",
        (col("trip_count") / borough_trip_count).alias("fleet_share"),
    )


def two_fleet_borough_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both fleets' cleaned trips to one table and compare the fleets per pickup borough."""
    fleets = {
        "main": read_table(spark, data_dir, "trips"),
        "outer": read_table(spark, data_dir, "outer_trips"),
    }
    path = posixpath.join(resolve_output_dir(spark, output_dir), "fleet_trips")
    stored_trips = replace_table(kept_trips(combine_fleets(fleets)), path)
    return compare_fleets(stored_trips, read_table(spark, data_dir, "zones"))

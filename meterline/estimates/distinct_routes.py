"""Approximate distinct route counts per borough.

Daily distinct counts can't be summed into monthly counts, but HyperLogLog sketches can be merged.
Two sketches are stored per borough and day, and longer periods are computed from those alone.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from meterline.functions.clock import start_of_month
from meterline.functions.measures import pickup_date
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.zones import ROUTE_COLUMNS, has_route, with_zone
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

_DISTINCT_KEYS = {
    "routes": ROUTE_COLUMNS,
    "route_hours": (*ROUTE_COLUMNS, "pickup_hour"),
}


def daily_route_sketches(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and route and route-hour sketches per borough and pickup date."""
    sketches = [
        hll_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in _DISTINCT_KEYS.items()
    ]
    return (
        with_zone(clean_trips.filter(has_route()), zones, "pickup")
        .groupBy("pickup_borough", pickup_date().alias("pickup_date"))
        .agg(count("*").alias("trip_count"), *sketches)
    )


def monthly_route_counts(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts per borough and month."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _DISTINCT_KEYS
    ]
    month = start_of_month(col("pickup_date")).alias("pickup_month")
    return daily_sketches.groupBy("pickup_borough", month).agg(
        F.sum("trip_count").alias("trip_count"), *estimates
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily sketches and use them to estimate distinct routes per borough and month."""
    zones = read_table(spark, data_dir, "zones")
    sketches = daily_route_sketches(read_clean_trips(spark, data_dir), zones)
    path = posixpath.join(resolve_output_dir(spark, output_dir), "daily_route_sketches")
    return monthly_route_counts(replace_table(sketches, path))

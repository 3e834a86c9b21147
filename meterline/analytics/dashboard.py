"""Pre-aggregated tables that a dashboard can query without scanning the trips."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, grouping_id, lit

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.totals import (
    rollup_aggregates,
    speed_mph,
    aggregate_trips,
    with_means,
)
from meterline.operators.zones import with_zone
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

CUBE_DIMENSIONS = ("pickup_borough", "pickup_hour", "is_weekend")


def trip_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip metrics for every combination of the dimensions, including all subtotals.

    `rolled_up` is the grouping id bitmask (borough = 4, hour = 2, weekend flag = 1), which
    distinguishes subtotals from the null borough. Trips are pre-aggregated by zone, so the cube's
    eightfold row expansion applies only to the aggregates.
    """
    zone_totals = aggregate_trips(trips, "pulocationid", "pickup_hour", "is_weekend")
    cube = with_zone(zone_totals, zones, "pickup").cube(*CUBE_DIMENSIONS)
    cells = cube.agg(grouping_id().cast("int").alias("rolled_up"), *rollup_aggregates())
    return with_means(cells).select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "trip_count",
        "total_revenue",
        "min_fare",
        "max_fare",
        "avg_fare",
        "avg_distance",
        "avg_duration",
    )


def hour_of_week_grid(trips: DataFrame) -> DataFrame:
    """Aggregate trips for all 168 hours of the week. Empty hours get 0 trips and null metrics."""
    keys = ["pickup_day_of_week", "pickup_hour"]
    hours = trips.sparkSession.range(0, 7 * 24, numPartitions=1)
    grid = hours.selectExpr("int(id div 24 + 1)", "int(id % 24)").toDF(*keys)
    totals = with_means(aggregate_trips(trips, *keys))
    return grid.join(totals, keys, "left").select(
        *keys,
        coalesce("trip_count", lit(0)).alias("trip_count"),
        "avg_fare",
        speed_mph().alias("speed_mph"),
        (col("total_revenue") / col("total_minutes")).alias("revenue_per_minute"),
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return trip metrics by borough, hour and weekend flag, with subtotals."""
    cube = trip_cube(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    return replace_table(
        cube, posixpath.join(resolve_output_dir(spark, output_dir), "dashboard_cube")
    )


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, traffic speed and revenue per minute for each hour of the week."""
    return hour_of_week_grid(read_clean_trips(spark, data_dir))

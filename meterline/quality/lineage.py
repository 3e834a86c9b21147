"""Trace the published borough metrics back to their source files and vendors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from meterline.functions.measures import PICKUP_TIME
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.totals import sum_columns
from meterline.operators.zones import with_zone
from meterline.sources.tables import read_table

SOURCE_COLUMNS = ("file_month", "vendorid")


def trace_borough_sources(
    trips: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate input rows, valid trips and revenue by borough and source.

    Groups with no valid trips are included.
    """
    is_valid = col("is_kept")
    valid_pickup_time = when(is_valid, col(PICKUP_TIME))
    per_zone = (
        trips.withColumn("is_kept", rules.is_kept())
        .groupBy("pulocationid", *SOURCE_COLUMNS)
        .agg(
            count("*").alias("rows_read"),
            count_if(is_valid).alias("trips_kept"),
            F.sum(when(is_valid, col("fare_amount")).otherwise(0.0)).alias("revenue"),
            F.min(valid_pickup_time).alias("first_pickup"),
            F.max(valid_pickup_time).alias("last_pickup"),
        )
    )
    per_borough = (
        with_zone(per_zone, zones, "pickup")
        .groupBy("pickup_borough", *SOURCE_COLUMNS)
        .agg(
            *sum_columns("rows_read", "trips_kept", "revenue"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )
    borough_revenue = F.sum("revenue").over(Window.partitionBy("pickup_borough"))
    return per_borough.select(
        "pickup_borough",
        *SOURCE_COLUMNS,
        "rows_read",
        "trips_kept",
        "revenue",
        try_divide("revenue", borough_revenue).alias("revenue_share"),
        "first_pickup",
        "last_pickup",
    )


def borough_stats_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's trips and revenue by source file month and vendor."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return trace_borough_sources(trips, zones)

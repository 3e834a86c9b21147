"""Zone-level reports. Zones are keyed by id because their names are not unique."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, rank, struct, try_divide

from meterline.functions.clock import DAY, HOUR, floor_to, epoch_to_timestamp
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.small import broadcast_if_small
from meterline.operators.timeline import trip_ends
from meterline.operators.totals import sum_columns, aggregate_trips
from meterline.operators.zones import ROUTE_COLUMNS, alias_zones
from meterline.sources.tables import read_table

AIRPORT_SERVICE_ZONE = "Airport"
FLAT_FARE_RATE_CODE = 2


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every lookup zone with its pickups, share and rank in its borough, and peak hour."""
    trip_count = col("trip_count")
    peak_hour_key = struct(trip_count, -col("pickup_hour"))
    zone_totals = (
        aggregate_trips(trips, col("pulocationid").alias("locationid"), "pickup_hour")
        .groupBy("locationid")
        .agg(
            *sum_columns("trip_count", "total_revenue"),
            max_by("pickup_hour", peak_hour_key).alias("peak_hour"),
        )
    )
    all_zones = zones.join(zone_totals, "locationid", "left")
    borough_window = Window.partitionBy("borough")
    return all_zones.fillna(0, ["trip_count", "total_revenue"]).select(
        "locationid",
        "borough",
        "zone",
        trip_count,
        "total_revenue",
        try_divide(trip_count, F.sum(trip_count).over(borough_window)).alias(
            "borough_share"
        ),
        rank().over(borough_window.orderBy(trip_count.desc())).alias("borough_rank"),
        "peak_hour",
    )


def airport_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips from and to each airport. A trip between two airports counts for both."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("trip_count"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("fare_amount").alias("fares"),
        F.sum("trip_duration_minutes").alias("minutes"),
        count_if(col("ratecodeid") == FLAT_FARE_RATE_CODE).alias("flat_fare_trips"),
    )
    routes_by_direction = routes.selectExpr(
        "*",
        "stack(2, 'from', pulocationid, dolocationid, 'to', dolocationid, pulocationid)"
        " AS (direction, airport_id, other_zone_id)",
    )
    airports = zones.filter(col("service_zone") == AIRPORT_SERVICE_ZONE).select(
        col("locationid").alias("airport_id"), col("zone").alias("airport_zone")
    )
    return (
        routes_by_direction.join(broadcast_if_small(airports), "airport_id")
        .join(alias_zones(zones, "other"), "other_zone_id", "left")
        .groupBy("airport_id", "direction", "other_borough", "airport_zone")
        .agg(
            *sum_columns("trip_count", "passengers"),
            (F.sum("fares") / F.sum("trip_count")).alias("avg_fare"),
            (F.sum("minutes") / F.sum("trip_count")).alias("avg_duration"),
            *sum_columns("flat_fare_trips"),
        )
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""
    hour = col("hour")
    is_pickup = col("is_pickup")
    hourly_counts = (
        trip_ends(trips)
        .groupBy("locationid", floor_to(col("second"), HOUR).alias("hour"))
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    )
    net_inflow = col("dropoffs") - col("pickups")
    day_window = Window.partitionBy("locationid", floor_to(hour, DAY)).orderBy(hour)
    return hourly_counts.select(
        "locationid",
        epoch_to_timestamp(hour).alias("hour_start"),
        "pickups",
        "dropoffs",
        net_inflow.alias("net_inflow"),
        F.sum(net_inflow).over(day_window).alias("day_balance"),
    )


def zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every pickup zone within its borough, with revenue, share and peak hour."""
    return rank_zones(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips to and from each airport zone, by origin or destination borough."""
    return airport_trips(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly net inflow of cabs per zone."""
    return hourly_net_flow(read_clean_trips(spark, data_dir))

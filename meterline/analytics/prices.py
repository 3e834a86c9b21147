"""Reports on payment types and on fares by trip distance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, stddev_samp, when

from meterline.functions.measures import price_ratios
from meterline.functions.money import is_finite
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.totals import sum_columns
from meterline.operators.zones import with_zone
from meterline.sources.tables import create_inline_table, read_table

# The meters' payment codes. Any other code is reported as "other".
PAYMENT_NAMES = {0: "app", 1: "card", 2: "cash", 3: "no_charge", 4: "dispute"}

# Inclusive lower bounds of the distance bands, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)


def payment_mix(
    trips: DataFrame, zones: DataFrame, payment_names: Mapping[int, str] = PAYMENT_NAMES
) -> DataFrame:
    """Aggregate trips, fares and tips by pickup borough and payment type."""
    tip = col("tip_amount")
    is_tipped = is_finite("tip_amount") & (tip > 0)
    zone_totals = trips.groupBy("pulocationid", "payment_type").agg(
        count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        count_if(is_tipped).alias("tipped_trips"),
        F.sum(when(is_tipped, tip).otherwise(0.0)).alias("total_tip"),
    )
    payment_lookup = create_inline_table(
        trips.sparkSession,
        payment_names.items(),
        "payment_type long, payment_name string",
    )
    payment_totals = (
        with_zone(zone_totals, zones, "pickup")
        .join(payment_lookup, "payment_type", "left")
        .fillna({"payment_name": "other"})
        .groupBy("pickup_borough", "payment_name")
        .agg(*sum_columns("trip_count", "total_fare", "tipped_trips", "total_tip"))
    )
    borough_trip_count = F.sum("trip_count").over(Window.partitionBy("pickup_borough"))
    return payment_totals.select(
        "pickup_borough",
        "payment_name",
        "trip_count",
        (col("trip_count") / borough_trip_count).alias("borough_share"),
        "total_fare",
        "tipped_trips",
        "total_tip",
        (col("total_tip") / col("total_fare")).alias("tip_rate"),
    )


def prices_by_distance(
    trips: DataFrame, zones: DataFrame, bands: Sequence[int] = DISTANCE_BANDS
) -> DataFrame:
    """Compute fare mean and stddev, and mean price ratios, per borough and distance band."""
    band_cases = [when(col("trip_distance") >= bound, bound) for bound in sorted(bands)]
    band_from = coalesce(*reversed(band_cases)).alias("band_from")
    return (
        with_zone(trips.withColumns(price_ratios()), zones, "pickup")
        .groupBy("pickup_borough", band_from)
        .agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("avg_fare"),
            stddev_samp("fare_amount").alias("stddev_fare"),
            avg("fare_per_mile").alias("avg_fare_per_mile"),
            avg("fare_per_minute").alias("avg_fare_per_minute"),
        )
    )


def payment_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment mix and tipping per pickup borough."""
    return payment_mix(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def distance_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fare, fare per mile and fare per minute by borough and distance band."""
    zones = read_table(spark, data_dir, "zones")
    return prices_by_distance(read_clean_trips(spark, data_dir), zones)

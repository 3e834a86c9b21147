"""Data quality funnel: row counts and intermediate results of the two cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import MEASURE_COLUMNS, with_measures
from meterline.sources.tables import read_table


def count_funnel(
    trips: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the loaded, valid and kept counts, from a single pass over the trips."""
    counts = trips.agg(
        count("*").alias("trips_loaded"),
        count_if(rules.is_valid()).alias("valid_trips"),
        count_if(rules.is_kept()).alias("kept_trips"),
    )
    zones_loaded = zones.agg(count("*")).scalar().alias("zones_loaded")
    return counts.select("trips_loaded", zones_loaded, "valid_trips", "kept_trips")


def measure_valid_trips(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid trips with their measures, before the duration and fare-per-mile rules apply."""
    return with_measures(trips.filter(rules.is_valid()))


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips and zones loaded, and the trips remaining after each cleaning step."""
    return count_funnel(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")
    )


def valid_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, price ratios and calendar fields of every valid trip."""
    valid_trips = measure_valid_trips(read_table(spark, data_dir, "trips"))
    return valid_trips.select(
        "trip_id", "trip_distance", "fare_amount", *MEASURE_COLUMNS
    )

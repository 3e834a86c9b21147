"""Validate and enrich raw trips.

Only `deduplicate_trips` shuffles; the other transformations also work on streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.measures import calendar_fields, duration_minutes, price_ratios
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.first_rows import first_row_per_key
from meterline.operators.zones import with_both_zones
from meterline.sources.tables import read_table

MEASURE_COLUMNS = (
    "trip_duration_minutes",
    "fare_per_mile",
    "fare_per_minute",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
)


def with_measures(trips: DataFrame) -> DataFrame:
    """Add `MEASURE_COLUMNS`. Zero, negative and null durations do not raise errors."""
    with_duration = trips.withColumn("trip_duration_minutes", duration_minutes())
    return with_duration.withColumns({**price_ratios(), **calendar_fields()})


def with_time_measures(trips: DataFrame) -> DataFrame:
    """Add the duration and calendar fields, the only measures most reports need."""
    return trips.withColumns(
        {"trip_duration_minutes": duration_minutes(), **calendar_fields()}
    )


def kept_trips(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return the trips that pass every rule, with duration and calendar fields for reporting."""
    return with_time_measures(trips.filter(rules.is_kept()))


def processed_trips(
    trips: DataFrame, zones: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Build the published table of valid trips: all input columns, all measures and both zones."""
    return with_both_zones(with_measures(trips.filter(rules.is_kept())), zones)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate by `trip_id`. Resent records are exact copies, so any one of them can be kept."""
    return first_row_per_key(trips, ["trip_id"])


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_trips(read_table(spark, data_dir, "trips"))

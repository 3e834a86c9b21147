"""Shared model features and the train/holdout split."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, log2

from meterline.functions.clock import start_of_day
from meterline.functions.measures import PICKUP_TIME, calendar_fields
from meterline.operators.cleaning import deduplicate_trips
from meterline.operators.zones import with_both_zones

HOLDOUT_START_DATE = date(2024, 3, 11)

# Cast to long because hashes depend on integer width, which varies between monthly files.
_CODE_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "passenger_count",
    "pulocationid",
    "dolocationid",
)

# Start/stop overhead in equivalent miles. The exponent reflects that long trips use faster roads.
_OVERHEAD_MILES = 0.3
_DISTANCE_EXPONENT = 0.8


def split_by_pickup(
    clean_trips: DataFrame, held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those before `held_out_from` and the rest, each deduplicated by ID."""
    is_training = col(PICKUP_TIME) < start_of_day(held_out_from)
    return deduplicate_trips(clean_trips.filter(is_training)), deduplicate_trips(
        clean_trips.filter(~is_training)
    )


def with_location_and_time_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add features derived from the zone IDs and pickup time, which are known before the ride."""
    code_columns = [name for name in trips.columns if name.lower() in _CODE_COLUMNS]
    widened = trips.withColumns({name: col(name).cast("long") for name in code_columns})
    return with_both_zones(widened.withColumns(calendar_fields()), zones)


def group_key(label: str, columns: Sequence[str]) -> Column:
    """Return a null-safe hash key of `label` and the values of `columns`.

    This lets models store different groupings in one table with a cheap join key.
    """
    hash_args = "".join(f", {column}, {column} IS NULL" for column in columns)
    return expr(f"xxhash64('{label}'{hash_args})")


def log_scale_band(value: Column, per_doubling: int) -> Column:
    """Bin a positive value on a log scale, with `per_doubling` bins per power of two."""
    return floor(log2(value) * per_doubling)


def distance_band() -> Column:
    return log_scale_band(col("trip_distance") + _OVERHEAD_MILES, per_doubling=2)


def driving_effort() -> Column:
    """Return a proxy roughly proportional to duration. Models fit the factor per distance band."""
    return (col("trip_distance") + _OVERHEAD_MILES) ** _DISTANCE_EXPONENT

"""Apply late, corrected and voided records, keeping each trip's highest update id.

Arrival order is ignored. A *version* of a trip is its columns plus `update_id` and `is_void`; the
original has a null `update_id`. Voids are retained as tombstones so that an older update can't
restore the trip.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, lit

from meterline.operators.first_rows import first_row_per_key


def as_versions(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"update_id": lit(None).cast("long"), "is_void": lit(False)}
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate versions or updates by `trip_id`, keeping the highest `update_id`."""
    return first_row_per_key(versions, ["trip_id"], desc_nulls_last("update_id"))


def apply_updates(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of every trip in either input, using a single shuffle."""
    originals = as_versions(trips)
    return get_latest_versions(originals.unionByName(updates.select(originals.columns)))

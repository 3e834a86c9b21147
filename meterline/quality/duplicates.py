"""Detect duplicate rides, whether resent as exact copies or re-entered under a new id."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, xxhash64

from meterline.functions.measures import DROPOFF_TIME, PICKUP_TIME
from meterline.operators.keys import KeySet
from meterline.operators.zones import ROUTE_COLUMNS
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize, resolve_output_dir

# The natural key of a ride. Comparison is null-safe, and NaN equals NaN.
RIDE_KEY_COLUMNS = (
    "vendorid",
    PICKUP_TIME,
    DROPOFF_TIME,
    *ROUTE_COLUMNS,
    "trip_distance",
    "fare_amount",
)


def deduplicate_rides(trips: DataFrame) -> DataFrame:
    """Keep the record with the smallest id for each ride, and add `row_count` and `id_count`.

    Nearly every ride has a single record. Counting by a hash of the ride key identifies those while
    shuffling little data, and only the records that share a hash are compared in full.
    """
    hashed = trips.withColumn("ride_hash", xxhash64(*RIDE_KEY_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("ride_hash").count().filter("count > 1").select("ride_hash")
    )
    duplicate_keys = KeySet(
        materialize(duplicate_hashes, "shared-ride-hashes"), "ride_hash"
    )
    candidates, unique = (df.drop("ride_hash") for df in duplicate_keys.split(hashed))
    return unique.selectExpr("*", "1L AS row_count", "1L AS id_count").union(
        _merge_duplicates(candidates)
    )


def filter_duplicate_rides(rides: DataFrame) -> DataFrame:
    """Filter the output of `deduplicate_rides` to rides that had more than one record."""
    return rides.filter(col("row_count") > 1).select(
        col("trip_id").alias("kept_trip_id"),
        "row_count",
        "id_count",
        (col("row_count") - col("id_count")).alias("resent_rows"),
        "fare_amount",
    )


def duplicate_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated rides, and return those that had duplicates."""
    rides = deduplicate_rides(read_table(spark, data_dir, "trips"))
    path = posixpath.join(resolve_output_dir(spark, output_dir), "unique_rides")
    return filter_duplicate_rides(replace_table(rides, path))


def _merge_duplicates(trips: DataFrame) -> DataFrame:
    """Merge records by ride key. Both steps pre-aggregate before the shuffle to tolerate skew."""
    non_key_columns = [
        name for name in trips.columns if name.lower() not in RIDE_KEY_COLUMNS
    ]
    distinct_records = trips.groupBy(*trips.columns).agg(count("*").alias("copies"))
    rides = distinct_records.groupBy(*RIDE_KEY_COLUMNS).agg(
        min_by(struct(*non_key_columns), "trip_id").alias("first"),
        F.sum("copies").alias("row_count"),
        count("*").alias("id_count"),
    )
    return rides.select("*", "first.*").select(*trips.columns, "row_count", "id_count")

"""Trip history (SCD Type 2): every version of each trip with its validity interval.

The table can reproduce the input of any past run. An update becomes a version if it arrived before
all updates of the same trip with a higher `update_id`, and is valid until the first of those arrives.
"""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from meterline.operators.cleaning import deduplicate_trips
from meterline.operators.first_rows import first_row_per_key
from meterline.operators.keys import KeySet
from meterline.operators.running import with_following_min, with_rank
from meterline.operators.updates import as_versions
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

TRIP_HISTORY = "trip_history"
VERSION_COLUMNS = ("version_no", "update_id", "valid_from", "valid_to", "is_void")


def build_version_history(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the history with all trip columns and `VERSION_COLUMNS`.

    A null bound is open-ended, and `valid_to` is exclusive. Only trips that may have been updated
    are sorted, and a trip may have any number of updates.
    """
    candidates, unchanged = KeySet(updates, "trip_id").sift(trips)
    attribute_columns = [name for name in trips.columns if name != "trip_id"]
    unique_updates = first_row_per_key(updates, ["update_id"]).withColumns(
        {name: when(~col("is_void"), col(name)) for name in attribute_columns}
    )
    candidate_versions = (
        as_versions(deduplicate_trips(candidates))
        .unionByName(unique_updates, allowMissingColumns=True)
        .withColumn("place", coalesce("update_id", lit(-(2**63))))
    )
    order_by = ["place", "update_id"]
    intervals = with_following_min(
        candidate_versions, ["trip_id"], order_by, "received_at"
    )
    nonempty_intervals = intervals.filter("(received_at >= least_after) IS NOT TRUE")
    versions = with_rank(nonempty_intervals, ["trip_id"], order_by).withColumnsRenamed(
        {"rank": "version_no", "received_at": "valid_from", "least_after": "valid_to"}
    )
    unchanged_versions = as_versions(deduplicate_trips(unchanged)).withColumn(
        "version_no", lit(1)
    )
    history = versions.unionByName(unchanged_versions, allowMissingColumns=True)
    return history.select("trip_id", *VERSION_COLUMNS, *attribute_columns)


def trips_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the trips as of a wall-clock timestamp, excluding voided trips."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return history.filter(has_started & not_expired & ~col("is_void")).drop(
        *VERSION_COLUMNS
    )


def trip_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each trip with its validity interval."""
    trips, updates = (
        read_table(spark, data_dir, name) for name in ("trips", "trip_updates")
    )
    path = posixpath.join(resolve_output_dir(spark, output_dir), TRIP_HISTORY)
    history = replace_table(build_version_history(trips, updates), path)
    return history.select("trip_id", *VERSION_COLUMNS, *REQUIRED_TRIP_COLUMNS)

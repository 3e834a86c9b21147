"""Count the fields changed by vendor corrections, to show which ones their meters misreport."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from meterline.operators.cleaning import deduplicate_trips
from meterline.operators.keys import KeySet
from meterline.operators.updates import get_latest_versions
from meterline.sources.tables import read_table


def count_corrected_fields(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare the original and latest versions of each corrected trip, column by column.

    Return one row per original vendor and column, counting the vendor's `corrected_trips` and those
    where the column was `altered` (value to value), `filled_in` (null to value) or `blanked` (value
    to null). Trips whose latest version is void, or that exist only as updates, are excluded.
    """
    columns = [name for name in trips.columns if name != "trip_id"]
    record = struct(*columns)
    candidates = KeySet(updates, "trip_id").candidates_in(trips)
    originals = deduplicate_trips(candidates).select("trip_id", record.alias("old"))
    latest = (
        get_latest_versions(updates)
        .filter("NOT is_void")
        .select("trip_id", record.alias("new"))
    )
    return (
        originals.join(latest, "trip_id")
        .groupBy("old.vendorid")
        .agg(array(*map(_count_column_changes, columns)).alias("changes"))
        .select("vendorid", inline("changes"))
    )


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each vendor's corrections change, populate or null out each column."""
    trips = read_table(spark, data_dir, "trips")
    return count_corrected_fields(trips, read_table(spark, data_dir, "trip_updates"))


def _count_column_changes(column: str) -> Column:
    old, new = f"old.`{column}`", f"new.`{column}`"
    return struct(
        lit(column).alias("column_name"),
        expr("count(*) AS corrected_trips"),
        expr(f"count_if({old} != {new}) AS altered"),
        expr(f"count_if({old} IS NULL AND {new} IS NOT NULL) AS filled_in"),
        expr(f"count_if({old} IS NOT NULL AND {new} IS NULL) AS blanked"),
    )

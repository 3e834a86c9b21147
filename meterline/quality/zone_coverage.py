"""Check referential integrity and coverage between trips and the zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from meterline.operators.zones import ZONE_ID_COLUMN_BY_END
from meterline.sources.tables import read_table

# Borough values that mark lookup rows with no real location.
PLACEHOLDER_BOROUGHS = ("Unknown", "N/A")


def audit_zone_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return usage and status per trip end (pickup or dropoff) for each zone id in either table."""
    trip_ends = list(ZONE_ID_COLUMN_BY_END)
    zone_ids = trips.select("file_month", *ZONE_ID_COLUMN_BY_END.values()).toDF(
        "file_month", *trip_ends
    )
    usage = (
        zone_ids.unpivot("file_month", trip_ends, "trip_end", "locationid")
        .groupBy("trip_end", "locationid")
        .agg(
            count("*").alias("trip_rows"),
            F.min("file_month").alias("first_month"),
            F.max("file_month").alias("last_month"),
        )
    )
    lookup = zones.select(
        explode(lit(trip_ends)).alias("trip_end"),
        "locationid",
        "borough",
        lit(1).alias("listed"),
    )
    status = (
        when(isnull("locationid"), "null_id")
        .when(isnull("listed"), "not_in_lookup")
        .when(col("trip_rows") == 0, "unused")
        .when(col("borough").isin(*PLACEHOLDER_BOROUGHS), "placeholder")
        .otherwise("ok")
    )
    joined = usage.join(lookup, ["trip_end", "locationid"], "full").fillna(
        {"trip_rows": 0}
    )
    return joined.select(
        "trip_end",
        "locationid",
        status.alias("status"),
        "trip_rows",
        "first_month",
        "last_month",
    )


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone coverage, flagging unknown ids, null ids, placeholder zones and unused zones."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return audit_zone_coverage(trips, zones)

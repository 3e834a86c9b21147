"""Wait times between a dropoff and the next pickup in the same zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, try_divide, when

from meterline.functions.clock import DAY, HOUR
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.timeline import assign_time_blocks, trip_ends


def waits_after_dropoff(trips: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Compute the `wait` until the next strictly later pickup, per zone and second with `dropoffs`.

    The wait is null if it exceeds `max_wait` seconds. A running minimum over each zone's events in
    descending time order avoids a self-join, and dropoffs in the same second share one row.
    """
    second = col("second")
    is_pickup = col("is_pickup")
    events = (
        assign_time_blocks(trip_ends(trips), look_ahead=max_wait)
        .groupBy("locationid", "block", "at_home", second)
        .agg(
            F.max(is_pickup).alias("has_pickup"), count_if(~is_pickup).alias("dropoffs")
        )
    )
    descending_window = Window.partitionBy("locationid", "block").orderBy(second.desc())
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    wait = F.min(when(col("has_pickup"), second)).over(lookahead_window) - second
    return (
        events.withColumn("wait", when(wait <= max_wait, wait))
        .filter(col("at_home") & (col("dropoffs") > 0))
        .select("locationid", second, "dropoffs", "wait")
    )


def waits_by_zone_and_hour(trips: DataFrame, max_wait: int = HOUR) -> DataFrame:
    """Aggregate dropoffs, matches within `max_wait`, and mean and max wait by zone and hour."""
    dropoffs, wait = col("dropoffs"), col("wait")
    hour_of_day = (pmod("second", lit(DAY)) / HOUR).cast("int")
    matched_count = F.sum(when(wait.isNotNull(), dropoffs).otherwise(0))
    return (
        waits_after_dropoff(trips, max_wait)
        .groupBy(
            col("locationid").alias("dolocationid"), hour_of_day.alias("dropoff_hour")
        )
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            matched_count.alias("matched_dropoffs"),
            try_divide(F.sum(wait * dropoffs), matched_count).alias("avg_wait_seconds"),
            F.max(wait).alias("max_wait_seconds"),
        )
    )


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wait from a dropoff to the next pickup, by zone and hour of day."""
    return waits_by_zone_and_hour(read_clean_trips(spark, data_dir))

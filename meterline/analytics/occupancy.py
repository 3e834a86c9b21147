"""Concurrent trip counts, as a measure of fleet utilization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, sequence, struct

from meterline.functions.clock import DAY, floor_to, epoch_to_timestamp
from meterline.functions.measures import dropoff_second, pickup_second
from meterline.operators.cleaning import read_clean_trips


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Compute each date's peak concurrency, when it is first reached, and total trip seconds.

    A trip is active over the half-open interval [pickup, dropoff). Trips are split at midnight so
    that dates are independent. Start (+1) and end (-1) events are pre-aggregated per second, which
    limits each date's window partition to 86,401 rows.
    """
    day, second = col("day"), col("second")
    start, stop = col("start"), col("stop")
    days_spanned = sequence(floor_to(start, DAY), floor_to(stop - 1, DAY), lit(DAY))
    intervals = trips.select(
        pickup_second().alias("start"), dropoff_second().alias("stop")
    )
    deltas = intervals.withColumn("day", explode(days_spanned)).selectExpr(
        "day",
        f"stack(2, greatest(start, day), 1, least(stop, day + {DAY}), -1) AS (second, step)",
    )
    net_deltas = deltas.groupBy(day, second).agg(F.sum("step").alias("step"))
    concurrency = F.sum("step").over(Window.partitionBy(day).orderBy(second))
    return (
        net_deltas.withColumn("under_way", concurrency)
        .groupBy(day)
        .agg(
            F.max("under_way").alias("peak_trips"),
            epoch_to_timestamp(max_by(second, struct("under_way", -second))).alias(
                "peak_at"
            ),
            F.sum(col("step") * (day + DAY - second)).alias("busy_seconds"),
        )
        .withColumn("service_date", epoch_to_timestamp(day).cast("date"))
        .select("service_date", "peak_trips", "peak_at", "busy_seconds")
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent trips for each day."""
    return daily_peaks(read_clean_trips(spark, data_dir))

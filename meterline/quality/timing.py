"""Detect meter timestamp anomalies and measure the arrival delay of updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    months_between,
    signum,
    when,
)

from meterline.functions.clock import DAY, HOUR, WEEK, epoch_second, start_of_month
from meterline.functions.measures import dropoff_second, duration_seconds, pickup_date
from meterline.sources.tables import read_table

# A late record may arrive in the next month's file. A larger offset is treated as a clock error.
MAX_MONTHS_LATE = 1

# Lower bounds of the delay buckets, in seconds.
DELAY_BUCKETS = (
    0,
    HOUR,
    2 * HOUR,
    6 * HOUR,
    12 * HOUR,
    DAY,
    2 * DAY,
    WEEK,
    2 * WEEK,
    4 * WEEK,
)


def count_timestamp_anomalies(trips: DataFrame) -> DataFrame:
    """Count rows with each type of timestamp anomaly by vendor and file month. Types can overlap."""
    daily_counts = trips.groupBy(
        "vendorid",
        "file_month",
        pickup_date().alias("day"),
        signum(duration_seconds()).alias("direction"),
    ).count()
    months_late = months_between(
        start_of_month(col("file_month")), start_of_month(col("day"))
    )
    duration_sign = col("direction")
    conditions = {
        "row_count": lit(True),
        "missing_time": duration_sign.isNull(),
        "stood_still": duration_sign == 0,
        "ran_backwards": duration_sign < 0,
        "filed_late": months_late.between(1, MAX_MONTHS_LATE),
        "clock_behind": months_late > MAX_MONTHS_LATE,
        "clock_ahead": months_late < 0,
    }
    return daily_counts.groupBy("vendorid", "file_month").agg(
        *[
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ]
    )


def compute_delay_distribution(updates: DataFrame) -> DataFrame:
    """Compute the update count and cumulative share per vendor and bucket of delay after dropoff.

    This shows how long to wait before finalizing a day. Updates are counted by distinct id. Voids
    and records without a dropoff time are excluded, and negative delays are clamped to zero.
    """
    delay = greatest(epoch_second("received_at") - col("dropoff"), lit(0))
    bucket = greatest(*[when(delay >= start, start // HOUR) for start in DELAY_BUCKETS])
    with_dropoff = updates.withColumn("dropoff", dropoff_second())
    bucket_counts = (
        with_dropoff.filter(~col("is_void") & isnotnull("dropoff"))
        .groupBy("vendorid", bucket.alias("from_hours"))
        .agg(count_distinct("update_id").alias("records"))
    )
    vendor_window = Window.partitionBy("vendorid")
    cumulative, total = (
        F.sum("records").over(w)
        for w in (vendor_window.orderBy("from_hours"), vendor_window)
    )
    return bucket_counts.withColumn("share_so_far", cumulative / total)


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing times, non-positive durations and clock errors per vendor and file month."""
    return count_timestamp_anomalies(read_table(spark, data_dir, "trips"))


def update_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from dropoff to arrival for each vendor's late and corrected records."""
    return compute_delay_distribution(read_table(spark, data_dir, "trip_updates"))

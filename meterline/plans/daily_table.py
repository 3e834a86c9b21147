"""Write processed trips partitioned by pickup date to enable partition pruning."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from meterline.functions.measures import pickup_date
from meterline.operators.cleaning import processed_trips
from meterline.operators.totals import sum_columns
from meterline.sources.sinks import DEFAULT_ROWS_PER_FILE, rebalance_by, replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir


def publish_by_pickup_date(
    trips: DataFrame, path: str, max_rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Overwrite and return the table at `path`. Only large partitions get multiple files."""
    rebalanced = rebalance_by(
        trips.withColumn("pickup_date", pickup_date()), "pickup_date"
    )
    return replace_table(rebalanced, path, "pickup_date", max_rows_per_file)


def summarize_daily_partitions(stored_trips: DataFrame) -> DataFrame:
    """Summarize each partition: trips, fares, trips with either zone unmatched, and files."""
    is_unmatched = isnull("pickup_zone_id") | isnull("dropoff_zone_id")
    file_stats = stored_trips.groupBy("pickup_date", "_metadata.file_name").agg(
        count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_fare"),
        count_if(is_unmatched).alias("unmatched_trips"),
    )
    return file_stats.groupBy("pickup_date").agg(
        *sum_columns("trip_count", "total_fare", "unmatched_trips"),
        count("*").alias("data_files")
    )


def daily_partitioned_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Publish the processed trips by pickup date and summarize the written partitions."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    path = posixpath.join(resolve_output_dir(spark, output_dir), "trips_by_date")
    return summarize_daily_partitions(
        publish_by_pickup_date(processed_trips(trips, zones), path, max_rows_per_file)
    )

"""The three published statistics tables: per pickup borough, per hour and per weekend flag."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.totals import (
    aggregate_by_borough,
    to_single_partition,
    roll_up,
    aggregate_trips,
    with_means,
)
from meterline.session import run_concurrently
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

# Output columns of each table. The first is the grouping key and the second is the trip count.
STATISTICS_COLUMNS = {
    "borough_stats": (
        "pickup_borough",
        "total_trips",
        "avg_trip_distance",
        "avg_fare",
        "avg_duration",
        "total_revenue",
        "max_fare",
        "min_fare",
    ),
    "hourly_stats": ("pickup_hour", "trip_count", "avg_fare", "avg_distance"),
    "weekend_stats": (
        "is_weekend",
        "trip_count",
        "avg_fare",
        "avg_distance",
        "avg_duration",
    ),
}


def build_statistics_table(table_name: str, totals: DataFrame) -> DataFrame:
    """Build a sorted, single-partition statistics table from a small `aggregate_trips` result.

    `totals` may have a finer grain than the table, as long as its grouping includes the table's key.
    """
    group_key = STATISTICS_COLUMNS[table_name][0]
    stats = with_means(roll_up(to_single_partition(totals), group_key))
    sort_order = [asc_nulls_last(group_key)]
    if table_name == "borough_stats":
        renames = {"trip_count": "total_trips", "avg_distance": "avg_trip_distance"}
        stats = stats.withColumnsRenamed(renames)
        sort_order.insert(0, desc("total_trips"))
    return stats.select(*STATISTICS_COLUMNS[table_name]).sortWithinPartitions(
        *sort_order
    )


def publish_statistics(
    table_name: str, totals: DataFrame, output_dir: str
) -> DataFrame:
    """Write a statistics table as a single file and return the stored table."""
    return replace_table(
        build_statistics_table(table_name, totals),
        posixpath.join(output_dir, table_name),
    )


def read_statistics(spark: SparkSession, output_dir: str) -> dict[str, list[dict]]:
    """Collect the three tables in stored order, with one row per borough, hour or weekend flag."""

    def collect_rows(table_name: str) -> list[dict]:
        stats = spark.read.parquet(posixpath.join(output_dir, table_name))
        return [row.asDict() for row in stats.collect()]

    return dict(
        zip(
            STATISTICS_COLUMNS,
            run_concurrently(spark, collect_rows, STATISTICS_COLUMNS),
        )
    )


def borough_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trip count, means, revenue and min/max fare per pickup borough, busiest first."""
    totals = aggregate_by_borough(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    return publish_statistics(
        "borough_stats", totals, resolve_output_dir(spark, output_dir)
    )


def hourly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trip count, mean fare and mean distance per pickup hour of day."""
    totals = aggregate_trips(read_clean_trips(spark, data_dir), "pickup_hour")
    return publish_statistics(
        "hourly_stats", totals, resolve_output_dir(spark, output_dir)
    )


def weekend_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish trip count and mean fare, distance and duration for weekends and weekdays."""
    totals = aggregate_trips(read_clean_trips(spark, data_dir), "is_weekend")
    return publish_statistics(
        "weekend_stats", totals, resolve_output_dir(spark, output_dir)
    )

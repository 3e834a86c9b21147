"""Borough-level reports. Window functions run on pre-aggregated data, a few rows per borough."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    sort_array,
    unix_date,
    when,
)

from meterline.functions.clock import start_of_month
from meterline.functions.measures import pickup_date
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.totals import (
    aggregate_by_borough,
    roll_up,
    aggregate_trips,
    with_means,
)
from meterline.operators.zones import ROUTE_COLUMNS, with_both_zones
from meterline.sources.tables import read_table


def top_boroughs_by_pickups(
    trips: DataFrame, zones: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` boroughs by pickup count. Ties are broken by name, with nulls last."""
    sort_order = [desc("trip_count"), asc_nulls_last("pickup_borough")]
    top_totals = aggregate_by_borough(trips, zones).orderBy(*sort_order).limit(top_n)
    return top_totals.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "pickup_borough",
        col("trip_count").alias("total_trips"),
        "total_revenue",
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip counts, averages and reverse-direction counts per ordered borough pair."""
    keys = ("pickup_borough", "dropoff_borough")
    flows = with_means(
        roll_up(with_both_zones(aggregate_trips(trips, *ROUTE_COLUMNS), zones), *keys)
    )
    trip_count = col("trip_count")
    pickup_total = F.sum(trip_count).over(Window.partitionBy("pickup_borough"))
    two_way_total = F.sum(trip_count).over(Window.partitionBy(sort_array(array(*keys))))
    is_same_borough = col("pickup_borough").eqNullSafe(col("dropoff_borough"))
    return flows.select(
        *keys,
        trip_count,
        "avg_fare",
        "avg_distance",
        "avg_duration",
        (trip_count / pickup_total).alias("pickup_share"),
        when(is_same_borough, trip_count)
        .otherwise(two_way_total - trip_count)
        .alias("return_trips"),
    )


def daily_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily trip and revenue trends per borough. Range frames count missing dates as 0."""
    daily = aggregate_by_borough(
        trips.withColumn("pickup_date", pickup_date()), zones, "pickup_date"
    )
    trip_count = col("trip_count")
    day = col("pickup_date")
    date_window = Window.partitionBy("pickup_borough").orderBy(unix_date(day))
    month_to_date_window = Window.partitionBy(
        "pickup_borough", start_of_month(day)
    ).orderBy(day)
    week_ago_trips = F.sum(trip_count).over(date_window.rangeBetween(-7, -7))
    return daily.select(
        "pickup_borough",
        day,
        trip_count,
        col("total_revenue").alias("revenue"),
        (F.sum(trip_count).over(date_window.rangeBetween(-6, 0)) / 7).alias(
            "avg_trips_7d"
        ),
        coalesce(week_ago_trips, lit(0)).alias("week_ago_trips"),
        (trip_count / week_ago_trips).alias("week_ratio"),
        F.sum("total_revenue")
        .over(month_to_date_window)
        .alias("month_to_date_revenue"),
    )


def top_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three pickup boroughs with the most trips."""
    return top_boroughs_by_pickups(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips between each pickup and dropoff borough, with the reverse flow."""
    return borough_flows(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def daily_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trips per borough with 7-day, week-over-week and month-to-date metrics."""
    return daily_trend(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )

"""Route-level reports. A route is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, floor, row_number, when

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.running import with_running_totals
from meterline.operators.totals import aggregate_trips
from meterline.operators.zones import ROUTE_COLUMNS, has_route, with_both_zones
from meterline.sources.tables import read_table


def busiest_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by trips per pickup borough and weekend flag. Zone ids break ties."""
    routes = with_both_zones(
        aggregate_trips(trips.filter(has_route()), *ROUTE_COLUMNS, "is_weekend"), zones
    )
    keys = ("pickup_borough", "is_weekend")
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("trip_count"), *ROUTE_COLUMNS)
    )
    ranked = routes.withColumn("place", rank).filter(col("place") <= top_n)
    return ranked.select(
        *keys,
        "place",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "total_revenue"
    )


def route_quantiles(trips: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of each route's duration and fare.

    `percentile` would buffer all distinct values of a high-volume route in one task. Instead, this
    builds a histogram and derives the quantiles from its cumulative counts.
    """
    unpivoted = trips.filter(has_route()).selectExpr(
        *ROUTE_COLUMNS,
        "stack(2, false, trip_duration_minutes, true, fare_amount) AS (is_fare, value)"
    )
    histogram = unpivoted.groupBy(*ROUTE_COLUMNS, "is_fare", "value").agg(
        count("*").alias("trips")
    )
    cumulative = with_running_totals(
        histogram, [*ROUTE_COLUMNS, "is_fare"], ["value"], ["trips"]
    )
    is_fare = col("is_fare")
    return cumulative.groupBy(*ROUTE_COLUMNS).agg(
        F.max("trips_total").alias("trip_count"),
        _quantile(0.5, ~is_fare).alias("median_minutes"),
        _quantile(0.9, ~is_fare).alias("p90_minutes"),
        _quantile(0.5, is_fare).alias("median_fare"),
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten busiest routes per pickup borough, on weekdays and on weekends."""
    return busiest_routes(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and p90 travel time and the median fare of every route."""
    return route_quantiles(read_clean_trips(spark, data_dir))


def _quantile(probability: float, condition: Column) -> Column:
    """Build a quantile aggregate over the cumulative histogram rows that match `condition`."""
    position = 1 + probability * (col("trips_total") - 1)

    def value_at(rank: Column) -> Column:
        return F.min(when(condition & (col("trips_so_far") >= rank), col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + F.max(position - floor(position)) * (upper - lower)

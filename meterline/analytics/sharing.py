"""Ride-sharing candidates: trips with the same route, close pickup times and seats for both."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    when,
)

from meterline.functions.measures import pickup_second
from meterline.operators.cleaning import deduplicate_trips, read_clean_trips
from meterline.operators.timeline import assign_time_blocks
from meterline.operators.zones import ROUTE_COLUMNS

MAX_SECONDS_APART = 600
SEATS = 6


def count_partners(
    trips: DataFrame, max_gap_seconds: int = MAX_SECONDS_APART, seats: int = SEATS
) -> DataFrame:
    """Count `trips` and candidate `partners` per trip, by route, pickup second and party size.

    Pairs are never materialized. The number of trips within the time range that fit in the
    remaining seats is the difference of two running counts ordered by pickup time.
    """
    party_size = col("passenger_count")
    requests = trips.filter(isnotnull("pulocationid")).select(
        "trip_id", *ROUTE_COLUMNS, pickup_second().alias("second"), party_size
    )
    grouped = deduplicate_trips(requests).groupBy(*ROUTE_COLUMNS, "second", party_size)
    counts = assign_time_blocks(
        grouped.agg(count("*").alias("trips")), max_gap_seconds, max_gap_seconds
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS, "block").orderBy("second")
    upper_window = route_window.rangeBetween(Window.unboundedPreceding, max_gap_seconds)
    lower_window = route_window.rangeBetween(
        Window.unboundedPreceding, -max_gap_seconds - 1
    )

    def count_candidates(max_party_size: int) -> Column:
        eligible_count = F.sum(
            when(party_size <= max_party_size, col("trips")).otherwise(0)
        )
        return eligible_count.over(upper_window) - coalesce(
            eligible_count.over(lower_window), lit(0)
        )

    counts_by_free_seats = array(
        lit(0), *[count_candidates(n) for n in range(1, seats)]
    )
    self_match = (2 * party_size <= seats).cast("int")
    partners = get(counts_by_free_seats, (seats - party_size).cast("int")) - self_match
    partners = coalesce(when(isnotnull("dolocationid"), partners), lit(0))
    return (
        counts.withColumn("partners", partners)
        .filter("at_home")
        .drop("block", "at_home")
    )


def sharing_potential(
    trips: DataFrame, max_gap_seconds: int = MAX_SECONDS_APART, seats: int = SEATS
) -> DataFrame:
    """Count total trips, shareable trips and candidate pairs per pickup zone."""
    return (
        count_partners(trips, max_gap_seconds, seats)
        .groupBy("pulocationid")
        .agg(
            expr("sum(trips) AS trip_count"),
            expr("sum(if(partners > 0, trips, 0)) AS shareable_count"),
            expr("sum(trips * partners) div 2 AS pair_count"),
        )
        .withColumn("shareable_share", col("shareable_count") / col("trip_count"))
    )


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips from each zone could have shared a cab."""
    return sharing_potential(read_clean_trips(spark, data_dir))

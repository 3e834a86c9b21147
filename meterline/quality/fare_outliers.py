"""Detect fares that pass the fixed cleaning bounds but are outliers for their route."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from meterline.functions.money import to_cents
from meterline.operators.cleaning import deduplicate_trips, read_clean_trips
from meterline.operators.small import broadcast_if_small
from meterline.operators.zones import ROUTE_COLUMNS, has_route
from meterline.sources.workspace import materialize

MIN_ROUTE_TRIPS = 5
IQR_MULTIPLIER = 3


def compute_route_quartiles(
    fares: DataFrame, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Return the fares at ranks ceil(n/4) and ceil(3n/4) for routes with at least `min_trips` trips.

    The window runs over a route's distinct fares in cents, which the fare bound limits to 100,000.
    """
    histogram = fares.groupBy(*ROUTE_COLUMNS, "fare_cents").agg(
        count("*").alias("trips")
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("trips").over(route_window.orderBy("fare_cents")),
            "total": F.sum("trips").over(route_window),
        }
    )
    return (
        cumulative.filter(col("total") >= min_trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            expr("min(fare_cents) FILTER (WHERE 4 * so_far >= total) AS q1_cents"),
            expr("min(fare_cents) FILTER (WHERE 4 * so_far >= 3 * total) AS q3_cents"),
        )
    )


def find_fare_outliers(
    clean_trips: DataFrame, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return trips whose fare is more than `iqr_multiplier` IQRs outside their route's quartiles.

    Trips are filtered during the scan and only the outliers are then deduplicated by id, which
    avoids shuffling trips by route.
    """
    fares = clean_trips.filter(has_route()).select(
        "trip_id", *ROUTE_COLUMNS, to_cents("fare_amount").alias("fare_cents")
    )
    quartiles = materialize(
        compute_route_quartiles(deduplicate_trips(fares)), "route-quartiles"
    )
    fare = col("fare_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    margin = (q3 - q1) * iqr_multiplier
    side = when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    fares_with_quartiles = fares.join(
        broadcast_if_small(quartiles), list(ROUTE_COLUMNS)
    )
    outliers = deduplicate_trips(fares_with_quartiles.filter(side.isNotNull()))
    return outliers.select("trip_id", *ROUTE_COLUMNS, fare, q1, q3, side.alias("side"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose fare is a high or low outlier for their route."""
    return find_fare_outliers(read_clean_trips(spark, data_dir))

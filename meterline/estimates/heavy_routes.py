"""Heavy-hitter routes: those that account for a significant share of all trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.zones import ROUTE_COLUMNS, has_route
from meterline.sources.workspace import materialize


def heavy_hitter_routes(
    clean_trips: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return routes that account for at least `1 / share_denominator` of the trips with a route.

    Each task pre-aggregates its routes before the shuffle. With a few hundred zones, the partial
    counts are no larger than a frequency sketch would be, so the counts are computed exactly.
    """
    counts = (
        clean_trips.filter(has_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("estimated_trips"))
    )
    counts = materialize(counts, "route-counts")
    total = counts.agg(F.sum("estimated_trips")).first()[0] or 0
    heavy_hitters = counts.filter(col("estimated_trips") * share_denominator >= total)
    return heavy_hitters.withColumn("total_trips", lit(total).cast("long"))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of the trips with a route."""
    return heavy_hitter_routes(read_clean_trips(spark, data_dir))

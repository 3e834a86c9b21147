"""Approximate quantiles per borough, in one pass and without sorting the trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from meterline.functions.measures import MEASURE_COLUMNS
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.zones import with_zone
from meterline.sources.tables import read_table

PERCENTAGES = (50, 90, 99)
RANK_ERROR = 0.001

# Merging summaries from many tasks can exceed their nominal error, so request higher accuracy.
_SAFETY_FACTOR = 4


def borough_quantiles(
    clean_trips: DataFrame,
    zones: DataFrame,
    percentiles: Sequence[int] = PERCENTAGES,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return approximate quantiles, with one row per borough, measure and percentile.

    Each value occurs in the data, and its rank differs from the requested rank by at most
    `rank_error` times the borough's trip count.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = round(_SAFETY_FACTOR / rank_error)
    quantile_aggs = [
        percentile_approx(column, probabilities, accuracy).alias(measure)
        for measure, column in MEASURE_COLUMNS.items()
    ]
    by_borough = with_zone(clean_trips, zones, "pickup").groupBy("pickup_borough")
    per_measure = by_borough.agg(
        count("*").alias("trip_count"), *quantile_aggs
    ).unpivot(
        ["pickup_borough", "trip_count"], list(MEASURE_COLUMNS), "measure", "quantiles"
    )
    quantile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    exploded = per_measure.select(
        "*", explode(quantile_map).alias("pct", "quantile_value")
    )
    return exploded.select(
        "pickup_borough", "measure", "pct", "trip_count", "quantile_value"
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and upper quantiles of fare, distance and duration per borough."""
    return borough_quantiles(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )

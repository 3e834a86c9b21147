"""Estimate the meter tariff from trip data: base fare, price per mile and price per minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, expr, var_pop, when

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.zones import with_zone
from meterline.sources.tables import read_table

STANDARD_RATE_CODE = 1
MIN_TRIPS = 30

# Relative tolerances below which a variance or determinant is treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    clean_trips: DataFrame, zones: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Regress fare on miles and minutes per pickup borough, using standard-rate trips.

    With two predictors, least squares has a closed form in the means and covariances, so one
    aggregation fits all boroughs. The fit is null if a predictor is constant or both are collinear.
    """
    standard_trips = with_zone(
        clean_trips.filter(col("ratecodeid") == STANDARD_RATE_CODE), zones, "pickup"
    )
    fare = "fare_amount"
    miles = "trip_distance"
    minutes = "trip_duration_minutes"
    moments = standard_trips.groupBy("pickup_borough").agg(
        count("*").alias("trip_count"),
        avg(fare).alias("mean_fare"),
        avg(miles).alias("mean_miles"),
        avg(minutes).alias("mean_minutes"),
        var_pop(fare).alias("var_fare"),
        var_pop(miles).alias("var_miles"),
        var_pop(minutes).alias("var_minutes"),
        covar_pop(miles, minutes).alias("miles_minutes"),
        covar_pop(miles, fare).alias("miles_fare"),
        covar_pop(minutes, fare).alias("minutes_fare"),
    )
    determinant = expr("var_miles * var_minutes - miles_minutes * miles_minutes")
    is_full_rank = (
        (col("var_miles") > _VARIANCE_TOLERANCE * col("mean_miles") ** 2)
        & (col("var_minutes") > _VARIANCE_TOLERANCE * col("mean_minutes") ** 2)
        & (
            determinant
            > _COLLINEARITY_TOLERANCE * col("var_miles") * col("var_minutes")
        )
    )
    divisor = when(is_full_rank, determinant)
    slopes = moments.filter(col("trip_count") >= min_trips).withColumns(
        {
            "per_mile": expr("miles_fare * var_minutes - minutes_fare * miles_minutes")
            / divisor,
            "per_minute": expr("minutes_fare * var_miles - miles_fare * miles_minutes")
            / divisor,
        }
    )
    return slopes.selectExpr(
        "pickup_borough",
        "trip_count",
        "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(abs(var_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted standard-rate tariff and its RMSE for each pickup borough."""
    return fit_tariffs(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )

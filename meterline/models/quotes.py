"""Upfront fare and trip duration prediction.

Both models are fitted on a log scale, which keeps predictions positive and dampens outliers.
"""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expm1, expr, log, log1p

from meterline.models.features import (
    HOLDOUT_START_DATE,
    distance_band,
    driving_effort,
    split_by_pickup,
    with_location_and_time_features,
)
from meterline.models.nested_means import NestedMeans
from meterline.operators.cleaning import read_clean_trips
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir

FARE_LEVELS = (
    ["pickup_borough", "dropoff_borough"],
    ["pulocationid"],
    ["dolocationid"],
    ["part_of_day"],
)
DURATION_LEVELS = (
    ["pickup_hour"],
    ["distance_band"],
    ["is_weekend"],
    ["pickup_borough"],
    ["dropoff_borough"],
)


def fit_fare_model(clean_trips: DataFrame, zones: DataFrame, path: str) -> None:
    train_df = _fare_features(clean_trips, zones).withColumn(
        "target", log1p("fare_amount")
    )
    NestedMeans(path, FARE_LEVELS).fit(train_df)


def predict_fares(requests: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add `predicted_fare` to `requests`, which must have zone IDs and a pickup time."""
    scored = NestedMeans(path, FARE_LEVELS).predict(_fare_features(requests, zones))
    return scored.select(*requests.columns, expm1("estimate").alias("predicted_fare"))


def fit_duration_model(clean_trips: DataFrame, zones: DataFrame, path: str) -> None:
    log_pace = log(col("trip_duration_minutes") / col("effort"))
    train_df = _duration_features(clean_trips, zones).withColumn("target", log_pace)
    NestedMeans(path, DURATION_LEVELS).fit(train_df)


def predict_durations(requests: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Add `predicted_minutes` to `requests`, which must have distance, zone IDs and pickup time."""
    scored = NestedMeans(path, DURATION_LEVELS).predict(
        _duration_features(requests, zones)
    )
    minutes = exp("estimate") * col("effort")
    return scored.select(*requests.columns, minutes.alias("predicted_minutes"))


def upfront_fare_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit and save a fare model on trips before `held_out_from`, then score the holdout set."""
    train_df, holdout_df = split_by_pickup(
        read_clean_trips(spark, data_dir), held_out_from
    )
    zones = read_table(spark, data_dir, "zones")
    path = posixpath.join(resolve_output_dir(spark, output_dir), "fare_model")
    fit_fare_model(train_df, zones, path)
    return predict_fares(holdout_df, zones, path).select(
        "trip_id", "fare_amount", "predicted_fare"
    )


def duration_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Fit and save a duration model on trips before `held_out_from`, then score the holdout set."""
    train_df, holdout_df = split_by_pickup(
        read_clean_trips(spark, data_dir), held_out_from
    )
    zones = read_table(spark, data_dir, "zones")
    path = posixpath.join(resolve_output_dir(spark, output_dir), "duration_model")
    fit_duration_model(train_df, zones, path)
    scored = predict_durations(holdout_df, zones, path)
    return scored.select("trip_id", "trip_duration_minutes", "predicted_minutes")


def _fare_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_location_and_time_features(trips, zones).withColumn(
        "part_of_day", expr("pickup_hour div 4")
    )


def _duration_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_location_and_time_features(trips, zones).withColumns(
        {"distance_band": distance_band(), "effort": driving_effort()}
    )

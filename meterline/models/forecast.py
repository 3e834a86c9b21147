"""Forecast a week of hourly pickups per zone from the preceding weeks.

The baseline for a zone and hour is the citywide volume for that day of the week, times the hour's
citywide share of a weekday or weekend day, times the zone's share of all trips. It is then adjusted
for the zone's own daily seasonality, with shrinkage for low-volume zones.

Outlier days, such as festivals or bursts of resent records, are poor predictors of the next week.
Their trips are downweighted to cap the day's volume at that of a normal busy day.
"""

import statistics
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    when,
)

from meterline.functions.clock import DAY, HOUR, WEEK, floor_to, epoch_to_timestamp
from meterline.functions.measures import PICKUP_TIME, calendar_fields, pickup_second
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.zones import filter_known_zones
from meterline.sources.tables import create_inline_table, read_table
from meterline.sources.workspace import materialize

FORECAST_START_DATE = date(2024, 3, 25)
HISTORY_WEEKS = 12

# Cap on a day's weighted volume, as a multiple of the median daily volume.
_MAX_DAILY_VOLUME_RATIO = 1.5
# Additive smoothing applied to every total so that no forecast is zero.
_SMOOTHING_TRIPS = 0.5
# Expected trip count at which zone and citywide seasonality get equal weight.
_SEASONALITY_PRIOR_TRIPS = 8


def forecast_week(
    clean_trips: DataFrame,
    zones: DataFrame,
    first_day: date,
    history_weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Return actual and predicted pickups per zone and hour for the week starting on `first_day`.

    Trips are aggregated once by zone and hour. Window functions run on a zone by 168-hour grid.
    """
    start = (first_day - date(1970, 1, 1)).days * DAY
    hourly_counts = _hourly_pickups(
        clean_trips, zones, start - history_weeks * WEEK, start + WEEK
    )
    daily_history = dict(
        hourly_counts.filter(col("day") < start).groupBy("day").sum("trips").collect()
    )
    grid = _weekly_grid(
        hourly_counts, zones, start, _day_weights(daily_history)
    ).withColumns(
        {
            "city_hour": _sum_over("past_trips", "is_weekend", "pickup_hour")
            + _SMOOTHING_TRIPS,
            "city_day": _sum_over("past_trips", "day") + _SMOOTHING_TRIPS,
        }
    )
    hour_share = col("city_hour") / _sum_over("city_hour", "locationid", "day")
    city_trips = _sum_over("city_day", "locationid") / 24
    zone_share = (_sum_over("past_trips", "locationid") + _SMOOTHING_TRIPS) / city_trips
    baseline_trips = col("city_day") * hour_share * zone_share
    baseline = grid.repartition("locationid").withColumn(
        "typical_trips", baseline_trips
    )

    observed, expected = (
        _sum_over(column, "locationid", "is_weekend", "pickup_hour")
        + _SEASONALITY_PRIOR_TRIPS
        for column in ("past_trips", "typical_trips")
    )
    history_start = min(daily_history, default=start - history_weeks * WEEK)
    weeks_observed = greatest(floor((col("day") - history_start) / WEEK), lit(1))
    predicted = col("typical_trips") / weeks_observed * observed / expected
    return baseline.select(
        "locationid", "hour_start", "actual_trips", predicted.alias("predicted_trips")
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast a week of hourly pickups per zone from earlier trips, with actuals to compare."""
    zones = read_table(spark, data_dir, "zones")
    return forecast_week(read_clean_trips(spark, data_dir), zones, first_day)


def _hourly_pickups(
    clean_trips: DataFrame, zones: DataFrame, start: int, end: int
) -> DataFrame:
    zone = col("pulocationid").alias("locationid")
    start_ts, end_ts = (
        epoch_to_timestamp(lit(second).cast("long")) for second in (start, end)
    )
    period_trips = clean_trips.filter(
        (col(PICKUP_TIME) >= start_ts) & (col(PICKUP_TIME) < end_ts)
    )
    pickups = period_trips.select(zone, floor_to(pickup_second(), HOUR).alias("hour"))
    counts = pickups.groupBy("locationid", "hour").agg(count("*").alias("trips"))
    materialized = materialize(
        filter_known_zones(counts, zones, "locationid"), "hourly-pickups"
    )
    return materialized.withColumn("day", floor_to(col("hour"), DAY))


def _day_weights(trips_by_day: Mapping[int, int]) -> dict[int, float]:
    volume_cap = _MAX_DAILY_VOLUME_RATIO * statistics.median(
        trips_by_day.values() or [0]
    )
    return {
        day: min(1.0, volume_cap / trip_count)
        for day, trip_count in trips_by_day.items()
    }


def _weekly_grid(
    hourly_counts: DataFrame,
    zones: DataFrame,
    start: int,
    day_weights: Mapping[int, float],
) -> DataFrame:
    """Build a dense zone-hour grid of actual trips and weighted history by hour of the week."""
    hour = col("hour")
    weights = create_inline_table(
        hourly_counts.sparkSession, day_weights.items(), "day long, weight double"
    )
    counts = (
        hourly_counts.join(weights, "day", "left")
        .groupBy("locationid", (start + pmod(hour - start, lit(WEEK))).alias("hour"))
        .agg(
            expr("sum(trips * weight) AS past_trips"),
            F.sum(when(hour >= start, col("trips"))).alias("actual_trips"),
        )
    )
    forecast_hours = expr(f"sequence({start}L, {start + WEEK - HOUR}L, {HOUR})")
    return (
        zones.select("locationid", explode(forecast_hours).alias("hour"))
        .join(counts, ["locationid", "hour"], "left")
        .fillna(0, ["past_trips", "actual_trips"])
        .withColumns(
            {"hour_start": epoch_to_timestamp(hour), "day": floor_to(hour, DAY)}
        )
        .withColumns(calendar_fields("hour_start"))
    )


def _sum_over(column: str, *partition_keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_keys))

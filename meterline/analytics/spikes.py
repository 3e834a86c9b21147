"""Detect spikes in a zone's hourly pickups relative to the same hour in previous weeks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from meterline.functions.clock import DAY, HOUR, WEEK, floor_to, epoch_to_timestamp
from meterline.functions.measures import pickup_second
from meterline.operators.cleaning import read_clean_trips
from meterline.sources.workspace import materialize


def detect_demand_spikes(
    trips: DataFrame, weeks: int = 4, min_score: float = 3
) -> DataFrame:
    """Return the zone-hours where (trips - expected) / sqrt(expected + 1) is at least `min_score`.

    An hour is eligible only if the city has trips on the same weekday of all `weeks` prior weeks.
    Otherwise the start of the data, or an outage, would make normal demand look like a spike.
    """
    hour, day = col("hour"), col("day")
    grouped = trips.groupBy(
        "pulocationid", floor_to(pickup_second(), HOUR).alias("hour")
    )
    hourly_counts = materialize(
        grouped.agg(count("*").alias("trip_count")), "hourly-pickups"
    )
    hourly_counts = hourly_counts.withColumn("day", floor_to(hour, DAY))

    later_same_weekdays = sequence(day + WEEK, day + weeks * WEEK, lit(WEEK))
    coverage = (
        hourly_counts.select(day)
        .distinct()
        .select(explode(later_same_weekdays).alias("day"))
    )
    eligible_days = coverage.groupBy(day).count().filter(col("count") == weeks)

    hour_of_week_window = Window.partitionBy(
        "pulocationid", pmod(hour, lit(WEEK))
    ).orderBy(hour)
    baseline_total = F.sum("trip_count").over(
        hour_of_week_window.rangeBetween(-weeks * WEEK, -WEEK)
    )
    return (
        hourly_counts.filter(isnotnull("pulocationid"))
        .withColumn("expected", coalesce(baseline_total, lit(0)) / weeks)
        .withColumn("score", expr("(trip_count - expected) / sqrt(expected + 1)"))
        .filter(col("score") >= min_score)
        .join(eligible_days, "day", "left_semi")
        .withColumn("hour_start", epoch_to_timestamp(hour))
        .select("pulocationid", "hour_start", "trip_count", "expected", "score")
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours in which a zone's pickups far exceeded its trailing four-week baseline."""
    return detect_demand_spikes(read_clean_trips(spark, data_dir))

"""Small monitoring tables, overwritten atomically from streaming state after each micro-batch.

The grouping keys are boroughs, hours, vendors and days, so state doesn't grow with trip volume.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.measures import pickup_date
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import kept_trips
from meterline.operators.totals import roll_up, aggregate_trips, with_means
from meterline.operators.zones import with_zone
from meterline.session import temporary_settings
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir
from meterline.streaming.arrivals import run_available_now, replay_trips
from meterline.streaming.batches import Transform, checkpointed_writer

RUNNING_STATS = "running_stats"
QUALITY_ALERTS = "quality_alerts"

# Alert when a vendor has at least this many rows in a day and exceeds this reject rate.
ALERT_MIN_ROWS = 5
ALERT_REJECT_RATE = 0.5

# Start the writers with these settings. Each batch commits state files for every shuffle partition,
# so a cluster's usual thousands of partitions would cost far more than these small aggregations.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def running_stats_writer(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Maintain running statistics by borough, hour and weekend flag from a single aggregation."""
    enriched = with_zone(kept_trips(trips, rules), zones, "pickup")
    totals = aggregate_trips(enriched, "pickup_borough", "pickup_hour", "is_weekend")
    return _snapshot_writer(totals, _aggregate_by_dimension, output_dir, RUNNING_STATS)


def quality_alerts_writer(
    trips: DataFrame, output_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Maintain each vendor's daily reject rate. Late rows can raise or clear an alert."""
    counts = trips.groupBy("vendorid", pickup_date().alias("pickup_date")).agg(
        count("*").alias("row_count"),
        count_if(~rules.is_kept().eqNullSafe(True)).alias("rejected_rows"),
    )
    return _snapshot_writer(counts, _with_alert, output_dir, QUALITY_ALERTS)


def read_running_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    return VersionedTable(spark, posixpath.join(output_dir, RUNNING_STATS)).read()


def read_quality_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return VersionedTable(spark, posixpath.join(output_dir, QUALITY_ALERTS)).read()


def stream_running_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trips, and return the latest borough, hourly and weekend statistics."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = replay_trips(
        spark, data_dir, output_dir, RUNNING_STATS, REQUIRED_TRIP_COLUMNS
    )
    writer = running_stats_writer(
        trips, read_table(spark, data_dir, "zones"), output_dir
    )
    run_available_now(writer, temporary_settings(spark, SMALL_STATE_SETTINGS))
    return read_running_stats(spark, output_dir)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the trips, and return the reject rate and alert flag per vendor and day."""
    output_dir = resolve_output_dir(spark, output_dir)
    columns = ["vendorid", *REQUIRED_TRIP_COLUMNS]
    trips = replay_trips(spark, data_dir, output_dir, QUALITY_ALERTS, columns)
    writer = quality_alerts_writer(trips, output_dir)
    run_available_now(writer, temporary_settings(spark, SMALL_STATE_SETTINGS))
    return read_quality_alerts(spark, output_dir)


def _snapshot_writer(
    aggregation: DataFrame, transform: Transform, output_dir: str, name: str
) -> DataStreamWriter:
    table = VersionedTable(aggregation.sparkSession, posixpath.join(output_dir, name))
    writer = checkpointed_writer(aggregation, output_dir, name).outputMode("complete")
    return writer.foreachBatch(lambda snapshot, _: table.replace(transform(snapshot)))


def _aggregate_by_dimension(totals: DataFrame) -> DataFrame:
    unpivoted = totals.selectExpr(
        "*",
        "stack(3, 'borough', pickup_borough, 'hour', string(pickup_hour),"
        " 'weekend', string(is_weekend)) AS (dimension, group_value)",
    )
    return with_means(roll_up(unpivoted, "dimension", "group_value")).select(
        "dimension",
        "group_value",
        "trip_count",
        "avg_fare",
        "avg_distance",
        "avg_duration",
        "total_revenue",
        "max_fare",
        "min_fare",
    )


def _with_alert(counts: DataFrame) -> DataFrame:
    reject_rate = col("rejected_rows") / col("row_count")
    should_alert = (col("row_count") >= ALERT_MIN_ROWS) & (
        reject_rate > ALERT_REJECT_RATE
    )
    return counts.withColumns({"reject_rate": reject_rate, "alert": should_alert})

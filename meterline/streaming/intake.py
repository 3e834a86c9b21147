"""Streaming ingestion of trip files."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import MEASURE_COLUMNS, processed_trips
from meterline.operators.zones import ZONE_NAME_COLUMNS
from meterline.sources.id_ranges import ID_RANGE
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.tables import read_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir
from meterline.streaming.arrivals import run_available_now, replay_trips
from meterline.streaming.batches import append_unseen, checkpointed_writer

PROCESSED_TRIPS = "live_processed_trips"
UNIQUE_TRIPS = "unique_trips"


def processed_trips_writer(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Append valid trips in the batch job's schema. The file sink ensures exactly-once writes."""
    writer = checkpointed_writer(
        processed_trips(trips, zones, rules), output_dir, PROCESSED_TRIPS
    )
    return writer.format("parquet").option(
        "path", posixpath.join(output_dir, PROCESSED_TRIPS)
    )


def unique_trips_writer(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append raw trips deduplicated by `trip_id`, no matter how late a duplicate arrives."""
    table = _open_unique_trips(trips.sparkSession, output_dir)
    writer = checkpointed_writer(trips, output_dir, UNIQUE_TRIPS)
    return writer.foreachBatch(lambda batch, _: append_unseen(batch, table, "trip_id"))


def read_unique_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    return _open_unique_trips(spark, output_dir).read().drop(ID_RANGE)


def stream_processed_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich the trips as a stream, and return their stored measures and zones."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = replay_trips(spark, data_dir, output_dir, PROCESSED_TRIPS)
    run_available_now(
        processed_trips_writer(trips, read_table(spark, data_dir, "zones"), output_dir)
    )
    processed_trips = spark.read.parquet(posixpath.join(output_dir, PROCESSED_TRIPS))
    return processed_trips.select("trip_id", *MEASURE_COLUMNS, *ZONE_NAME_COLUMNS)


def stream_resend_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the trip stream by `trip_id`, and return the stored trips."""
    output_dir = resolve_output_dir(spark, output_dir)
    trips = replay_trips(spark, data_dir, output_dir, UNIQUE_TRIPS)
    run_available_now(unique_trips_writer(trips, output_dir))
    unique_trips = read_unique_trips(spark, output_dir)
    return unique_trips.select("trip_id", *REQUIRED_TRIP_COLUMNS, "file_month")


def _open_unique_trips(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(output_dir, UNIQUE_TRIPS), ID_RANGE)

"""Batch ETL: clean trips, enrich them with measures and zones, and publish them with statistics.

Trips are never shuffled. One pass writes them, and a second scans just six columns to compute the
row counts and all three statistics tables. Both passes read the raw trips, so a later audit that
reconciles the tables compares two independent results.
"""

import logging
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import processed_trips, with_time_measures
from meterline.operators.totals import to_single_partition, aggregate_trips
from meterline.operators.zones import count_unique_zones, with_zone
from meterline.plans.statistics import STATISTICS_COLUMNS, build_statistics_table
from meterline.session import run_concurrently
from meterline.sources.lease import exclusive_use
from meterline.sources.sinks import replace_table, replace_tables
from meterline.sources.tables import read_trips, read_zones, table_path
from meterline.sources.workspace import cached, resolve_output_dir

log = logging.getLogger(__name__)

PROCESSED_TRIPS = "processed_trips"
PREVIEW_ROWS = 5
PREVIEW_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "trip_duration_minutes",
    "fare_per_mile",
    "pickup_hour",
    "is_weekend",
)


@dataclass(frozen=True)
class EtlReport:
    trips_loaded: int
    zones_loaded: int
    valid_trips: int
    kept_trips: int
    preview: list[dict]


def log_table_written(table_name: str) -> None:
    log.info("wrote %s", table_name)


def run_etl(
    spark: SparkSession,
    trips_path: str,
    zones_path: str,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
    on_table_written: Callable[[str], None] = log_table_written,
) -> EtlReport:
    """Run the ETL on Parquet trips and a zone lookup (Parquet, or a `.csv` file with a header)."""
    trips = read_trips(spark, trips_path)
    zones = read_zones(spark, zones_path)
    return publish_trips(trips, zones, output_dir, rules, on_table_written)


def publish_trips(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str,
    rules: TripRules = DEFAULT_RULES,
    on_table_written: Callable[[str], None] = log_table_written,
) -> EtlReport:
    """Overwrite the four tables in `output_dir`. Any error, even in the callback, aborts the run.

    Nothing is written unless the zone ids are unique. The caller must hold the directory's lease.
    """
    zones_loaded = count_unique_zones(zones)
    processed = processed_trips(trips, zones, rules)
    write_trips = partial(
        replace_table, processed, posixpath.join(output_dir, PROCESSED_TRIPS)
    )

    with cached(_aggregate_by_outcome(trips, zones, rules)) as totals:
        actions = write_trips, _row_counts(totals).first
        stored_trips, counts = run_concurrently(trips.sparkSession, call, actions)
        on_table_written(PROCESSED_TRIPS)
        clean_totals = totals.filter("is_kept")
        replace_tables(
            output_dir,
            **{n: build_statistics_table(n, clean_totals) for n in STATISTICS_COLUMNS}
        )
    for name in STATISTICS_COLUMNS:
        on_table_written(name)

    preview = [
        row.asDict() for row in stored_trips.select(*PREVIEW_COLUMNS).take(PREVIEW_ROWS)
    ]
    report = EtlReport(zones_loaded=zones_loaded, preview=preview, **counts.asDict())
    log.info("finished: %s", report)
    return report


def trip_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full batch job and read back the processed trips."""
    output_dir = resolve_output_dir(spark, output_dir)
    with exclusive_use(spark, output_dir):
        run_etl(
            spark,
            table_path(data_dir, "trips"),
            table_path(data_dir, "zones"),
            output_dir,
        )
    return spark.read.parquet(posixpath.join(output_dir, PROCESSED_TRIPS))


def _aggregate_by_outcome(
    trips: DataFrame, zones: DataFrame, rules: TripRules
) -> DataFrame:
    """Aggregate all trips by their cleaning flags and the statistics tables' grouping keys."""
    flags = {"is_valid": rules.is_valid(), "is_kept": rules.is_kept()}
    flagged_trips = with_zone(with_time_measures(trips), zones, "pickup").withColumns(
        flags
    )
    group_keys = [columns[0] for columns in STATISTICS_COLUMNS.values()]
    return to_single_partition(aggregate_trips(flagged_trips, *flags, *group_keys))


def _row_counts(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "coalesce(sum(trip_count), 0) AS trips_loaded",
        "coalesce(sum(trip_count) FILTER (WHERE is_valid), 0) AS valid_trips",
        "coalesce(sum(trip_count) FILTER (WHERE is_kept), 0) AS kept_trips",
    )

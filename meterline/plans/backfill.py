"""Backfill monthly files into one processed table in resumable batches.

A month is added to the load log only after its rows are written. If the job stops in between, the
month is reloaded. Reloads are idempotent because they overwrite the month's partition.
"""

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    max_by,
)

from meterline.errors import InputError
from meterline.functions.clock import date_literal, start_of_month
from meterline.functions.measures import pickup_date
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import processed_trips
from meterline.sources.sinks import append_rows, replace_partitions
from meterline.sources.tables import create_inline_table, read_or_empty, read_table
from meterline.sources.workspace import resolve_output_dir

MONTHS_PER_STEP = 12
_LOAD_SCHEMA = "file_month date, rows_read long"


class Backfill:
    """Populates the `trips_by_month` table and logs each load in its sibling `finished_loads`."""

    def __init__(
        self,
        trips: DataFrame,
        zones: DataFrame,
        output_dir: str,
        rules: TripRules = DEFAULT_RULES,
    ):
        self.table_path = posixpath.join(output_dir, "trips_by_month")
        self.loads_path = posixpath.join(output_dir, "finished_loads")
        self._spark = trips.sparkSession
        self._trips = trips
        self._processed = processed_trips(trips, zones, rules)

    def pending_months(self) -> list[date]:
        """Return the input months missing from the load log, oldest first."""
        loaded_months = self._finished_loads().select("file_month").distinct().collect()
        return sorted(
            self._rows_of_month.keys() - {row.file_month for row in loaded_months}
        )

    def resume(self, stop_after: int | None = None) -> list[date]:
        """Load the pending months, or only the oldest `stop_after` of them, and return them."""
        months = self.pending_months()[:stop_after]
        for start in range(0, len(months), MONTHS_PER_STEP):
            self.load(months[start : start + MONTHS_PER_STEP])
        return months

    def load(self, months: Sequence[date]) -> None:
        """Load or reload the given months in one pass, leaving other partitions untouched.

        The input files are already split by month, so no shuffle is needed.
        """
        if missing_months := [
            str(month) for month in months if month not in self._rows_of_month
        ]:
            raise InputError(f"the input has no rows for {', '.join(missing_months)}")
        batch = self._processed.filter(
            col("file_month").isin(*map(date_literal, months))
        )
        replace_partitions(batch, self.table_path, "file_month", map(str, months))

        log_rows = [(month, self._rows_of_month[month]) for month in months]
        log_df = create_inline_table(self._spark, log_rows, _LOAD_SCHEMA).coalesce(1)
        append_rows(
            log_df.withColumn("finished_at", current_timestamp()), self.loads_path
        )

    def status(self) -> DataFrame:
        """Return one row per loaded month with its load log and current table metrics."""
        loads_by_month = self._finished_loads().groupBy("file_month")
        load_stats = loads_by_month.agg(
            max_by("rows_read", "finished_at").alias("rows_read"),
            count("*").cast("int").alias("times_loaded"),
        )
        is_outside_month = start_of_month(pickup_date()) != start_of_month(
            col("file_month")
        )
        table = read_or_empty(self._spark, self.table_path, self._processed.schema)
        table_stats = table.groupBy("file_month").agg(
            count("*").alias("rows_stored"),
            F.sum("fare_amount").alias("total_fare"),
            count_if(is_outside_month).alias("outside_month"),
            count_if(isnull("pickup_zone_id")).alias("no_pickup_zone"),
        )
        joined = load_stats.join(table_stats, "file_month", "left").fillna(0)
        return joined.select(
            "file_month", "rows_read", *table_stats.columns[1:], "times_loaded"
        )

    @cached_property
    def _rows_of_month(self) -> dict[date, int]:
        return dict(self._trips.groupBy("file_month").count().collect())

    def _finished_loads(self) -> DataFrame:
        return read_or_empty(
            self._spark, self.loads_path, f"{_LOAD_SCHEMA}, finished_at timestamp"
        )


def monthly_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the oldest month as a trial, resume with the others, then reload the trial month."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    backfill = Backfill(trips, zones, resolve_output_dir(spark, output_dir))
    trial_months = backfill.resume(stop_after=1)
    backfill.resume()
    if trial_months:
        backfill.load(trial_months)
    return backfill.status()

"""Scheduler entry point for the batch job: validate inputs, run, audit, summarise and retry.

A run is stateless and overwrites all four tables, so a retry or the next run repairs any partial
output left by an interrupted run.
"""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, date, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterline.functions.clock import date_literal
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.plans.etl import EtlReport, log_table_written, publish_trips
from meterline.plans.input_checks import batch_job_inputs, require_inputs
from meterline.plans.output_checks import audit_outputs, summarize_files
from meterline.plans.statistics import read_statistics
from meterline.sources.lease import exclusive_use
from meterline.sources.tables import (
    create_inline_table,
    missing_columns,
    read_trips,
    read_zones,
    table_path,
)
from meterline.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

RETRIES = 2
RETRY_DELAY_SECONDS = 120


@dataclass(frozen=True)
class TableSummary:
    table_name: str
    row_count: int
    trips_covered: int
    verified: bool
    data_files: int
    total_bytes: int


@dataclass(frozen=True)
class RunReport:
    run_id: str
    execution_date: date
    finished_at: datetime
    counts: EtlReport
    tables: list[TableSummary]
    statistics: dict[str, list[dict]]

    def as_text(self) -> str:
        """Format the run metadata, counts, table summaries and statistics as readable text."""
        counts = asdict(self.counts)
        sections = {
            "preview": counts.pop("preview"),
            "counts": [counts],
            **self.statistics,
            "tables": [asdict(table) for table in self.tables],
        }
        lines = [
            f"run {self.run_id} for {self.execution_date}, finished at {self.finished_at}"
        ]
        for title, rows in sections.items():
            lines += [
                "",
                title,
                pd.DataFrame(rows).to_string(index=False) if rows else "no rows",
            ]
        return "\n".join(lines)


@dataclass(frozen=True)
class ScheduledJob:
    """The batch job configured with fixed paths. `on_table_written` can notify downstream jobs."""

    trips_path: str
    zones_path: str
    output_dir: str
    rules: TripRules = DEFAULT_RULES
    on_table_written: Callable[[str], None] = log_table_written

    def run(
        self,
        spark: SparkSession,
        run_id: str | None = None,
        retries: int = RETRIES,
        retry_delay: float = RETRY_DELAY_SECONDS,
        execution_date: date | None = None,
    ) -> RunReport:
        """Try the job up to `1 + retries` times, and raise the last error if all attempts fail.

        If `execution_date` is set, trips with a later `file_month` are excluded so that a past run
        can be reproduced. Otherwise, all trips are included and the date defaults to today.
        """
        run_id = run_id or uuid.uuid4().hex
        for attempt in range(1, retries + 1):
            try:
                return self._attempt(spark, run_id, execution_date)
            except Exception as error:
                log.warning("run %s failed on attempt %d: %r", run_id, attempt, error)
                time.sleep(retry_delay)
        return self._attempt(spark, run_id, execution_date)

    def _attempt(
        self, spark: SparkSession, run_id: str, execution_date: date | None
    ) -> RunReport:
        require_inputs(spark, batch_job_inputs(self.trips_path, self.zones_path))
        trips = read_trips(spark, self.trips_path)
        zones = read_zones(spark, self.zones_path)
        if execution_date and not missing_columns(trips, ["file_month"]):
            trips = trips.where(col("file_month") <= date_literal(execution_date))
        with exclusive_use(spark, self.output_dir):
            counts = publish_trips(
                trips, zones, self.output_dir, self.rules, self.on_table_written
            )
            audits = audit_outputs(
                spark, self.output_dir, counts.kept_trips, strict=True
            )
            file_stats = {
                name: sizes
                for name, *sizes in summarize_files(spark, self.output_dir).collect()
            }
            statistics = read_statistics(spark, self.output_dir)
        tables = [
            TableSummary(
                audit.table_name,
                audit.row_count,
                audit.trips_covered,
                audit.status == "ok",
                *file_stats[audit.table_name],
            )
            for audit in audits
        ]
        now = datetime.now(UTC)
        report = RunReport(
            run_id, execution_date or now.date(), now, counts, tables, statistics
        )
        log.info("run %s finished at %s: %s", run_id, report.finished_at, tables)
        return report


def scheduled_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the scheduled job once and return the row, trip, file and byte counts of each table."""
    input_paths = (table_path(data_dir, "trips"), table_path(data_dir, "zones"))
    report = ScheduledJob(*input_paths, resolve_output_dir(spark, output_dir)).run(
        spark, retry_delay=0
    )
    return create_inline_table(
        spark,
        map(astuple, report.tables),
        "table_name string, row_count long, trips_covered long, verified boolean, "
        "data_files long, total_bytes long",
    )

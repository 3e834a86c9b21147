"""Track each scheduled run's statistics by execution date and compare consecutive runs."""

import posixpath
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from meterline.functions.clock import date_literal
from meterline.plans.scheduled import RunReport, ScheduledJob
from meterline.plans.statistics import STATISTICS_COLUMNS
from meterline.sources.tables import create_inline_table, read_table, table_path
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import resolve_output_dir

_GROUP_KEYS = ["execution_date", "table_name", "group_value"]
_METRICS_SCHEMA = "table_name string, group_value string, trip_count long, avg_fare double, avg_distance double"


class RunHistory:
    """Run metrics table in the batch job's output directory, partitioned by execution date."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._table = VersionedTable(
            spark, posixpath.join(output_dir, "run_history"), _GROUP_KEYS[0]
        )

    def record(self, report: RunReport) -> None:
        """Write a run's statistics, overwriting the partition for its execution date."""
        rows = [
            _to_metrics_row(name, row)
            for name, table in report.statistics.items()
            for row in table
        ]
        run_date = report.execution_date
        metrics = create_inline_table(self._spark, rows, _METRICS_SCHEMA).coalesce(1)
        dated_metrics = metrics.select(
            date_literal(run_date).alias("execution_date"), "*"
        )
        dates = sorted({*self._table.notes.get("dates", ()), str(run_date)})
        self._table.replace(dated_metrics, {str(run_date)}, notes={"dates": dates})

    def read(self) -> DataFrame:
        """Return metrics per run and group, with `trips_change` and `previous_avg_fare` added."""
        if self._table.exists:
            history = self._table.read()
            dates = self._table.notes["dates"]
        else:
            history = create_inline_table(
                self._spark, [], f"execution_date date, {_METRICS_SCHEMA}"
            )
            dates = []
        date_pairs = create_inline_table(
            self._spark, zip(dates, dates[1:]), "earlier string, later string"
        )
        previous = history.join(
            date_pairs, expr("execution_date = date(earlier)")
        ).selectExpr(
            "date(later) AS execution_date",
            "table_name",
            "group_value",
            "trip_count AS previous_count",
            "avg_fare AS previous_avg_fare",
        )
        previous = previous.select(
            struct(*_GROUP_KEYS).alias("group"), *previous.columns[len(_GROUP_KEYS) :]
        )
        return history.join(
            previous, struct(*_GROUP_KEYS) == col("group"), "left"
        ).selectExpr(
            *history.columns,
            "trip_count - coalesce(previous_count, 0) AS trips_change",
            "previous_avg_fare",
        )


def run_summary_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    show: Callable[[str], None] = print,
) -> DataFrame:
    """Run the batch job as of each file month's end, rerun the last, and return the history."""
    output_dir = resolve_output_dir(spark, output_dir)
    input_paths = table_path(data_dir, "trips"), table_path(data_dir, "zones")
    job = ScheduledJob(*input_paths, output_dir)
    history = RunHistory(spark, output_dir)
    month_ends = read_table(spark, data_dir, "trips").selectExpr(
        "string(last_day(file_month))"
    )
    run_dates = sorted(
        date.fromisoformat(run_date) for (run_date,) in month_ends.distinct().collect()
    )
    for run_date in run_dates + run_dates[-1:]:
        report = job.run(spark, retry_delay=0, execution_date=run_date)
        history.record(report)
        show(report.as_text())
    return history.read()


def _to_metrics_row(table_name: str, row: dict) -> tuple:
    group, trip_count = (row[column] for column in STATISTICS_COLUMNS[table_name][:2])
    distance = row.get("avg_distance", row.get("avg_trip_distance"))
    return (
        table_name,
        None if group is None else str(group),
        trip_count,
        row["avg_fare"],
        distance,
    )

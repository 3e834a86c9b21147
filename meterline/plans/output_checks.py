"""Audit the batch job's output directory using only the data stored in it."""

import logging
import posixpath
from dataclasses import astuple, dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, split

from meterline.errors import OutputError
from meterline.operators.cleaning import MEASURE_COLUMNS
from meterline.operators.zones import ZONE_NAME_COLUMNS
from meterline.plans.etl import PROCESSED_TRIPS
from meterline.plans.statistics import STATISTICS_COLUMNS
from meterline.session import run_concurrently
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.tables import (
    create_inline_table,
    missing_columns,
    read_if_present,
)

log = logging.getLogger(__name__)

OUTPUT_COLUMNS = {
    PROCESSED_TRIPS: (*REQUIRED_TRIP_COLUMNS, *MEASURE_COLUMNS, *ZONE_NAME_COLUMNS),
    **STATISTICS_COLUMNS,
}


@dataclass(frozen=True)
class TableAudit:
    """Audit result. `status` precedence: missing, unreadable, bad_schema, totals_differ, ok."""

    table_name: str
    status: str
    row_count: int | None = None
    trips_covered: int | None = None


def audit_outputs(
    spark: SparkSession,
    output_dir: str,
    expected_trips: int | None = None,
    strict: bool = False,
) -> list[TableAudit]:
    """Audit all four tables. In strict mode, raise `OutputError` afterwards if any failed.

    Each table must reconcile to `expected_trips`, which defaults to the processed trips' row count.
    """
    audits = run_concurrently(
        spark, partial(_audit_table, spark, output_dir), OUTPUT_COLUMNS
    )
    if expected_trips is None:
        expected_trips = audits[0].trips_covered
    audits = [
        (
            replace(audit, status="totals_differ")
            if audit.status == "ok" and audit.trips_covered != expected_trips
            else audit
        )
        for audit in audits
    ]
    errors = [
        f"{audit.table_name}: {audit.status}"
        for audit in audits
        if audit.status != "ok"
    ]
    if strict and errors:
        raise OutputError(f"{output_dir} failed verification ({'; '.join(errors)})")
    return audits


def build_audit_report(
    spark: SparkSession, output_dir: str, strict: bool = False
) -> DataFrame:
    """Return the results of `audit_outputs` as a DataFrame."""
    rows = [astuple(audit) for audit in audit_outputs(spark, output_dir, strict=strict)]
    schema = "table_name string, status string, row_count long, trips_covered long"
    return create_inline_table(spark, rows, schema)


def summarize_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the Parquet file count and total bytes per table, without reading file contents."""
    table_dirs = [posixpath.join(output_dir, name) for name in OUTPUT_COLUMNS]
    files = spark.read.load(table_dirs, format="binaryFile", pathGlobFilter="*.parquet")
    table_name = element_at(split("path", "/"), -2).alias("table_name")
    return files.groupBy(table_name).agg(
        count("*").alias("data_files"), F.sum("length").alias("total_bytes")
    )


def _audit_table(spark: SparkSession, output_dir: str, name: str) -> TableAudit:
    try:
        df = read_if_present(spark, posixpath.join(output_dir, name))
        if df is None:
            return TableAudit(name, "missing")
        status = "bad_schema" if missing_columns(df, OUTPUT_COLUMNS[name]) else "ok"
        return TableAudit(name, status, *_count_rows_and_trips(df, name))
    except (Py4JJavaError, PySparkException):
        log.warning("could not read %s in %s", name, output_dir, exc_info=True)
        return TableAudit(name, "unreadable")


def _count_rows_and_trips(df: DataFrame, name: str) -> tuple[int, int | None]:
    if name == PROCESSED_TRIPS:
        row_count = df.count()
        return row_count, row_count
    count_column = STATISTICS_COLUMNS[name][1]
    if missing_columns(df, [count_column]):
        return df.count(), None
    row_count, trip_count = df.agg(
        count("*"), F.sum(col(count_column).try_cast("long"))
    ).first()
    return row_count, trip_count or 0

"""Ingest published monthly trip files into the table that all other jobs read.

The files have no record id or month column. Their schemas also drift: column name casing and
numeric types vary by month, and older files lack the newer charge columns. Spark can't merge these
schemas, so each month is read separately and aligned to the target schema. Records that would need
a lossy cast, such as one with 6.5 passengers, are quarantined.
"""

import logging
import posixpath
import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    isnan,
    lit,
    size,
    when,
    year,
)
from pyspark.sql.types import NumericType, StructField

from meterline.errors import InputError
from meterline.functions.clock import date_literal
from meterline.operators.small import broadcast_if_small
from meterline.session import run_concurrently
from meterline.sources.files import Location
from meterline.sources.schemas import TRIP_SCHEMA
from meterline.sources.sinks import replace_partitions
from meterline.sources.tables import (
    missing_columns,
    read_or_empty,
    read_trips,
    table_path,
)
from meterline.sources.workspace import materialize

log = logging.getLogger(__name__)

UNREADABLE_TRIPS = "unreadable_trips"

# A trip id is the file's month (yyyymm) followed by a record number with this many digits.
# More digits would overflow 64 bits for the largest years a file name can contain.
RECORD_NUMBER_DIGITS = 12

_MONTHLY_FILE = re.compile(r"(?![._]).*?([0-9]{4})-(0[1-9]|1[0-2])\.parquet")
_PUBLISHED_FIELDS = [
    field for field in TRIP_SCHEMA if field.name not in ("trip_id", "file_month")
]


def find_monthly_files(spark: SparkSession, source_dir: str) -> dict[str, date]:
    """Map each file or subdirectory path with a suffix like `2024-01.parquet` to its month."""
    matches = filter(
        None, map(_MONTHLY_FILE.fullmatch, Location(spark, source_dir).names())
    )
    return {
        posixpath.join(source_dir, m[0]): date(int(m[1]), int(m[2]), 1) for m in matches
    }


def import_monthly_files(
    spark: SparkSession, source_dir: str, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the monthly files in `source_dir` into the `trips` table in `data_dir` and return it.

    Only the imported months' partitions are overwritten. Ids derive from a record's position in
    its month's files, so reimporting the same files produces the same ids.

    Records that can't be cast losslessly are quarantined in `unreadable_trips`, with their
    `file_path` and the raw invalid values in `misfits`. If `strict`, raise `InputError` instead.
    """
    month_by_path = find_monthly_files(spark, source_dir)
    if not month_by_path:
        raise InputError(f"no files named like trips_2024-01.parquet in {source_dir}")

    def read_month(path: str) -> DataFrame:
        return _align_schema(read_trips(spark, path), month_by_path[path])

    records = reduce(
        DataFrame.union, run_concurrently(spark, read_month, month_by_path)
    )
    records = _with_trip_id(records)
    months = [str(month) for month in month_by_path.values()]
    is_valid = size("misfits") == 0
    quarantine = records.filter(~is_valid).select(
        *TRIP_SCHEMA.names, "file_path", "misfits"
    )
    quarantine = materialize(quarantine, "unreadable-trips")
    _report_unreadable_records(quarantine, strict)
    replace_partitions(
        quarantine, table_path(data_dir, UNREADABLE_TRIPS), "file_month", months
    )
    path = table_path(data_dir, "trips")
    replace_partitions(
        records.filter(is_valid).select(TRIP_SCHEMA.names), path, "file_month", months
    )
    return read_or_empty(spark, path, TRIP_SCHEMA)


def _report_unreadable_records(quarantine: DataFrame, strict: bool) -> None:
    count, first = quarantine.selectExpr(
        "count(*)", "min((trip_id, file_path, misfits))"
    ).first()
    if count:
        example = f"{', '.join(first.misfits)} in {first.file_path}"
        message = f"{count} records have values that their columns can't hold, such as {example}"
        if strict:
            raise InputError(message)
        log.warning(message)


def _align_schema(raw_trips: DataFrame, month: date) -> DataFrame:
    missing = missing_columns(raw_trips, [field.name for field in _PUBLISHED_FIELDS])
    cast_columns = [
        (lit(None) if field.name in missing else col(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in _PUBLISHED_FIELDS
    ]
    errors = [
        _describe_lossy_cast(raw_trips, f)
        for f in _PUBLISHED_FIELDS
        if f.name not in missing
    ]
    invalid_values = array_compact(array(*errors)).alias("misfits")
    lineage = (
        date_literal(month).alias("file_month"),
        "_metadata.file_path",
        "_metadata.row_index",
    )
    return raw_trips.select(*cast_columns, invalid_values, *lineage)


def _describe_lossy_cast(raw_trips: DataFrame, field: StructField) -> Column:
    """Return `column=value` if the cast is lossy, otherwise null. NaN is treated as missing."""
    source_type = raw_trips.select(field.name).schema[0].dataType
    value = col(field.name)
    cast_value = value.try_cast(field.dataType)
    is_lossy = cast_value.isNull()
    if isinstance(source_type, NumericType):
        is_lossy = ~isnan(value) & ~cast_value.try_cast(source_type).eqNullSafe(value)
    description = concat(lit(f"{field.name}="), value.cast("string"))
    return when(is_lossy & lit(source_type != field.dataType), description)


def _with_trip_id(records: DataFrame) -> DataFrame:
    """Assign trip ids from cumulative file row counts, without shuffling the records."""
    file_counts = records.groupBy("file_month", "file_path").agg(
        F.count("*").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("file_month").orderBy("file_path")
    )
    year_month = (year("file_month") * 100 + F.month("file_month")).cast("long")
    first_id = year_month * 10**RECORD_NUMBER_DIGITS + running_total - col("size")
    offsets = materialize(
        file_counts.select("file_path", first_id.alias("first_id")), "file-starts"
    )
    joined = records.join(broadcast_if_small(offsets), "file_path")
    return joined.withColumn("trip_id", col("first_id") + col("row_index"))

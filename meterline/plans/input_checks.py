"""Validate inputs before processing starts and report all errors together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from meterline.errors import InputError
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS, REQUIRED_ZONE_COLUMNS
from meterline.sources.tables import read_if_present, table_path

# Trip tables checked by default. The last doesn't exist and shows how a missing input is reported.
TRIP_TABLES = ("trips", "outer_trips", "absent")


@dataclass(frozen=True)
class ExpectedInput:
    """An input table and the expected type family of each required column."""

    name: str
    path: str
    columns: Mapping[str, type]


def batch_job_inputs(trips_path: str, zones_path: str) -> list[ExpectedInput]:
    return [
        ExpectedInput("trips", trips_path, REQUIRED_TRIP_COLUMNS),
        ExpectedInput("zones", zones_path, REQUIRED_ZONE_COLUMNS),
    ]


def require_inputs(spark: SparkSession, inputs: Sequence[ExpectedInput]) -> None:
    """Raise a single `InputError` listing any validation errors. Only schemas are read."""
    errors = []
    for expected in inputs:
        df = read_if_present(spark, expected.path)
        if df is None:
            errors.append(f"{expected.name}: missing_input at {expected.path}")
            continue
        for column, status in _check_columns(df, expected).items():
            if status != "ok":
                errors.append(f"{expected.name}.{column}: {status}")
    if errors:
        raise InputError("; ".join(errors))


def check_inputs(
    spark: SparkSession, inputs: Sequence[ExpectedInput], strict: bool = False
) -> DataFrame:
    """Return one row per input and required column, with its status, row count and null count.

    In strict mode, raise `InputError` if any check fails.
    """
    if strict:
        require_inputs(spark, inputs)
    return reduce(
        DataFrame.unionByName,
        (_build_input_report(spark, expected) for expected in inputs),
    )


def input_check(
    spark: SparkSession, data_dir: str, trip_tables: Sequence[str] = TRIP_TABLES
) -> DataFrame:
    """Validate each trip table and the zone lookup against the batch job's required columns."""
    required = dict.fromkeys(trip_tables, REQUIRED_TRIP_COLUMNS)
    required["zones"] = REQUIRED_ZONE_COLUMNS
    inputs = [
        ExpectedInput(name, table_path(data_dir, name), required[name])
        for name in required
    ]
    return check_inputs(spark, inputs)


def _check_columns(df: DataFrame, expected: ExpectedInput) -> dict[str, str]:
    actual_types = {field.name.lower(): field.dataType for field in df.schema}

    def check_column(column: str, family: type) -> str:
        if column not in actual_types:
            return "missing_column"
        return "ok" if isinstance(actual_types[column], family) else "wrong_type"

    return {
        column: check_column(column, family)
        for column, family in expected.columns.items()
    }


def _build_input_report(spark: SparkSession, expected: ExpectedInput) -> DataFrame:
    null_long = lit(None).cast("long")
    df = read_if_present(spark, expected.path)
    if df is None:
        statuses = dict.fromkeys(expected.columns, "missing_input")
        counts = spark.range(0, 1, numPartitions=1).select(null_long.alias("row_count"))
    else:
        statuses = _check_columns(df, expected)
        valid_columns = [
            column for column, status in statuses.items() if status == "ok"
        ]
        null_counts = [
            count_if(isnull(column)).alias(column) for column in valid_columns
        ]
        counts = df.agg(count("*").alias("row_count"), *null_counts)
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(status).alias("status"),
            "row_count",
            (col(column) if status == "ok" else null_long).alias("null_count"),
        )
        for column, status in statuses.items()
    ]
    return counts.select(
        lit(expected.name).alias("input_name"), inline(array(*results))
    )

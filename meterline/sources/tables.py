"""Readers for trips, the zone lookup and the tables in a data directory."""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from meterline.errors import InputError
from meterline.sources.files import Location
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS, REQUIRED_ZONE_COLUMNS

# Enough for more than 250 years of daily partitions.
MAX_PARTITIONS = 100_000

_CSV_SUFFIXES = (".csv", ".csv.gz")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's `<name>.parquet` file or directory in `data_dir`."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table or CSV lookup with its own schema. Return None if there is no data."""
    if not Location(spark, path).has_matches():
        return None
    try:
        if path.lower().rstrip("/").endswith(_CSV_SUFFIXES):
            return _read_lookup_csv(spark, path)
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it hasn't been written yet."""
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths)


def partition_names(df: DataFrame, column: str) -> set[str]:
    """Return the distinct integer or date partition values, as Spark formats them in paths."""
    values_df = df.select(column).distinct().select(col(column).cast("string"))
    rows = values_df.orderBy(column).take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise InputError(
            f"{column} has more than {MAX_PARTITIONS} values, too many for folders"
        )
    return {value or _NULL_PARTITION for (value,) in rows}


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read trips from Parquet, checking for the seven required columns. Others pass through."""
    return _read_with_required_columns(spark, path, REQUIRED_TRIP_COLUMNS)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet or from a CSV file with a header."""
    return _read_with_required_columns(spark, path, REQUIRED_ZONE_COLUMNS)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from `df`, ignoring its columns' case as Spark does."""
    present = {name.lower() for name in df.columns}
    return [name for name in required if name not in present]


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the plan, avoiding Python workers."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def _read_with_required_columns(
    spark: SparkSession, path: str, required: Iterable[str]
) -> DataFrame:
    df = read_if_present(spark, path)
    if df is None:
        raise InputError(f"no data at {path}")
    if missing := missing_columns(df, required):
        raise InputError(f"{path} lacks the columns {', '.join(missing)}")
    return df


def _read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header. Only the ID is cast, so a zone named `007` stays a string."""
    lookup = spark.read.csv(path, header=True, escape='"', mode="FAILFAST")
    if missing_columns(lookup, ["locationid"]):
        return lookup
    return lookup.withColumn("locationid", col("locationid").try_cast("long"))

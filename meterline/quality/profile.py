"""Profile the numeric columns in each raw monthly file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from meterline.functions.money import is_finite
from meterline.sources.schemas import CHARGE_COLUMNS
from meterline.sources.tables import read_table

PROFILED_COLUMNS = ("passenger_count", "trip_distance", *CHARGE_COLUMNS, "total_amount")

# Scaling by a power of two preserves precision and keeps sums of extreme values from overflowing.
_SUM_SCALE = 2.0**-64


def profile_columns(
    trips: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute statistics per file month and column. Null, NaN and infinite values count as missing.

    All statistics, including the exact distinct count, are derived from a single value histogram.
    """
    value, row_count = col("value"), col("rows")

    def count_rows_where(condition):
        return F.sum(when(condition, row_count).otherwise(0))

    scaled_mean = try_divide(
        F.sum(value * _SUM_SCALE * row_count), count_rows_where(value.isNotNull())
    )
    histogram = _value_histogram(trips, columns)
    return histogram.groupBy("file_month", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        count_rows_where(value.isNull()).alias("missing_count"),
        count_rows_where(value == 0).alias("zero_count"),
        count_rows_where(value < 0).alias("negative_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (scaled_mean / _SUM_SCALE).alias("mean_value"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, zero, negative and distinct counts, min, max and mean by month and column."""
    return profile_columns(read_table(spark, data_dir, "trips"))


def _value_histogram(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per month, column position and value, then map the positions to column names."""
    values = array(
        *[expr(f"coalesce(double(`{name}`), double('NaN'))") for name in columns]
    )
    unpivoted = trips.select(
        "file_month", posexplode(values).alias("position", "value")
    )
    return (
        unpivoted.groupBy(unpivoted.columns)
        .agg(count("*").alias("rows"))
        .withColumn("column_name", lit(list(columns))[col("position")])
        .withColumn("value", when(is_finite("value"), col("value")))
    )

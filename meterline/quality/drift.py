"""Distribution drift in fare, distance and duration between consecutive monthly files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lag, when

from meterline.functions.measures import MEASURE_COLUMNS
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.running import with_running_totals
from meterline.sources.workspace import materialize

_COMPARISON_KEYS = ("file_month", "measure", "previous_month")


def measure_drift(clean_trips: DataFrame) -> DataFrame:
    """Compare each file month with the nearest earlier one that has trips.

    `ks_distance` is the exact two-sample Kolmogorov-Smirnov statistic: the maximum absolute
    difference between the two months' empirical CDFs, evaluated at every value in either month.
    """
    histogram = materialize(_value_histogram(clean_trips), "measure-histogram")
    is_current = col("month") == col("file_month")
    paired_counts = (
        histogram.join(_pair_consecutive_months(histogram), ["measure", "month"])
        .groupBy(*_COMPARISON_KEYS, "value")
        .agg(
            F.sum(when(is_current, col("trips")).otherwise(0)).alias("now"),
            F.sum(when(~is_current, col("trips")).otherwise(0)).alias("before"),
        )
    )
    cumulative = with_running_totals(
        paired_counts, _COMPARISON_KEYS, ["value"], ["now", "before"]
    )
    return cumulative.groupBy(*_COMPARISON_KEYS).agg(
        expr("sum(now) AS trip_count"),
        expr("sum(value * now) / sum(now) AS mean_value"),
        expr("sum(value * before) / sum(before) AS previous_mean"),
        expr(
            "max(abs(now_so_far / now_total - before_so_far / before_total)) AS ks_distance"
        ),
    )


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's means and Kolmogorov-Smirnov distance for consecutive monthly files."""
    return measure_drift(read_clean_trips(spark, data_dir))


def _value_histogram(clean_trips: DataFrame) -> DataFrame:
    measures = list(MEASURE_COLUMNS)
    values = clean_trips.select("file_month", *MEASURE_COLUMNS.values()).toDF(
        "month", *measures
    )
    unpivoted = values.unpivot("month", measures, "measure", "value")
    return unpivoted.groupBy("month", "measure", "value").agg(count("*").alias("trips"))


def _pair_consecutive_months(histogram: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive months, one with each as the `month` join key."""
    months = histogram.select("measure", col("month").alias("file_month")).distinct()
    previous_month = lag("file_month").over(
        Window.partitionBy("measure").orderBy("file_month")
    )
    pairs = months.withColumn("previous_month", previous_month).dropna()
    return pairs.withColumn("month", explode(array("file_month", "previous_month")))

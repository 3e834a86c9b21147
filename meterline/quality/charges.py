"""Reconcile each trip's total amount with the sum of its charges."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from meterline.functions.money import to_cents
from meterline.sources.schemas import CHARGE_COLUMNS
from meterline.sources.tables import read_table

MAX_CHECKED_AMOUNT = 1e9


def with_charge_gap(trips: DataFrame) -> DataFrame:
    """Add `gap_cents`, the total minus the sum of the charges, treating null charges as 0.

    It is null if the total is null, or if any amount is NaN or beyond +/-`MAX_CHECKED_AMOUNT`.
    """
    max_abs_amount = greatest(*map(F.abs, ["total_amount", *CHARGE_COLUMNS]))
    charges_cents = reduce(
        add, (to_cents(f"coalesce({name}, 0)") for name in CHARGE_COLUMNS)
    )
    gap = to_cents("total_amount") - charges_cents
    return trips.withColumn(
        "gap_cents", when(max_abs_amount <= MAX_CHECKED_AMOUNT, gap)
    )


def reconcile_charges(trips: DataFrame) -> DataFrame:
    """Aggregate the count and size of charge discrepancies by vendor and file month."""
    gap = col("gap_cents")
    return (
        with_charge_gap(trips)
        .groupBy("vendorid", "file_month")
        .agg(
            count("*").alias("row_count"),
            count_if(gap.isNull()).alias("unchecked_rows"),
            count_if(gap > 0).alias("over_rows"),
            count_if(gap < 0).alias("under_rows"),
            F.sum(gap).alias("net_gap_cents"),
            F.max(F.abs(gap)).alias("max_gap_cents"),
        )
        .fillna(0, ["net_gap_cents", "max_gap_cents"])
    )


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their charges, per vendor and monthly file."""
    return reconcile_charges(read_table(spark, data_dir, "trips"))

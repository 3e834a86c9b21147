"""Quarantine rows that fail the cleaning rules and report their rejection reasons."""

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from meterline.functions.rules import DEFAULT_RULES, RULE_COLUMNS, TripRules
from meterline.sources.sinks import replace_tables
from meterline.sources.tables import read_table
from meterline.sources.workspace import resolve_output_dir


def find_rejected_trips(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that fail any rule, with all columns plus `first_reason` and `reasons`."""
    failed_rules = [when(failed, name) for name, failed in rules.failures().items()]
    return trips.filter(~rules.is_kept().eqNullSafe(True)).withColumns(
        {
            "first_reason": coalesce(*failed_rules),
            "reasons": concat_ws(",", *failed_rules),
        }
    )


def quarantine_rejects(
    trips: DataFrame, output_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Split the input into the tables `clean_trips` and `quarantine`, and return the latter."""
    valid_trips = trips.filter(rules.is_kept())
    rejected_trips = find_rejected_trips(trips, rules)
    _, quarantine = replace_tables(
        output_dir, clean_trips=valid_trips, quarantine=rejected_trips
    )
    return quarantine


def count_rule_failures(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count failures per vendor and rule. `sole_failures` counts rows that fail only that rule.

    Counts are aggregated in wide format and then unpivoted, to avoid exploding the trip rows.
    """
    flagged = trips.withColumns(
        {f"fails_{name}": failed for name, failed in rules.failures().items()}
    )
    failed_rule_count = reduce(
        add, (col(f"fails_{name}").cast("int") for name in RULE_COLUMNS)
    )
    counts = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(f"fails_{name}").alias("rows_failed"),
            count_if(reduce(or_, map(isnull, columns))).alias("rows_null"),
            count_if(col(f"fails_{name}") & (failed_rule_count == 1)).alias(
                "sole_failures"
            ),
        )
        for name, columns in RULE_COLUMNS.items()
    ]
    return (
        flagged.groupBy("vendorid")
        .agg(array(*counts).alias("rules"))
        .select("vendorid", inline("rules"))
        .withColumn("failure_rate", col("rows_failed") / col("rows_checked"))
    )


def reject_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected trips and return each one with the rules it fails."""
    trips = read_table(spark, data_dir, "trips")
    quarantine = quarantine_rejects(trips, resolve_output_dir(spark, output_dir))
    return quarantine.select("trip_id", "file_month", "first_reason", "reasons")


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows that fail each cleaning rule, per meter vendor."""
    return count_rule_failures(read_table(spark, data_dir, "trips"))

"""Sensitivity of the published metrics to each cleaning bound."""

from collections.abc import Sequence
from dataclasses import fields
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from meterline.functions.rules import RULE_BOUND_FIELDS, DEFAULT_RULES, TripRules
from meterline.sources.tables import read_table

SCALE_FACTORS = (0.5, 0.75, 1.0, 1.5, 2.0)


def sweep_bounds(
    trips: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    factors: Sequence[float] = SCALE_FACTORS,
) -> DataFrame:
    """Compute the trips and revenue retained when each upper bound is scaled with the others fixed.

    A single pass aggregates the rows by the smallest factor at which they pass each rule. Every
    scenario is then computed from those totals.
    """
    scaled_rules = {
        factor: _scale_rules(rules, factor) for factor in sorted({1.0, *factors})
    }
    min_factors = [
        _min_passing_factor(rule, scaled_rules).alias(rule)
        for rule in RULE_BOUND_FIELDS
    ]
    totals = trips.groupBy(*min_factors).agg(
        count("*").alias("trips"), F.sum("fare_amount").alias("fares")
    )

    def aggregate_scenario(rule: str, factor: float) -> Column:
        other_rules_pass = [
            col(other) <= 1 for other in RULE_BOUND_FIELDS if other != rule
        ]
        is_kept = reduce(and_, other_rules_pass, col(rule) <= factor)
        return struct(
            lit(rule).alias("rule_name"),
            lit(float(factor)).alias("factor"),
            lit(float(getattr(scaled_rules[factor], RULE_BOUND_FIELDS[rule]))).alias(
                "bound"
            ),
            F.sum(when(is_kept, col("trips"))).alias("kept_trips"),
            F.sum(when(is_kept, col("fares"))).alias("revenue"),
        )

    scenarios = array(
        *[
            aggregate_scenario(rule, factor)
            for rule in RULE_BOUND_FIELDS
            for factor in scaled_rules
        ]
    )
    return totals.agg(scenarios.alias("outcomes")).select(inline("outcomes")).fillna(0)


def rule_bound_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue retained with each cleaning bound at 0.5x to 2x its default."""
    return sweep_bounds(read_table(spark, data_dir, "trips"))


def _scale_rules(rules: TripRules, factor: float) -> TripRules:
    return TripRules(
        *[field.type(getattr(rules, field.name) * factor) for field in fields(rules)]
    )


def _min_passing_factor(rule: str, scaled_rules: dict[float, TripRules]) -> Column:
    """Return the smallest factor at which a row passes the rule, or null if it always fails."""
    return coalesce(
        *[
            when(~rules.failures()[rule], factor)
            for factor, rules in scaled_rules.items()
        ]
    )

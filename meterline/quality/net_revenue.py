"""Reconcile published revenue with net revenue.

Cleaning validates each record independently. It keeps resent duplicates and rides re-entered under
another id, and it drops refunds but keeps the original charges. All three overstate revenue.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, least

from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.totals import sum_columns
from meterline.operators.zones import with_zone
from meterline.quality.duplicates import RIDE_KEY_COLUMNS
from meterline.quality.refunds import MATCH_COLUMNS
from meterline.sources.tables import read_table


def aggregate_charged_rides(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows, ids, `rides` and `refunded` rides of valid charges per refund match key.

    A refund shares its key (vendor, times, zones and amount) with its candidate charges, so it
    falls into the same group and no join is needed. Rides within a group differ in distance. Each
    refund reverses at most one of them.
    """
    fare = col("fare_amount")
    is_refund = reduce(and_, map(isnotnull, MATCH_COLUMNS), fare < 0)
    records = trips.withColumn("amount", F.abs(fare)).filter(
        rules.is_kept() | is_refund
    )
    ride_keys = [*dict.fromkeys([*MATCH_COLUMNS, *RIDE_KEY_COLUMNS])]
    rides = records.groupBy(ride_keys).agg(
        count("*").alias("row_count"), count_distinct("trip_id").alias("id_count")
    )
    match_groups = rides.groupBy(MATCH_COLUMNS).agg(
        expr("sum(row_count) FILTER (WHERE fare_amount > 0) AS row_count"),
        expr("sum(id_count) FILTER (WHERE fare_amount > 0) AS id_count"),
        expr("count_if(fare_amount > 0) AS rides"),
        expr("sum(if(fare_amount < 0, id_count, 0)) AS refunds"),
    )
    return match_groups.filter("rides > 0").withColumn(
        "refunded", least("refunds", "rides")
    )


def build_revenue_bridge(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute published revenue, the three deductions and net revenue per pickup borough."""
    per_zone = rides.groupBy("pulocationid").agg(
        expr("sum(amount * row_count) AS published_revenue"),
        expr("sum(amount * (row_count - id_count)) AS resent_revenue"),
        expr("sum(amount * (id_count - rides)) AS reentered_revenue"),
        expr("sum(amount * refunded) AS refunded_revenue"),
        expr("sum(amount * (rides - refunded)) AS net_revenue"),
        expr("sum(rides - refunded) AS net_trips"),
    )
    enriched = with_zone(per_zone, zones, "pickup")
    return enriched.groupBy("pickup_borough").agg(*sum_columns(*per_zone.columns[1:]))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough's published revenue net of resent, re-entered and refunded rides."""
    rides = aggregate_charged_rides(read_table(spark, data_dir, "trips"))
    return build_revenue_bridge(rides, read_table(spark, data_dir, "zones"))

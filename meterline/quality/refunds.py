"""Match refunds to their original charges.

Cleaning drops a refund for its negative fare but keeps the charge, which then overstates revenue.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when, xxhash64

from meterline.functions.measures import DROPOFF_TIME, PICKUP_TIME
from meterline.functions.money import is_finite
from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import deduplicate_trips
from meterline.operators.keys import KeySet
from meterline.operators.running import with_rank
from meterline.operators.zones import ROUTE_COLUMNS
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize

# A refund matches a charge when all of these columns are equal and non-null.
MATCH_COLUMNS = ["vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE_COLUMNS, "amount"]


def match_refunds(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per refund, with its matching charge if one is available.

    Within each match key, the nth refund by id is paired with the nth charge. Ranking both sides
    avoids comparing every refund with every charge.
    """
    fare = col("fare_amount")
    is_refund = col("is_refund")
    records = (
        trips.filter(is_finite("fare_amount") & (fare != 0))
        .withColumns(
            {
                "amount": F.abs(fare),
                "is_refund": fare < 0,
                "is_kept": rules.is_kept().eqNullSafe(True),
            }
        )
        .select("trip_id", *MATCH_COLUMNS, "is_refund", "is_kept")
        .withColumn("match_hash", xxhash64(*MATCH_COLUMNS))
    )
    refunds = materialize(records.filter(is_refund), "refunds")
    # The hash only prefilters the charges. The final match compares the actual column values.
    eligible_charges = records.filter(~is_refund).dropna(subset=MATCH_COLUMNS)
    candidate_charges = KeySet(refunds, "match_hash").matches_in(eligible_charges)

    refunds_and_charges = deduplicate_trips(refunds.unionByName(candidate_charges))
    pairs = with_rank(
        refunds_and_charges, [*MATCH_COLUMNS, "is_refund"], ["trip_id"]
    ).groupBy(*MATCH_COLUMNS, "rank")
    return (
        pairs.agg(
            F.max(when(is_refund, col("trip_id"))).alias("refund_trip_id"),
            F.max(when(~is_refund, col("trip_id"))).alias("charge_trip_id"),
            F.max(when(~is_refund, col("is_kept"))).alias("charge_is_kept"),
        )
        .filter(isnotnull("refund_trip_id"))
        .withColumnRenamed("amount", "refund_amount")
        .select("refund_trip_id", "refund_amount", "charge_trip_id", "charge_is_kept")
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each refund, its original charge, and whether that charge still counts as revenue."""
    return match_refunds(read_table(spark, data_dir, "trips"))

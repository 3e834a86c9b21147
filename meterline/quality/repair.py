"""Recover trips that are rejected only because their passenger count or distance is missing.

Missing values are imputed with the lower median of the valid trips on the same route, falling back
to all valid trips if the route has none. Medians are exact and computed from cumulative counts.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnan, isnull, posexplode, when

from meterline.functions.rules import DEFAULT_RULES, TripRules
from meterline.operators.cleaning import deduplicate_trips
from meterline.operators.running import with_running_totals
from meterline.operators.small import broadcast_if_small
from meterline.operators.totals import sum_columns
from meterline.operators.zones import ROUTE_COLUMNS, has_route
from meterline.sources.sinks import replace_tables
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

IMPUTED_COLUMNS = ("passenger_count", "trip_distance")


def compute_imputation_medians(valid_trips: DataFrame) -> DataFrame:
    """Compute `donor_count` and each `usual_<column>` median per route and overall (null route)."""
    donors = valid_trips.select("trip_id", *ROUTE_COLUMNS, *IMPUTED_COLUMNS).distinct()
    values = posexplode(array(*IMPUTED_COLUMNS).cast("array<double>")).alias(
        "measure", "value"
    )
    per_route = (
        donors.select(*ROUTE_COLUMNS, values)
        .groupBy(*ROUTE_COLUMNS, "measure", "value")
        .count()
    )
    per_route = materialize(
        per_route.withColumnRenamed("count", "trips"), "donor-values"
    )
    overall = per_route.groupBy("measure", "value").agg(*sum_columns("trips"))
    histogram = per_route.filter(has_route()).unionByName(
        overall, allowMissingColumns=True
    )
    cumulative = with_running_totals(
        histogram, [*ROUTE_COLUMNS, "measure"], ["value"], ["trips"]
    )
    medians = [
        F.min(when(col("measure") == index, col("value"))).alias(f"usual_{name}")
        for index, name in enumerate(IMPUTED_COLUMNS)
    ]
    upper_half = cumulative.filter("2 * trips_so_far >= trips_total")
    return upper_half.groupBy(*ROUTE_COLUMNS).agg(
        F.max("trips_total").alias("donor_count"), *medians
    )


def impute_missing_values(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated incomplete trips with imputed and original values and a `recovered` flag.

    Null, NaN and zero count as missing. If there are no valid trips, missing values become null.
    """
    medians = materialize(
        compute_imputation_medians(trips.filter(rules.is_kept())), "donor-medians"
    )
    overall_medians = medians.filter(~has_route()).drop(*ROUTE_COLUMNS).first()
    no_passengers, no_distance = map(_is_missing, IMPUTED_COLUMNS)
    missing_label = (
        when(~no_distance, "passengers")
        .when(no_passengers, "both")
        .otherwise("distance")
    )
    incomplete_trips = (
        deduplicate_trips(trips.filter(no_passengers | no_distance))
        .join(broadcast_if_small(medians), list(ROUTE_COLUMNS), "left")
        .withColumn(
            "fill_source", when(isnull("donor_count"), "all").otherwise("route")
        )
        .fillna(overall_medians.asDict() if overall_medians else {"donor_count": 0})
    )
    originals = {f"original_{name}": col(name) for name in IMPUTED_COLUMNS}
    imputed = {
        name: when(_is_missing(name), col(f"usual_{name}").cast(dtype)).otherwise(
            col(name)
        )
        for name, dtype in trips.select(*IMPUTED_COLUMNS).dtypes
    }
    return incomplete_trips.withColumns(
        {**imputed, **originals, "missing_values": missing_label}
    ).select(
        *trips.columns,
        *originals,
        "missing_values",
        "fill_source",
        "donor_count",
        rules.is_kept().eqNullSafe(True).alias("recovered"),
    )


def rejected_trip_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid and recovered trips and a summary report, and return all imputed trips."""
    trips = read_table(spark, data_dir, "trips")
    imputed = materialize(impute_missing_values(trips), "filled-trips")
    recovered = imputed.filter("recovered").drop("recovered")
    valid_trips = deduplicate_trips(trips.filter(DEFAULT_RULES.is_kept()))
    valid_trips = valid_trips.withColumns(
        {f"original_{name}": col(name) for name in IMPUTED_COLUMNS}
    )
    _, report = replace_tables(
        resolve_output_dir(spark, output_dir),
        repaired_trips=valid_trips.unionByName(recovered, allowMissingColumns=True),
        repair_report=recovered.selectExpr(
            "count(*) AS trips_won_back",
            "coalesce(sum(fare_amount), 0) AS fares_won_back",
        ),
    )
    log.info("won back %d trips with %.2f dollars of fares", *report.first())
    return imputed.select(
        "trip_id",
        *IMPUTED_COLUMNS,
        "missing_values",
        "fill_source",
        "donor_count",
        "recovered",
    )


def _is_missing(name: str) -> Column:
    return isnull(name) | isnan(name) | (col(name) == 0)

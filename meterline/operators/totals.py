"""Trip counts, sums, minimums and maximums that can be rolled up to a coarser grain.

Reports aggregate by zone id before joining the borough lookup. The join then handles only a few
hundred rows, and busy zones or boroughs cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from meterline.functions.clock import HOUR, MINUTE
from meterline.operators.zones import with_zone


def aggregate_trips(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate trips by the given keys. Spark prunes any unused aggregates."""
    return trips.groupBy(*keys).agg(
        expr("count(*) AS trip_count"),
        expr("sum(double(fare_amount)) AS total_revenue"),
        expr("sum(double(trip_distance)) AS total_miles"),
        expr("sum(trip_duration_minutes) AS total_minutes"),
        expr("min(double(fare_amount)) AS min_fare"),
        expr("max(double(fare_amount)) AS max_fare"),
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up the output of `aggregate_trips`."""
    additive_columns = ("trip_count", "total_revenue", "total_miles", "total_minutes")
    min_max_exprs = expr("min(min_fare) AS min_fare"), expr("max(max_fare) AS max_fare")
    return [*sum_columns(*additive_columns), *min_max_exprs]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def roll_up(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(*rollup_aggregates())


def to_single_partition(totals: DataFrame) -> DataFrame:
    """Repartition a small aggregated result into a single partition.

    `coalesce(1)` would also collapse the upstream aggregation into one task, which would build a
    hash table for each shuffle partition sequentially.
    """
    return totals.repartition(1)


def aggregate_by_borough(trips: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by `pickup_borough` and any extra keys. Unmatched pickups get a null borough."""
    zone_totals = aggregate_trips(trips, "pulocationid", *keys)
    return roll_up(with_zone(zone_totals, zones, "pickup"), "pickup_borough", *keys)


def with_means(totals: DataFrame) -> DataFrame:
    """Add the average fare, distance and duration per trip."""
    return totals.withColumns(
        {
            "avg_fare": expr("total_revenue / trip_count"),
            "avg_distance": expr("total_miles / trip_count"),
            "avg_duration": expr("total_minutes / trip_count"),
        }
    )


def speed_mph() -> Column:
    """Compute speed as total distance over total time, so very short trips don't dominate."""
    return col("total_miles") / (col("total_minutes") / (HOUR // MINUTE))

"""Compute the minimum fleet for each day's trips and assign every trip to a cab.

A cab can take another trip if it can drive empty to that trip's pickup zone in time. Each such
handover saves one cab, so minimizing the fleet is a maximum matching problem, as in Vazifeh et al.,
"Addressing the minimum fleet problem in on-demand urban mobility" (2018).

Matching trips directly would require all pairs of trips in a day. Instead, trips that end or start
in the same cell (day, zone and second) are interchangeable and are aggregated into counts. Most
handovers are found in hourly blocks, in parallel. A final pass per day matches the remainder and
makes the result exact, changing only the handovers along augmenting paths. Handovers are then
assigned to individual trips by rank and traced into one chain per cab, both using joins.
"""

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from meterline.functions.clock import DAY, HOUR, floor_to, epoch_to_timestamp
from meterline.functions.measures import DROPOFF_TIME, PICKUP_TIME, pickup_second
from meterline.network import dispatch
from meterline.network.paths import (
    ZONE_PAIR_COLUMNS,
    find_fastest_paths,
    build_route_links,
)
from meterline.operators.chains import trace_chains, with_chain
from meterline.operators.cleaning import deduplicate_trips, read_clean_trips
from meterline.operators.repeat import repeat_rows
from meterline.operators.running import with_rank
from meterline.operators.timeline import trip_ends
from meterline.operators.zones import ROUTE_COLUMNS, filter_known_zones
from meterline.session import temporary_settings
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize

BLOCK_SECONDS = HOUR
MAX_BROADCAST_PAIRS = 1_000_000

_CELL_KEYS = ["day", "locationid", "second"]
_BLOCK_KEYS = ["day", "block"]
_COUNT_COLUMNS = ["day", *dispatch.PLAN_COLUMNS]
_PLAN_SCHEMA = ", ".join(
    f"{name} long"
    for name in (*_COUNT_COLUMNS, *dispatch.OFFSET_COLUMNS, "empty_seconds")
)

# Lets the join on cell and rank reuse the ranking's partitioning by cell, avoiding another shuffle.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Pickle the solver by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(dispatch)


def plan_fleet(kept: DataFrame, zones: DataFrame, travel: DataFrame) -> DataFrame:
    """Return one row per trip with its cab, its position in the cab's day and the day's fleet size.

    `cab_id` is the id of the cab's first trip. `empty_seconds` is the empty travel time before the
    trip, null for the first. Empty drives take the `best_seconds` in `travel` for their zone pair,
    or zero within a zone. No cab is dispatched to or from a zone missing from the lookup table.
    A trip's service date is its pickup date.
    """
    projected = kept.select("trip_id", PICKUP_TIME, DROPOFF_TIME, *ROUTE_COLUMNS)
    trips = materialize(deduplicate_trips(projected), "fleet-trips")
    trips = trips.withColumn("day", floor_to(pickup_second(), DAY))
    travel = materialize(
        filter_known_zones(travel, zones, *ZONE_PAIR_COLUMNS), "travel"
    )

    events = filter_known_zones(trip_ends(trips, "trip_id", "day"), zones, "locationid")
    dropoffs, pickups = (
        with_rank(
            events.filter(condition).select(*_CELL_KEYS, "trip_id"),
            _CELL_KEYS,
            ["trip_id"],
        )
        for condition in ("NOT is_pickup", "is_pickup")
    )
    handovers = materialize(_match_handovers(dropoffs, pickups, travel), "handovers")
    with temporary_settings(kept.sparkSession, _COPARTITION_JOIN_SETTINGS):
        links = materialize(
            _assign_trips_to_handovers(handovers, dropoffs, pickups), "fleet-links"
        )

    empty_drives = links.selectExpr("next_trip_id AS trip_id", "empty_seconds")
    fleet_sizes = materialize(_compute_fleet_sizes(trips, handovers), "fleet-sizes")
    return (
        with_chain(trips, trace_chains(links, "hour"))
        .join(empty_drives, "trip_id", "left")
        .join(fleet_sizes, "day")
        .select(
            epoch_to_timestamp(col("day")).cast("date").alias("service_date"),
            "trip_id",
            col("chain_id").alias("cab_id"),
            col("chain_position").alias("cab_trip_no"),
            "empty_seconds",
            "fleet_size",
        )
    )


def minimum_fleet_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each day's trips to the fewest cabs that could serve them."""
    clean_trips = read_clean_trips(spark, data_dir)
    zones = read_table(spark, data_dir, "zones")
    return plan_fleet(
        clean_trips, zones, find_fastest_paths(build_route_links(clean_trips))
    )


def _match_handovers(
    dropoffs: DataFrame, pickups: DataFrame, travel: DataFrame
) -> DataFrame:
    """Compute a maximum matching between each day's dropoff and pickup counts."""
    supply = (
        dropoffs.groupBy(*_CELL_KEYS)
        .count()
        .toDF("day", "from_zone", "from_second", "cabs")
    )
    demand = (
        pickups.groupBy(*_CELL_KEYS).count().toDF("day", "to_zone", "to_second", "cabs")
    )
    unmatched = supply.unionByName(demand, allowMissingColumns=True)
    hour_block = floor_to(coalesce("from_second", "to_second"), BLOCK_SECONDS)
    day_block = col("day")
    apply_per_block = _make_block_runner(travel)
    hourly_plan = apply_per_block(unmatched, hour_block, dispatch.send_nearest_cabs)
    initial_plan = materialize(hourly_plan.select(_COUNT_COLUMNS), "hourly-plans")
    optimal_plan = apply_per_block(
        initial_plan, day_block, dispatch.with_most_handovers
    )
    return optimal_plan.dropna(subset=ZONE_PAIR_COLUMNS)


def _make_block_runner(
    travel: DataFrame,
) -> Callable[[DataFrame, Column, Callable], DataFrame]:
    """Return a function that applies a solver step to each block of a plan.

    Travel times are broadcast if the table is small, and cogrouped with the blocks otherwise.
    """
    sc = travel.sparkSession.sparkContext
    can_broadcast = travel.count() <= MAX_BROADCAST_PAIRS
    broadcast_travel = sc.broadcast(travel.toArrow()) if can_broadcast else None

    def apply_per_block(plan: DataFrame, block: Column, step: Callable) -> DataFrame:
        plan = plan.withColumn("block", block)
        # Blocks are small but CPU-intensive, so AQE must not coalesce these partitions.
        blocks = plan.repartition(4 * sc.defaultParallelism, *_BLOCK_KEYS).groupBy(
            _BLOCK_KEYS
        )
        if broadcast_travel:
            return blocks.applyInArrow(
                lambda rows: dispatch.run(step, rows, broadcast_travel.value),
                _PLAN_SCHEMA,
            )
        origins = plan.select(*_BLOCK_KEYS, "from_zone").distinct()
        block_travel = materialize(
            origins.join(travel, "from_zone"), "block-travel"
        ).groupBy(_BLOCK_KEYS)
        return blocks.cogroup(block_travel).applyInArrow(
            partial(dispatch.run, step), _PLAN_SCHEMA
        )

    return apply_per_block


def _assign_trips_to_handovers(
    handovers: DataFrame, dropoffs: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Expand handovers to one row per cab and join a trip to each side by cell and rank."""

    def prepare_join_side(
        side: str, events: DataFrame, trip_column: str
    ) -> tuple[DataFrame, list[str]]:
        join_keys = ["day", f"{side}_zone", f"{side}_second", f"{side}_rank"]
        return (
            events.select(*_CELL_KEYS, "rank", "trip_id").toDF(*join_keys, trip_column),
            join_keys,
        )

    cabs = repeat_rows(handovers, "cabs").withColumns(
        {"from_rank": expr("from_offset + copy"), "to_rank": expr("to_offset + copy")}
    )
    hour = floor_to(col("to_second"), HOUR).alias("hour")
    return (
        cabs.join(*prepare_join_side("from", dropoffs, "trip_id"))
        .join(*prepare_join_side("to", pickups, "next_trip_id"))
        .select("trip_id", "next_trip_id", "empty_seconds", hour)
    )


def _compute_fleet_sizes(trips: DataFrame, handovers: DataFrame) -> DataFrame:
    """Compute each day's fleet size as its trip count minus its handover count."""
    cab_deltas = trips.selectExpr("day", "1L AS cabs").union(
        handovers.selectExpr("day", "-cabs")
    )
    return cab_deltas.groupBy("day").agg(F.sum("cabs").alias("fleet_size"))

"""Infer chains of consecutive trips that one cab could have driven, as records have no cab id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, when

from meterline.operators.chains import trace_chains, with_chain
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.timeline import assign_time_blocks, trip_ends
from meterline.sources.workspace import materialize

MAX_IDLE_SECONDS = 1800


def link_trips(clean_trips: DataFrame, max_idle: int = MAX_IDLE_SECONDS) -> DataFrame:
    """Return `(trip_id, next_trip_id)` links in which each trip appears at most once per side.

    A trip's candidate successor is the next pickup in its dropoff zone within `max_idle` seconds.
    If several trips share a candidate, the latest dropoff is linked; ties go to the smallest id.
    A link is therefore a `second` with a dropoff followed directly by a `second` with a pickup in
    the zone's event timeline.
    """
    trip_id = col("trip_id")
    is_pickup = col("is_pickup")
    second = col("second")
    events_by_second = (
        assign_time_blocks(trip_ends(clean_trips, "trip_id"), look_ahead=max_idle)
        .groupBy("locationid", "block", "at_home", second)
        .agg(
            F.min(when(~is_pickup, trip_id)).alias("trip_id"),
            F.min(when(is_pickup, trip_id)).alias("starting_trip_id"),
        )
    )
    block_window = Window.partitionBy("locationid", "block").orderBy(second)
    with_next_event = events_by_second.withColumns(
        {
            "next_trip_id": lead("starting_trip_id").over(block_window),
            "idle": lead(second).over(block_window) - second,
        }
    )
    within_idle_limit = with_next_event.filter(
        col("at_home") & (col("idle") <= max_idle)
    )
    return within_idle_limit.select("trip_id", "next_trip_id", second).dropna()


def chain_trips(clean_trips: DataFrame, max_idle: int = MAX_IDLE_SECONDS) -> DataFrame:
    """Return one row per trip with its successor, chain id, chain position and chain length."""
    links = materialize(link_trips(clean_trips, max_idle), "trip-links")
    chain_positions = trace_chains(links, "second")
    per_chain = chain_positions.groupBy("chain_id").agg(
        F.max("chain_position").alias("chain_length")
    )
    # Materialize: Spark can split a join skewed by long chains only if neither side is an aggregate.
    chain_lengths = materialize(per_chain, "chain-lengths")
    trips = clean_trips.select("trip_id").distinct().join(links, "trip_id", "left")
    return (
        with_chain(trips, chain_positions)
        .join(chain_lengths, "chain_id", "left")
        .fillna({"chain_length": 1})
        .select("trip_id", "next_trip_id", "chain_id", "chain_position", "chain_length")
    )


def trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link trips into chains that one cab could have served without driving empty between zones."""
    return chain_trips(read_clean_trips(spark, data_dir))

"""Rank zones using PageRank weighted by trip counts.

A single pass aggregates trips into counts per zone pair, so the row count is bounded by the square
of the zone count regardless of trip volume. For a city-sized zone lookup, the scores come from one
small linear solve. For a finer one, such as a street grid, they are computed with iterative joins.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.totals import sum_columns
from meterline.operators.zones import ROUTE_COLUMNS, filter_known_zones
from meterline.sources.tables import create_inline_table, read_table
from meterline.sources.workspace import materialize

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ZONES_IN_MATRIX = 1000


def rank_by_flow(
    kept: DataFrame, zones: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Return every zone with its outbound and inbound trip counts and its PageRank `score`.

    Scores sum to 1. With probability `damping` the random walk follows one of the zone's outbound
    trips. Otherwise, and always from a zone with no outbound trips, it teleports to a random zone.
    """
    route_counts = kept.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("trips"))
    flows = materialize(
        filter_known_zones(route_counts, zones, *ROUTE_COLUMNS), "zone-flows"
    )
    endpoint_counts = flows.selectExpr(
        "stack(2, pulocationid, trips, 0L, dolocationid, 0L, trips)"
        " AS (locationid, trips_out, trips_in)"
    )
    zero_counts = zones.selectExpr("locationid", "0L AS trips_out", "0L AS trips_in")
    traffic = (
        endpoint_counts.unionByName(zero_counts)
        .groupBy("locationid")
        .agg(*sum_columns("trips_out", "trips_in"))
    )

    zone_ids = sorted(
        row[0] for row in zones.select("locationid").take(MAX_ZONES_IN_MATRIX + 1)
    )
    if len(zone_ids) <= MAX_ZONES_IN_MATRIX:
        return traffic.join(_solve_scores(flows, zone_ids, damping), "locationid")
    return _iterate_scores(flows, materialize(traffic, "zone-traffic"), damping)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's trip-weighted PageRank from the cleaned trips."""
    return rank_by_flow(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def _solve_scores(flows: DataFrame, zone_ids: list[int], damping: float) -> DataFrame:
    """Solve PageRank as a linear system on the driver.

    Teleportation is uniform, so scores are proportional to the solution of x = 1 + damping P'x.
    """
    origin, target, trips = map(
        np.asarray, flows.select(*ROUTE_COLUMNS, "trips").toArrow()
    )
    transitions = np.zeros((len(zone_ids), len(zone_ids)))
    transitions[
        np.searchsorted(zone_ids, origin), np.searchsorted(zone_ids, target)
    ] = trips
    transitions /= np.maximum(transitions.sum(axis=1, keepdims=True), 1)
    raw_scores = np.linalg.solve(
        np.eye(len(zone_ids)) - damping * transitions.T, np.ones(len(zone_ids))
    )
    scores = zip(zone_ids, (raw_scores / raw_scores.sum()).tolist(), strict=True)
    return create_inline_table(
        flows.sparkSession, scores, "locationid long, score double"
    )


def _iterate_scores(flows: DataFrame, traffic: DataFrame, damping: float) -> DataFrame:
    """Compute PageRank by power iteration. Each step multiplies the error by at most `damping`."""
    zone_count = traffic.count()
    score = col("score")
    scores = traffic.withColumns({"score": lit(1 / zone_count), "change": lit(1.0)})
    while True:
        non_dangling_sum = F.sum(when(col("trips_out") > 0, score).otherwise(0.0))
        non_dangling_mass, total_change = scores.agg(
            non_dangling_sum, F.sum("change")
        ).first()
        if total_change < TOLERANCE:
            return scores.drop("change")
        inflows = (
            flows.join(scores, col("pulocationid") == col("locationid"))
            .groupBy(col("dolocationid").alias("locationid"))
            .agg(expr("sum(score * trips / trips_out) AS inflow"))
        )
        new_score = (1 - damping * non_dangling_mass) / zone_count + damping * expr(
            "coalesce(inflow, 0)"
        )
        updated_scores = scores.join(inflows, "locationid", "left").select(
            *traffic.columns,
            new_score.alias("score"),
            F.abs(new_score - score).alias("change")
        )
        scores = materialize(updated_scores, "zone-scores")

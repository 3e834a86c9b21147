"""Estimate zone-to-zone travel times as shortest paths over observed routes.

This also covers zone pairs with few direct trips. If the links table is small, it is broadcast and
each task searches from a subset of the origin zones. Otherwise, all searches advance together with
one join per leg.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterline.functions.measures import duration_seconds
from meterline.operators.cleaning import read_clean_trips
from meterline.operators.zones import ROUTE_COLUMNS
from meterline.sources.workspace import materialize

MIN_LINK_TRIPS = 3
MAX_BROADCAST_LINKS = 1_000_000

ZONE_PAIR_COLUMNS = ["from_zone", "to_zone"]
_PATH_SCHEMA = "from_zone long, to_zone long, best_seconds long, legs int"


def build_route_links(kept: DataFrame, min_trips: int = MIN_LINK_TRIPS) -> DataFrame:
    """Return the routes between different zones that have at least `min_trips` trips.

    `direct_seconds` is the route's lower median duration. The window runs over a route's distinct
    durations, which the cleaning rules limit to 10,800 values.
    """
    interzone_trips = kept.where(col("pulocationid") != col("dolocationid"))
    durations = interzone_trips.select(*ROUTE_COLUMNS, duration_seconds()).toDF(
        *ZONE_PAIR_COLUMNS, "seconds"
    )
    histogram = durations.groupBy(*ZONE_PAIR_COLUMNS, "seconds").count()
    route_window = Window.partitionBy(*ZONE_PAIR_COLUMNS)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("count").over(route_window.orderBy("seconds")),
            "total": F.sum("count").over(route_window),
        }
    )
    upper_half = cumulative.where(f"total >= {min_trips} AND 2 * so_far >= total")
    return upper_half.groupBy(*ZONE_PAIR_COLUMNS).agg(
        F.min("seconds").alias("direct_seconds")
    )


def find_fastest_paths(links: DataFrame) -> DataFrame:
    """Return the shortest travel time and its leg count for each connected zone pair.

    Ties go to the path with the fewest legs. `direct_seconds` is null if there is no direct link.
    """
    links = materialize(links, "zone-links")
    search = (
        _search_per_origin if links.count() <= MAX_BROADCAST_LINKS else _search_by_joins
    )
    return search(links).join(links, ZONE_PAIR_COLUMNS, "left")


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone travel time matrix from shortest paths over observed routes."""
    return find_fastest_paths(build_route_links(read_clean_trips(spark, data_dir)))


def _search_per_origin(links: DataFrame) -> DataFrame:
    """Run Bellman-Ford from each zone over a broadcast graph.

    Each cost encodes seconds and leg count in one integer, so ties go to fewer legs.
    """
    spark = links.sparkSession
    origin, target, seconds = (column.to_numpy() for column in links.toArrow())
    ids = np.union1d(origin, target)
    zone_count = len(ids)
    broadcast_graph = spark.sparkContext.broadcast(
        (
            ids,
            np.searchsorted(ids, origin),
            np.searchsorted(ids, target),
            seconds * zone_count + 1,
        )
    )

    def search_partition(batches):
        zone_ids, src, dst, costs = broadcast_graph.value
        unreachable = np.iinfo(np.int64).max
        for start in (start for batch in batches for start in batch["id"]):
            dist = np.full(zone_count, unreachable)
            dist[start] = 0
            improved = dist == 0
            while improved.any():
                prev_dist, is_active = dist.copy(), improved[src]
                np.minimum.at(
                    dist, dst[is_active], prev_dist[src[is_active]] + costs[is_active]
                )
                improved = dist < prev_dist
            is_reachable = (dist > 0) & (dist < unreachable)
            best_seconds, legs = np.divmod(dist[is_reachable], zone_count)
            endpoints = {
                "from_zone": zone_ids[start],
                "to_zone": zone_ids[is_reachable],
            }
            yield pd.DataFrame(
                {**endpoints, "best_seconds": best_seconds, "legs": legs}
            )

    return spark.range(zone_count).mapInPandas(search_partition, _PATH_SCHEMA)


def _search_by_joins(links: DataFrame) -> DataFrame:
    """Find all-pairs shortest paths with iterative joins.

    Iteration n extends only the paths with n legs, which are those the previous iteration improved.
    """
    next_legs = links.toDF("to_zone", "next_zone", "leg_seconds")
    paths = frontier = links.selectExpr(
        *ZONE_PAIR_COLUMNS, "direct_seconds AS best_seconds", "1 AS legs"
    )
    legs = 1
    while not frontier.isEmpty():
        legs += 1
        extended = (
            frontier.join(next_legs, "to_zone")
            .where("next_zone != from_zone")
            .selectExpr(
                "from_zone", "next_zone", "best_seconds + leg_seconds", "legs + 1"
            )
        )
        shortest = (
            paths.union(extended)
            .groupBy(*ZONE_PAIR_COLUMNS)
            .agg(expr("min((best_seconds, legs)) AS best"))
        )
        paths = materialize(shortest.select(*ZONE_PAIR_COLUMNS, "best.*"), "zone-paths")
        frontier = paths.where(col("legs") == legs)
    return paths

"""Detect service areas, the zone communities that most trips stay within, by optimizing modularity.

Trips are aggregated into counts per zone pair. Two searches run together, one initialized from
boroughs and one from singleton communities, and the better result is returned. Each moves
individual zones and merges communities until neither improves modularity. The algorithm uses joins
at any graph size and applies many moves per iteration.

Let `total_degree` be the total number of trip endpoints. Merging two disjoint sets of zones with
weighted degrees `a` and `b` and `w` trips between them changes modularity by
`2 * (w - a * b / total_degree) / total_degree`. The `pull` column holds the term in parentheses.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.totals import sum_columns
from meterline.operators.zones import ROUTE_COLUMNS, filter_known_zones
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize

# A search has converged when no move or merge would increase modularity by more than this.
MIN_GAIN = 2e-4


def build_zone_edges(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a symmetric edge list without self-loops, weighted by trips in either direction."""
    counts = (
        clean_trips.filter(col("pulocationid") != col("dolocationid"))
        .groupBy(*ROUTE_COLUMNS)
        .count()
    )
    symmetric_edges = filter_known_zones(counts, zones, *ROUTE_COLUMNS).selectExpr(
        "stack(2, pulocationid, dolocationid, dolocationid, pulocationid) AS (locationid, other)",
        "count AS trips",
    )
    return symmetric_edges.groupBy("locationid", "other").agg(*sum_columns("trips"))


def find_communities(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's weighted degree (`trip_ends`) and community, with the overall modularity.

    Each community's ID is its smallest zone ID.
    """
    zone_edges = materialize(build_zone_edges(clean_trips, zones), "zone-edges")
    degrees = zone_edges.groupBy("locationid").agg(F.sum("trips").alias("trip_ends"))
    initial_nodes = zones.join(degrees, "locationid").selectExpr(
        "locationid AS node",
        "trip_ends AS size",
        "posexplode(array(xxhash64(borough), xxhash64(locationid))) AS (search, label)",
    )
    total_degree = float(zone_edges.agg(F.sum("trips")).first()[0] or 1)
    edges = zone_edges.toDF("node", "other", "trips").withColumn(
        "search", explode(lit([0, 1]))
    )
    nodes, modularity = _select_best_search(
        _optimize_modularity(materialize(initial_nodes, "zones"), edges, total_degree),
        edges,
        total_degree,
    )
    community_ids = nodes.groupBy("label").agg(F.min("node").alias("community_id"))
    members = nodes.join(community_ids, "label").selectExpr(
        "node AS locationid", "size AS trip_ends", "community_id"
    )
    return zones.join(members, "locationid", "left").select(
        "locationid",
        coalesce("trip_ends", lit(0)).alias("trip_ends"),
        coalesce("community_id", "locationid").alias("community_id"),
        lit(modularity).alias("modularity"),
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas that most trips stay within."""
    return find_communities(
        read_clean_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )


def _optimize_modularity(
    nodes: DataFrame, edges: DataFrame, total_degree: float
) -> DataFrame:
    """Move nodes, or merge communities when no move helps, until both searches converge."""
    while True:
        if (moves := _select_moves(nodes, edges, total_degree)) is not None:
            updated_nodes = nodes.join(moves, ["search", "node"], "left")
        elif (
            moves := _select_moves(*_aggregate_graph(nodes, edges), total_degree)
        ) is not None:
            merges = moves.withColumnRenamed("node", "label")
            updated_nodes = nodes.join(merges, ["search", "label"], "left")
        else:
            return nodes
        updated_nodes = updated_nodes.withColumn("label", coalesce("target", "label"))
        nodes = materialize(updated_nodes.select(nodes.columns), "zone-communities")


def _aggregate_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each community into a single node, so that moving a node merges communities."""
    communities = nodes.groupBy("search", "label").agg(
        *sum_columns("size"), col("label").alias("node")
    )
    external_edges = _label_edges(edges, nodes).filter("label != target")
    community_edges = external_edges.groupBy("search", "label", "target").agg(
        *sum_columns("trips")
    )
    return communities, community_edges.toDF("search", "node", "other", "trips")


def _label_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the source node's `label` and `size`, and the destination node's label as `target`."""
    targets = nodes.selectExpr("search", "node AS other", "label AS target")
    return edges.join(targets, ["search", "other"]).join(nodes, ["search", "node"])


def _select_moves(
    nodes: DataFrame, edges: DataFrame, total_degree: float
) -> DataFrame | None:
    """Return moves that can be applied together, or None if no move gains more than `MIN_GAIN`."""
    moves = materialize(_find_best_moves(nodes, edges, total_degree), "community-moves")
    if moves.filter(2 * col("gain") / total_degree > MIN_GAIN).isEmpty():
        return None
    return _filter_compatible_moves(moves, edges, total_degree)


def _find_best_moves(
    nodes: DataFrame, edges: DataFrame, total_degree: float
) -> DataFrame:
    """Find each node's best `target` community, adjacent or new, with positive `gain` in `pull`."""
    node_columns = ["search", "node", "size", "label"]
    current_or_new_label = explode(array("label", xxhash64("label", "node"))).alias(
        "target"
    )
    base_candidates = nodes.select(
        *node_columns, current_or_new_label, lit(0).alias("trips")
    )
    candidates = base_candidates.union(
        _label_edges(edges, nodes).select(base_candidates.columns)
    )
    community_degrees = (
        nodes.groupBy("search", "label").sum("size").toDF("search", "target", "total")
    )
    degree_excluding_node = expr("coalesce(total, 0) - if(target = label, size, 0)")
    scored_candidates = (
        candidates.groupBy(*node_columns, "target")
        .agg(*sum_columns("trips"))
        .join(community_degrees, ["search", "target"], "left")
        .withColumn(
            "pull", col("trips") - col("size") / total_degree * degree_excluding_node
        )
    )
    best_moves = scored_candidates.groupBy(node_columns).agg(
        expr("max((pull, target)).target AS target"),
        expr("max(pull) - max(pull) FILTER (WHERE target = label) AS gain"),
    )
    return best_moves.filter("gain > 0")


def _filter_compatible_moves(
    moves: DataFrame, edges: DataFrame, total_degree: float
) -> DataFrame:
    """Keep moves whose gain stays positive whichever higher-ranked moves are also applied.

    The top-ranked move is always kept. A higher-ranked move reduces another's gain if they share a
    source or a target community, or if it moves a neighbour out of the other's target or into its
    source.
    """
    ranked = moves.withColumn("rank", struct(-col("gain"), "node"))
    competing_moves = ranked.selectExpr(
        "search", "node AS other", "struct(label, target, rank) AS rival"
    )
    neighbour_penalties = (
        edges.join(ranked, ["search", "node"])
        .join(competing_moves, ["search", "other"])
        .filter("rival.rank < rank")
        .groupBy("search", "node")
        .agg(
            expr(
                "sum(trips * (int(rival.label = target) + int(rival.target = label))) AS lost"
            )
        )
    )
    degree = col("size")
    competing_degree = sum(
        F.sum(degree).over(Window.partitionBy("search", community_col).orderBy("rank"))
        - degree
        for community_col in ("label", "target")
    )
    return (
        ranked.withColumn(
            "sure_gain", col("gain") - degree / total_degree * competing_degree
        )
        .join(neighbour_penalties, ["search", "node"], "left")
        .filter("sure_gain > coalesce(lost, 0)")
        .select("search", "node", "target")
    )


def _select_best_search(
    nodes: DataFrame, edges: DataFrame, total_degree: float
) -> tuple[DataFrame, float]:
    """Return the nodes and modularity of the highest-scoring search. Ties go to the first."""
    internal_edges = (
        _label_edges(edges, nodes)
        .filter("label = target")
        .selectExpr("search", "label", "trips")
    )
    communities = internal_edges.unionByName(nodes, allowMissingColumns=True).groupBy(
        "search", "label"
    )
    contribution = (
        coalesce(F.sum("trips"), lit(0)) / total_degree
        - (F.sum("size") / total_degree) ** 2
    )
    scores = (
        communities.agg(contribution.alias("share"))
        .groupBy("search")
        .agg(F.sum("share"))
        .collect()
    )
    best_search, modularity = max(
        sorted(scores), key=lambda row: round(row[1], 12), default=(0, 0.0)
    )
    return nodes.filter(col("search") == best_search), modularity

"""Test every execution path of the zone graph jobs against brute-force references."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from meterline.network import communities, flow_rank, paths
from meterline.operators.cleaning import read_clean_trips
from meterline.session import temporary_settings
from meterline.sources.tables import create_inline_table, read_table
from tests.support import query_with_views, assert_same_rows, make_trip

LINKS_SQL = """
SELECT pulocationid, dolocationid,
    list_sort(list(dropoff_second - pickup_second))[(count(*) + 1) // 2]
FROM kept WHERE pulocationid <> dolocationid
GROUP BY pulocationid, dolocationid HAVING count(*) >= 3
"""


def build_trip_matrix(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the zone lookup sorted by ID and the origin-destination matrix of trip counts."""
    zones = query_with_views(data_dir, "FROM zones").sort_values("locationid")
    trips = query_with_views(
        data_dir, "SELECT pickup_zone_id, dropoff_zone_id FROM kept"
    ).dropna()
    matrix = np.zeros((len(zones), len(zones)))
    np.add.at(
        matrix, tuple(np.searchsorted(zones.locationid, trips[col]) for col in trips), 1
    )
    return zones, matrix


def test_flow_scores_match_stationary_distribution(spark, data_dir):
    zones, trips = build_trip_matrix(data_dir)
    outflow = trips.sum(axis=1, keepdims=True)
    uniform = 1 / len(zones)
    transitions = np.where(
        outflow > 0, 0.85 * trips / np.maximum(outflow, 1) + 0.15 * uniform, uniform
    )

    ranks = (
        flow_rank.zone_flow_rank(spark, data_dir).toPandas().sort_values("locationid")
    )
    assert ranks.locationid.tolist() == zones.locationid.tolist()
    assert ranks.trips_out.tolist() == trips.sum(axis=1).tolist()
    assert ranks.trips_in.tolist() == trips.sum(axis=0).tolist()
    assert ranks.score.to_numpy() == pytest.approx(
        np.linalg.matrix_power(transitions, 512)[0], rel=1e-9
    )


def test_join_based_flow_scores_match_matrix_based_scores(
    spark, awkward_dir, monkeypatch
):
    inputs = read_clean_trips(spark, awkward_dir), read_table(
        spark, awkward_dir, "zones"
    )
    matrix_ranks = flow_rank.rank_by_flow(*inputs)
    monkeypatch.setattr(flow_rank, "MAX_ZONES_IN_MATRIX", 3)
    assert_same_rows(flow_rank.rank_by_flow(*inputs), matrix_ranks)


def floyd_warshall(edges: list[tuple[int, int, int]]) -> list[tuple]:
    direct = {(origin, target): seconds for origin, target, seconds in edges}
    best = {pair: (seconds, 1) for pair, seconds in direct.items()}
    for via in {origin for origin, _ in direct}:
        incoming = [
            (origin, cost) for (origin, target), cost in best.items() if target == via
        ]
        outgoing = [
            (target, cost) for (origin, target), cost in best.items() if origin == via
        ]
        for (origin, in_cost), (target, out_cost) in itertools.product(
            incoming, outgoing
        ):
            cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
            if origin != target:
                best[origin, target] = min(cost, best.get((origin, target), cost))
    return sorted((*pair, *cost, direct.get(pair)) for pair, cost in best.items())


def test_fastest_paths_match_floyd_warshall(spark, data_dir):
    edges = list(query_with_views(data_dir, LINKS_SQL).itertuples(index=False))
    assert sorted(
        paths.fastest_zone_paths(spark, data_dir).collect()
    ) == floyd_warshall(edges)


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_multi_hop_paths_break_ties_by_fewest_hops(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(paths, "MAX_BROADCAST_LINKS", broadcast_limit)
    ring = [(zone, (zone + 1) % 12, 60) for zone in range(12)]
    edges = [*ring, (0, 2, 120), (3, 9, 1000), (-7, 2**62, 5)]
    edges_df = create_inline_table(
        spark, edges, "from_zone long, to_zone long, direct_seconds long"
    )
    assert sorted(paths.find_fastest_paths(edges_df).collect()) == floyd_warshall(edges)


def assert_communities_converged(spark, data_dir: str) -> pd.DataFrame:
    zones, trips = build_trip_matrix(data_dir)
    weights = trips + trips.T
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=1)
    total_degree = max(degrees.sum(), 1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / total_degree
    ) / total_degree

    def modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    result = (
        communities.zone_communities(spark, data_dir)
        .toPandas()
        .sort_values("locationid")
    )
    ids = result.locationid.to_numpy()
    labels = result.community_id.to_numpy()
    assert ids.tolist() == zones.locationid.tolist()
    assert result.trip_ends.tolist() == degrees.tolist()
    assert (result.groupby("community_id").locationid.transform("min") == labels).all()
    assert (
        result.groupby("community_id").locationid.transform("size")[degrees == 0] == 1
    ).all()
    assert result.modularity.to_numpy() == pytest.approx(modularity(labels))
    assert modularity(labels) >= modularity(pd.factorize(zones.borough)[0]) - 1e-12

    active_labels = np.unique(labels[degrees > 0])
    move_masks = [ids == zone for zone in ids] + [
        labels == label for label in active_labels
    ]
    for mask, target in itertools.product(move_masks, [*active_labels, -1]):
        assert (
            modularity(np.where(mask, target, labels))
            <= result.modularity.iloc[0] + 0.001
        )
    return result


def test_no_move_or_merge_improves_modularity(spark, data_dir):
    assert_communities_converged(spark, data_dir)


@pytest.mark.parametrize("seed", range(3))
def test_communities_converge_on_random_graphs_with_any_join_strategy(
    spark, make_data, seed
):
    rng = random.Random(seed)
    zones = [
        {"locationid": n, "borough": rng.choice(["East", "West", None])}
        for n in range(14)
    ]
    routes = [rng.sample(range(14), 2) for _ in range(25 + 30 * seed)]
    trips = [
        make_trip(n, pulocationid=a, dolocationid=b) for n, (a, b) in enumerate(routes)
    ]
    data_dir = make_data(trips=trips, zones=zones)
    result = assert_communities_converged(spark, data_dir)
    assert result.modularity.iloc[0] > 0.1
    if not seed:
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            shuffle_join_result = assert_communities_converged(spark, data_dir)
        assert shuffle_join_result.community_id.tolist() == result.community_id.tolist()


def test_detects_cross_borough_service_areas(spark, make_data):
    rng = random.Random(5)
    routes = [
        rng.sample(area, 2)
        for area in ([1, 4, 7], [2, 5, 8], [3, 6, 9])
        for _ in range(100)
    ]
    routes += [rng.sample(range(1, 10), 2) for _ in range(30)]
    trips = [
        make_trip(n, pulocationid=a, dolocationid=b) for n, (a, b) in enumerate(routes)
    ]
    result = assert_communities_converged(spark, make_data(trips=trips))
    assert result.community_id.tolist() == [1, 2, 3, 1, 2, 3, 1, 2, 3, 10]

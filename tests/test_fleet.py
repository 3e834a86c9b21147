"""Tests that the fleet plan is feasible and minimal, against an all-pairs maximum matching."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterline.network import dispatch, fleet
from meterline.network.paths import fastest_zone_paths
from meterline.operators import repeat, running
from meterline.sources.workspace import materialize
from tests.support import query_with_views, make_trip

TRIPS_SQL = """
SELECT trip_id, pickup_date, pickup_second, dropoff_second, pickup_zone_id, dropoff_zone_id
FROM kept_once
"""


def compute_max_matching_size(adjacency: np.ndarray) -> int:
    matching = {}

    def try_augment(row, visited):
        for column in np.flatnonzero(adjacency[row]):
            if column not in visited:
                visited.add(column)
                if column not in matching or try_augment(matching[column], visited):
                    matching[column] = row
                    return True
        return False

    return sum(try_augment(row, set()) for row in range(len(adjacency)))


def get_deadhead_times(spark, data_dir):
    """Return a vectorized lookup of zone-to-zone travel seconds, infinite if unreachable."""
    times = {
        row[:2]: row.best_seconds
        for row in fastest_zone_paths(spark, data_dir).collect()
    }
    lookup = np.vectorize(
        lambda a, b: 0 if a == b else times.get((a, b), math.inf), otypes=[float]
    )
    # Unknown zone IDs are NaN, so they never compare equal, even to each other.
    return np.errstate(invalid="ignore")(lookup)


def build_and_validate_plan(spark, data_dir):
    trips = query_with_views(data_dir, TRIPS_SQL)
    plan = fleet.minimum_fleet_plan(spark, data_dir).toArrow().to_pandas()
    assert sorted(plan.trip_id) == sorted(trips.trip_id)
    plan = plan.merge(trips).sort_values(["cab_id", "cab_trip_no"])
    trips_by_cab = plan.groupby("cab_id")
    assert (plan.service_date == plan.pickup_date).all()
    assert (trips_by_cab.service_date.nunique() == 1).all()
    assert (trips_by_cab.trip_id.transform("first") == plan.cab_id).all()
    assert (trips_by_cab.cumcount() + 1 == plan.cab_trip_no).all()
    assert (
        plan.groupby("service_date").cab_id.transform("nunique") == plan.fleet_size
    ).all()

    has_previous = plan.cab_trip_no > 1
    previous = plan.shift()[has_previous]
    current = plan[has_previous]
    deadhead = get_deadhead_times(spark, data_dir)(
        previous.dropoff_zone_id, current.pickup_zone_id
    )
    assert (current.empty_seconds == deadhead).all()
    assert (previous.dropoff_second + deadhead <= current.pickup_second).all()
    assert plan.empty_seconds[~has_previous].isna().all()
    return plan


@pytest.mark.parametrize("seed", range(40))
def test_dispatch_finds_maximum_matching(seed):
    rng = np.random.default_rng(seed)
    travel_times = np.where(
        rng.random((6, 6)) < 0.4, np.inf, rng.integers(0, 12, (6, 6))
    )
    supply, demand = (rng.integers([0, 0, 1], [6, 30, 5], (40, 3)) for _ in range(2))
    unmatched = np.full((40, 2), dispatch.NO_ZONE)
    plan = np.block([[supply[:, :2], unmatched, supply[:, 2:]], [unmatched, demand]])
    is_early = plan[:, [1, 3]].max(1) < 15
    greedy_plans = [
        dispatch.send_nearest_cabs(plan[mask], travel_times)
        for mask in (is_early, ~is_early)
    ]

    optimal_plan = dispatch.with_most_handovers(np.vstack(greedy_plans), travel_times)
    cabs = optimal_plan.repeat(optimal_plan[:, dispatch.CABS], 0)
    supply, demand = (side.repeat(side[:, 2], 0)[:, :2] for side in (supply, demand))
    for expected, actual in ((supply, cabs[:, :2]), (demand, cabs[:, 2:4])):
        assert sorted(actual[actual[:, 0] >= 0].tolist()) == sorted(expected.tolist())
    origin, ready_time, destination, pickup_time, _ = cabs[
        (cabs[:, [0, 2]] >= 0).all(1)
    ].T
    assert (ready_time + travel_times[origin, destination] <= pickup_time).all()
    is_feasible = (
        supply[:, 1:] + travel_times[np.ix_(supply[:, 0], demand[:, 0])] <= demand[:, 1]
    )
    assert len(origin) == compute_max_matching_size(is_feasible)


def test_cab_is_reused_when_pickup_time_equals_dropoff_time(spark, make_data):
    def make_trip_pair(first_id: int, start: datetime, gap_seconds: int) -> list[dict]:
        next_start = start + timedelta(seconds=610 + gap_seconds)
        return [
            make_trip(first_id, start, 610),
            make_trip(first_id + 1, next_start, pulocationid=2),
        ]

    gaps = {1: 30, 2: 0, 3: -1}
    trips = [
        t
        for day, gap in gaps.items()
        for t in make_trip_pair(10 * day, datetime(2024, 1, day, 10), gap)
    ]
    plan = build_and_validate_plan(spark, make_data(trips=trips))
    assert plan.groupby("service_date").fleet_size.first().tolist() == [1, 1, 2]


def test_every_trip_has_feasible_cab_assignment(spark, data_dir):
    build_and_validate_plan(spark, data_dir)


@pytest.mark.parametrize("everything_is_large", [False, True])
def test_fleet_size_is_minimal(spark, make_data, monkeypatch, everything_is_large):
    if everything_is_large:
        monkeypatch.setattr(fleet, "MAX_BROADCAST_PAIRS", 0)
        monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 5)
        monkeypatch.setattr(repeat, "COPIES_PER_CHUNK", 5)
    rng = random.Random(11)
    start = datetime(2024, 3, 9, 22)
    trips = [
        make_trip(
            trip_id,
            start + timedelta(seconds=rng.randrange(4 * 3600)),
            rng.randint(300, 2400),
            pulocationid=rng.choice([*range(1, 10), 999]),
            dolocationid=rng.choice([*range(1, 10), None]),
        )
        for trip_id in range(400)
    ]
    trips += [
        make_trip(1000 + n, start + timedelta(minutes=n // 20 * 45)) for n in range(40)
    ]
    data_dir = make_data(trips=trips)

    deadhead_lookup = get_deadhead_times(spark, data_dir)
    for _, daily_plan in build_and_validate_plan(spark, data_dir).groupby(
        "service_date"
    ):
        dropoffs = daily_plan[["dropoff_second", "dropoff_zone_id"]].to_numpy()
        arrivals = dropoffs[:, :1] + deadhead_lookup(
            dropoffs[:, 1:], daily_plan.pickup_zone_id.to_numpy()
        )
        matching_size = compute_max_matching_size(
            arrivals <= daily_plan.pickup_second.to_numpy()
        )
        assert daily_plan.fleet_size.iloc[0] == len(daily_plan) - matching_size


@pytest.mark.usefixtures("nothing_is_small")
def test_ranked_trips_are_not_reshuffled(spark, make_data, monkeypatch, capsys):
    def explain_and_materialize(df, label):
        df.explain()
        return materialize(df, label)

    monkeypatch.setattr(fleet, "materialize", explain_and_materialize)
    fleet.minimum_fleet_plan(spark, make_data(trips=[make_trip()]))
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line
    ]
    assert shuffles
    assert not [line for line in shuffles if "rank" in line]

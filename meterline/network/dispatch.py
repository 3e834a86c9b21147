"""Bipartite matching solver for the fleet plan: assigns available cabs to later pickups.

A plan is a matrix of cab counts with the columns `PLAN_COLUMNS`, where zones are indexes into a
travel time matrix. A row without a `to` zone holds spare cabs, a row without a `from` zone holds
unmet pickups, and a row with both is a handover (a dropoff matched to a pickup). Candidate pairs
are never enumerated: a cab that can reach a zone by a given time can serve any later pickup there.
"""

from bisect import bisect
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PLAN_COLUMNS = ("from_zone", "from_second", "to_zone", "to_second", "cabs")
OFFSET_COLUMNS = ("from_offset", "to_offset")
FROM_ZONE, FROM_SECOND, TO_ZONE, TO_SECOND, CABS = range(5)
NO_ZONE = -1


def run(step: Callable, rows: pa.Table, drives: pa.Table) -> pa.Table:
    """Apply a solver step to one block of a day's plan.

    The input and output tables use zone ids and nulls instead of matrix indexes and `NO_ZONE`.
    A handover's `OFFSET_COLUMNS` count the cabs in preceding handovers with the same zone and
    second on that side.
    """
    endpoint_zones = pa.chunked_array(rows["from_zone"].chunks + rows["to_zone"].chunks)
    zones = endpoint_zones.drop_null().unique().sort().cast(pa.int64())

    def encode_column(table: pa.Table, name: str) -> np.ndarray:
        values = (
            pc.index_in(table[name], zones) if name.endswith("_zone") else table[name]
        )
        return values.fill_null(NO_ZONE).to_numpy().astype(np.int64)

    # An extra row and column absorb the travel times of zones that are not in this block.
    travel = np.full((len(zones) + 1, len(zones) + 1), np.inf, order="F")
    travel[encode_column(drives, "from_zone"), encode_column(drives, "to_zone")] = (
        encode_column(drives, "best_seconds")
    )
    np.fill_diagonal(travel, 0)
    plan = _aggregate_plan(
        step(
            _aggregate_plan(
                np.column_stack([encode_column(rows, n) for n in PLAN_COLUMNS])
            ),
            travel,
        )
    )

    result = {"day": pa.repeat(rows["day"][0], len(plan)), "cabs": plan[:, CABS]}
    is_missing_zone = plan[:, [FROM_ZONE, TO_ZONE]] == NO_ZONE
    for zone_col, null_mask in zip((FROM_ZONE, TO_ZONE), is_missing_zone.T):
        result[PLAN_COLUMNS[zone_col]] = zones.take(
            pa.array(plan[:, zone_col], mask=null_mask)
        )
        result[PLAN_COLUMNS[zone_col + 1]] = pa.array(
            plan[:, zone_col + 1], mask=null_mask
        )
    matched_cabs = np.where(is_missing_zone.any(1), 0, plan[:, CABS])
    for zone_col, name in zip((FROM_ZONE, TO_ZONE), OFFSET_COLUMNS):
        result[name] = _cumulative_cab_offsets(
            np.roll(plan[:, :CABS], -zone_col, axis=1), matched_cabs
        )
    empty_seconds = pa.array(
        travel[plan[:, FROM_ZONE], plan[:, TO_ZONE]], mask=is_missing_zone.any(1)
    )
    return pa.table({**result, "empty_seconds": empty_seconds.cast(pa.int64())})


def send_nearest_cabs(plan: np.ndarray, travel: np.ndarray) -> np.ndarray:
    """Greedily assign spare cabs to unmet pickups, approximating a maximum matching.

    `travel[a, b]` is the empty travel time from zone a to zone b, or infinity if no route is known.
    """
    is_spare = plan[:, TO_ZONE] == NO_ZONE
    is_unmet = plan[:, FROM_ZONE] == NO_ZONE
    return np.vstack(
        [
            plan[~is_spare & ~is_unmet],
            *_assign_nearest_cabs(plan[is_unmet], plan[is_spare], travel),
        ]
    )


def with_most_handovers(plan: np.ndarray, travel: np.ndarray) -> np.ndarray:
    """Extend a plan to a maximum matching by applying augmenting paths until none remain.

    An unmet pickup takes the cab of a pickup one BFS level closer to the spare cabs. The displaced
    pickup is reassigned the same way, down to level 0. Each pass matches at least one more pickup,
    and usually many.
    """
    while True:
        levels = _compute_bfs_levels(plan, travel)
        is_unmet = plan[:, FROM_ZONE] == NO_ZONE
        max_level = levels[is_unmet].max(initial=NO_ZONE)
        if max_level == NO_ZONE:
            return plan
        parts = [plan[(levels == NO_ZONE) | (~is_unmet & (levels >= max_level))]]
        unmet = plan[:0]
        for level in range(max_level, 0, -1):
            unmet = np.vstack([unmet, plan[is_unmet & (levels == level)]])
            *resolved, unmet = _assign_nearest_cabs(
                unmet, plan[~is_unmet & (levels == level - 1)], travel
            )
            parts += resolved
        plan = np.vstack(parts)


def _aggregate_plan(plan: np.ndarray) -> np.ndarray:
    """Sort the plan deterministically and sum the cab counts for each pair of endpoints."""
    plan = plan[np.lexsort(plan.T[:CABS])]
    group_starts = np.flatnonzero(
        np.append(True, np.diff(plan[:, :CABS], axis=0).any(1))
    )
    return np.column_stack(
        [plan[group_starts, :CABS], np.add.reduceat(plan[:, CABS], group_starts)]
    )


def _cumulative_cab_offsets(endpoints: np.ndarray, cabs: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of `cabs` per first endpoint, ordered by the other one."""
    order = np.lexsort(endpoints.T[::-1])
    prefix_sums = np.cumsum(cabs[order]) - cabs[order]
    is_group_start = np.append(True, np.diff(endpoints[order, :2], axis=0).any(1))
    offsets = np.empty_like(prefix_sums)
    offsets[order] = prefix_sums - np.maximum.accumulate(prefix_sums * is_group_start)
    return offsets


def _compute_bfs_levels(plan: np.ndarray, travel: np.ndarray) -> np.ndarray:
    """Return each row's BFS level from the spare cabs (level 0), or `NO_ZONE` if unreachable.

    The cabs at one level can serve the pickups at the next.
    """
    from_zone, from_second, to_zone, to_second, _ = np.ascontiguousarray(plan.T)
    levels = np.where(to_zone == NO_ZONE, 0, NO_ZONE)
    frontier = np.flatnonzero(levels == 0)
    unvisited = np.flatnonzero(levels)
    earliest_ready = np.full(len(travel), np.inf)
    level = 0
    while len(supply_rows := frontier[from_zone[frontier] != NO_ZONE]):
        level += 1
        np.minimum.at(
            earliest_ready,
            from_zone[supply_rows],
            from_second[supply_rows].astype(float),
        )
        earliest_arrivals = (earliest_ready[:, None] + travel).min(0)
        is_reachable = earliest_arrivals[to_zone[unvisited]] <= to_second[unvisited]
        frontier = unvisited[is_reachable]
        unvisited = unvisited[~is_reachable]
        levels[frontier] = level
    return levels


def _assign_nearest_cabs(
    demand: np.ndarray, supply: np.ndarray, travel: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Serve each pickup from the nearest feasible zone, using its latest cab that arrives in time.

    Returns the new handovers, the remaining rows of both inputs, and the displaced pickups whose
    cabs were reassigned.
    """
    demand = demand[np.lexsort((demand[:, TO_ZONE], demand[:, TO_SECOND]))]
    supply = supply[np.lexsort((supply[:, FROM_SECOND], supply[:, FROM_ZONE]))]
    ready_at = supply[:, FROM_SECOND].tolist()
    available = supply[:, CABS].tolist()
    bounds = np.searchsorted(supply[:, FROM_ZONE], np.arange(len(travel) + 1)).tolist()
    queues = [list(range(start, end)) for start, end in zip(bounds, bounds[1:])]
    earliest_ready = np.array(
        [ready_at[queue[0]] if queue else np.inf for queue in queues], float
    )
    assignments = []
    for demand_idx, (zone, second, needed) in enumerate(demand[:, TO_ZONE:].tolist()):
        travel_times = travel[:, zone]
        while (
            needed
            and (
                feasible_zones := (earliest_ready + travel_times <= second).nonzero()[0]
            ).size
        ):
            origin = feasible_zones[travel_times[feasible_zones].argmin()]
            queue = queues[origin]
            position = (
                bisect(
                    queue, second - int(travel_times[origin]), key=ready_at.__getitem__
                )
                - 1
            )
            supply_idx = queue[position]
            cabs = min(available[supply_idx], needed)
            assignments.append((supply_idx, demand_idx, cabs))
            available[supply_idx] -= cabs
            needed -= cabs
            if not available[supply_idx]:
                del queue[position]
                earliest_ready[origin] = ready_at[queue[0]] if queue else np.inf

    supply_idx, demand_idx, cabs = np.array(assignments, np.int64).reshape(-1, 3).T
    handovers = np.column_stack(
        [supply[supply_idx, :TO_ZONE], demand[demand_idx, TO_ZONE:CABS], cabs]
    )
    displaced = np.column_stack(
        [np.full((len(cabs), 2), NO_ZONE), supply[supply_idx, TO_ZONE:CABS], cabs]
    )
    supply[:, CABS] = available
    np.subtract.at(demand[:, CABS], demand_idx, cabs)
    remaining = np.vstack([supply, demand])
    return (
        handovers,
        remaining[remaining[:, CABS] > 0],
        displaced[displaced[:, TO_ZONE] != NO_ZONE],
    )

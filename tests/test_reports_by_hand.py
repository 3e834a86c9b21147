"""Test each report's edge cases against hand-calculated expected rows.

The default `make_trip()` runs from zone 1 to zone 2, both in Harbour, on a Saturday at 10:00. It
covers 2 miles in 10 minutes for a $10 fare.
"""

import math
from datetime import date, datetime, timedelta

from tests.support import SATURDAY_MORNING, make_trip, make_trips_varying

MONDAY = datetime(2024, 1, 8)


def timestamp_after(seconds: float, start: datetime = SATURDAY_MORNING) -> datetime:
    return start + timedelta(seconds=seconds)


def test_top_boroughs_breaks_ties_by_code_point_with_nulls_last(rows_of):
    trips = make_trips_varying("pulocationid", [4, 999, 6, 8, 8, 7])
    assert rows_of("top_boroughs", trips) == [
        (1, "N/A", 2, 20),
        (2, "Unknown", 1, 10),
        (3, "Upland", 1, 10),
    ]


def test_payment_stats_map_unknown_codes_to_other_and_ignore_non_finite_tips(rows_of):
    trips = make_trips_varying("tip_amount", [2.0, math.inf]) + make_trips_varying(
        "payment_type", [5, None]
    )
    assert rows_of("payment_type_stats", trips) == [
        ("Harbour", "card", 2, 0.5, 20, 1, 2, 0.1),
        ("Harbour", "other", 2, 0.5, 20, 0, 0, 0),
    ]


def test_cube_distinguishes_null_borough_from_subtotal(rows_of):
    rows = rows_of(
        "dashboard_cube", [make_trip(), make_trip(pulocationid=None, fare_amount=30.0)]
    )
    assert len(rows) == 12
    assert [row for row in rows if row[0] in (3, 7)] == [
        (3, None, None, None, 1, 30, 30, 30, 30, 2, 10),
        (3, "Harbour", None, None, 1, 10, 10, 10, 10, 2, 10),
        (7, None, None, None, 2, 40, 10, 30, 20, 2, 10),
    ]


def test_tied_zones_share_rank_and_peak_hour_ties_use_earliest(rows_of):
    trips = [
        make_trip(start=timestamp_after(3600)),
        *make_trips_varying("pulocationid", [1, 2, 2, 999]),
    ]
    assert rows_of("zone_ranking", trips)[:4] == [
        (1, "Harbour", "Old Quay", 2, 20, 0.5, 1, 10),
        (2, "Harbour", "Fish Market", 2, 20, 0.5, 1, 10),
        (3, "Harbour", "Fish Market", 0, 0, 0, 3, None),
        (4, "Évenholm", 'The "Mile", East', 0, 0, None, 1, None),
    ]


def test_reverse_flow_matching_is_null_safe(rows_of):
    trips = [
        *make_trips_varying("dolocationid", [None, 9, 999, 2]),
        make_trip(pulocationid=None),
    ]
    assert rows_of("borough_flow_matrix", trips) == [
        (None, "Harbour", 1, 10, 2, 10, 1, 3),
        ("Harbour", None, 3, 10, 2, 10, 0.75, 1),
        ("Harbour", "Harbour", 1, 10, 2, 10, 0.25, 1),
    ]


def test_top_routes_limits_to_ten_and_breaks_ties_by_id(rows_of):
    rows = rows_of(
        "top_routes", make_trips_varying("dolocationid", [*range(1, 12), 11, None])
    )
    assert rows[0] == ("Harbour", 1, 1, 1, 11, "Old Quay", None, 2, 20)
    assert [row[4] for row in rows] == [11, *range(1, 10)]


def test_heatmap_includes_every_hour_and_computes_ratios_from_totals(rows_of):
    last_second = timestamp_after(-1, MONDAY)
    rows = rows_of(
        "weekday_hour_heatmap",
        [make_trip(1, last_second), make_trip(2, last_second, 1800)],
    )
    assert (len(rows), rows[0]) == (168, (1, 0, 0, None, None, None))
    assert [row for row in rows if row[2]] == [(1, 23, 2, 10, 6, 0.5)]


def test_daily_trend_windows_use_calendar_days(rows_of):
    days = [datetime(2024, 1, 25), datetime(2024, 1, 31), *[datetime(2024, 2, 1)] * 2]
    assert rows_of("daily_borough_trend", make_trips_varying("start", days)) == [
        ("Harbour", date(2024, 1, 25), 1, 10, 0.142857, 0, None, 10),
        ("Harbour", date(2024, 1, 31), 1, 10, 0.285714, 0, None, 20),
        ("Harbour", date(2024, 2, 1), 2, 20, 0.428571, 1, 2, 20),
    ]


def test_trip_between_airports_counts_for_both(rows_of):
    inter_airport_trip = make_trip(
        pulocationid=5, dolocationid=6, ratecodeid=2, passenger_count=3
    )
    trips = [
        inter_airport_trip,
        make_trip(pulocationid=None, dolocationid=5),
        make_trip(),
    ]
    assert rows_of("airport_traffic", trips) == [
        (5, "from", "Upland", "North Field", 1, 3, 10, 10, 1),
        (5, "to", None, "North Field", 1, 1, 10, 10, 0),
        (6, "to", "Évenholm", "South Field", 1, 3, 10, 10, 1),
    ]


def test_distance_band_includes_lower_bound_and_ratios_round_half_up(rows_of):
    trips = [
        make_trip(fare_amount=5.35),
        make_trip(trip_distance=1.0),
        make_trip(trip_distance=1.99),
    ]
    assert rows_of("distance_band_prices", trips) == [
        ("Harbour", 1, 2, 10, 0, 7.515, 1),
        ("Harbour", 2, 1, 5.35, None, 2.68, 0.53),
    ]


def test_running_balance_resets_at_midnight(rows_of):
    trips = [
        make_trip(1, timestamp_after(-600, MONDAY), dolocationid=1),
        make_trip(2, timestamp_after(-3601, MONDAY), dolocationid=None),
    ]
    assert rows_of("zone_hourly_balance", trips) == [
        (1, datetime(2024, 1, 7, 22), 1, 0, -1, -1),
        (1, datetime(2024, 1, 7, 23), 1, 0, -1, -2),
        (1, MONDAY, 0, 1, 1, 1),
    ]


def test_route_quantiles_interpolate_with_duplicate_values(rows_of):
    trips = [
        make_trip(seconds=60 * minutes, fare_amount=5.0 + minutes)
        for minutes in (1, 1, 3, 13)
    ]
    assert rows_of(
        "route_travel_times", trips + make_trips_varying("dolocationid", [1, None])
    ) == [
        (1, 1, 1, 10, 10, 10),
        (1, 2, 4, 2, 10, 7),
    ]


def test_spike_requires_score_of_three_and_four_weeks_of_history(rows_of):
    weeks = [SATURDAY_MORNING + timedelta(weeks=n) for n in range(5)]
    trips = [make_trip(start=start, pulocationid=None) for start in weeks] + [
        make_trip(start=weeks[3])
    ] * 9
    trips += [make_trip(start=weeks[4], pulocationid=zone) for zone in (2, 2, 2, 3, 3)]
    assert rows_of("demand_spikes", trips) == [(2, weeks[4], 3, 0, 3)]


def test_peak_concurrency_uses_half_open_intervals_split_at_midnight(rows_of):
    trips = make_trips_varying(
        "start", [timestamp_after(seconds, MONDAY) for seconds in (-900, -300, 299.9)]
    )
    assert rows_of("peak_concurrent_trips", trips) == [
        (date(2024, 1, 7), 1, timestamp_after(-900, MONDAY), 900),
        (date(2024, 1, 8), 2, timestamp_after(299, MONDAY), 900),
    ]


def test_wait_time_must_be_positive_and_at_most_one_hour(rows_of):
    waits = {2: 0, 3: 3600, 4: 3601}
    trips = [make_trip(dolocationid=zone) for zone in waits]
    trips += [
        make_trip(1, timestamp_after(600 + s), pulocationid=z, dolocationid=None)
        for z, s in waits.items()
    ]
    assert rows_of("wait_for_next_pickup", trips) == [
        (2, 10, 1, 0, None, None),
        (3, 10, 1, 1, 3600, 3600),
        (4, 10, 1, 0, None, None),
    ]


def test_shareable_trips_are_limited_to_600_second_gap_and_six_passengers(rows_of):
    first = make_trip(1, passenger_count=5)
    trips = [
        first,
        first,
        make_trip(2, timestamp_after(600.9)),
        make_trip(3, timestamp_after(1201)),
        make_trip(4, passenger_count=6),
    ]
    assert rows_of("shareable_trips", trips) == [(1, 4, 2, 1, 0.5)]


def test_heavy_route_threshold_is_one_thousandth_of_trips(rows_of):
    trips = make_trips_varying("dolocationid", [2] * 2996 + [3, 3, 3, 4, None])
    assert rows_of("approx_heavy_routes", trips) == [
        (1, 2, 2996, 3000),
        (1, 3, 3, 3000),
    ]


def test_outer_fleet_cleaning_uses_fractional_passenger_counts(rows_of):
    times = {
        "lpep_pickup_datetime": timestamp_after(0),
        "lpep_dropoff_datetime": timestamp_after(90),
    }
    outer_trips = [
        make_trip(fare_amount=8, tip_amount=0, passenger_count=n, **times)
        for n in (0.5, 6.5)
    ]
    assert rows_of(
        "two_fleet_borough_stats", [make_trip()] * 3, outer_trips=outer_trips
    ) == [
        ("main", "Harbour", 3, 10, 2, 10, 30, 0.75),
        ("outer", "Harbour", 1, 8, 2, 1.5, 8, 0.25),
    ]

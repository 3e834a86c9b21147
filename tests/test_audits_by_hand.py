"""Test each audit on a few boundary-case trips, against hand-computed expected rows."""

import math
from datetime import date, datetime, timedelta

from meterline.quality.repair import rejected_trip_repair
from tests.support import SATURDAY_MORNING, make_trip, make_trips_varying, update, void

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


def test_zero_distance_fails_two_rules_and_is_not_a_single_rule_failure(rows_of):
    trips = [
        make_trip(trip_distance=0.0),
        make_trip(passenger_count=None),
        make_trip(seconds=10_800),
        make_trip(),
    ]
    assert rows_of("rule_failure_counts", trips) == [
        (1, "distance", 4, 1, 0, 0, 0.25),
        (1, "duration", 4, 1, 0, 1, 0.25),
        (1, "fare", 4, 0, 0, 0, 0),
        (1, "fare_per_mile", 4, 1, 0, 0, 0.25),
        (1, "passengers", 4, 1, 1, 1, 0.25),
    ]


def test_column_profile_normalizes_negative_zero_and_treats_non_finite_as_missing(
    rows_of,
):
    trips = make_trips_varying(
        "extra", [0.0, -0.0, -1.0, 5.0, math.nan, math.inf, None]
    )
    rows = {row[1]: row[2:] for row in rows_of("column_profile", trips)}
    assert rows["extra"] == (7, 3, 2, 1, 3, -1, 5, 1)
    assert rows["airport_fee"] == (7, 7, 0, 0, 0, None, None, None)


def test_charges_are_compared_in_whole_cents(rows_of):
    trips = make_trips_varying("total_amount", [10.004, 10.005, 7.5, None, 2e9])
    assert rows_of("charge_reconciliation", trips) == [
        (1, JANUARY, 5, 2, 1, 1, -249, 250)
    ]


def test_placeholder_zone_without_trips_is_reported_as_unused(rows_of):
    trips = [
        *make_trips_varying("pulocationid", [None, 1, 7, 999]),
        make_trip(file_month=MARCH),
    ]
    rows = {
        row[1]: row[2:]
        for row in rows_of("zone_coverage_audit", trips)
        if row[0] == "pickup"
    }
    assert [rows[zone_id] for zone_id in (None, 1, 7, 8, 999)] == [
        ("null_id", 1, JANUARY, JANUARY),
        ("ok", 2, JANUARY, MARCH),
        ("placeholder", 1, JANUARY, JANUARY),
        ("unused", 0, None, None),
        ("not_in_lookup", 1, JANUARY, JANUARY),
    ]


def test_lineage_includes_sources_with_no_valid_trips(rows_of):
    trips = [
        make_trip(),
        make_trip(vendorid=None, fare_amount=30.0),
        make_trip(pulocationid=9, fare_amount=0.0),
    ]
    assert rows_of("borough_stats_lineage", trips) == [
        (None, JANUARY, 1, 1, 0, 0, None, None, None),
        ("Harbour", JANUARY, None, 1, 1, 30, 0.75, SATURDAY_MORNING, SATURDAY_MORNING),
        ("Harbour", JANUARY, 1, 1, 1, 10, 0.25, SATURDAY_MORNING, SATURDAY_MORNING),
    ]


def test_fare_outliers_are_strictly_beyond_three_iqrs(rows_of):
    trips = make_trips_varying(
        "fare_amount", [6.99, 7.0, 14.0, 14.005, *[10.0, 11.0] * 4]
    )
    assert rows_of("route_fare_outliers", trips) == [
        (0, 1, 2, 699, 1000, 1100, "low"),
        (3, 1, 2, 1401, 1000, 1100, "high"),
    ]


def test_refund_matching_is_one_to_one_and_null_keys_never_match(rows_of):
    trips = make_trips_varying("fare_amount", [-10.0, 10.0, -10.0])
    trips += [
        make_trip(7, vendorid=None),
        make_trip(8, vendorid=None, fare_amount=-10.0),
    ]
    assert rows_of("refund_matching", trips) == [
        (0, 10, 1, True),
        (2, 10, None, None),
        (8, 10, None, None),
    ]


def test_drift_skips_months_without_trips(rows_of):
    trips = make_trips_varying("fare_amount", [10.0, 10.0, 10.0, 30.0])
    trips += [make_trip(fare_amount=fare, file_month=MARCH) for fare in (10.0, 20.0)]
    assert rows_of("monthly_drift", trips) == [
        (MARCH, "distance", JANUARY, 2, 2, 2, 0),
        (MARCH, "duration", JANUARY, 2, 10, 10, 0),
        (MARCH, "fare", JANUARY, 2, 15, 15, 0.25),
    ]


def test_revenue_bridge_and_duplicate_rides_use_same_dedup_key(rows_of):
    rides = [make_trip(1), make_trip(2, trip_distance=3.0)]
    assert rows_of("duplicate_rides", rides) == []
    assert rows_of("revenue_bridge", rides) == [("Harbour", 20, 0, 0, 0, 20, 2)]

    records = [
        *rides,
        make_trip(1),
        make_trip(3),
        *[make_trip(4, fare_amount=-10.0)] * 2,
    ]
    assert rows_of("duplicate_rides", records)[0] == (1, 3, 2, 1, 10)
    assert rows_of("revenue_bridge", records) == [("Harbour", 40, 10, 10, 10, 10, 1)]


def test_rule_sweep_varies_one_bound_at_a_time(rows_of):
    trips = [
        *make_trips_varying("passenger_count", [3, 4, 9]),
        make_trip(passenger_count=1, seconds=12_000),
    ]
    assert [
        row[1:] for row in rows_of("rule_bound_sweep", trips) if row[0] == "passengers"
    ] == [
        (0.5, 3, 1, 10),
        (0.75, 4, 2, 20),
        (1, 6, 2, 20),
        (1.5, 9, 3, 30),
        (2, 12, 3, 30),
    ]


def test_corrected_fields_uses_latest_update(rows_of):
    latest_trip = make_trip(1, fare_amount=12.0, extra=1.0, tip_amount=None)
    updates = [
        update(2, latest_trip),
        update(1, make_trip(1, passenger_count=2)),
        void(3, 2),
    ]
    rows = rows_of(
        "corrected_fields", [make_trip(1), make_trip(2)], trip_updates=updates
    )
    assert [row for row in rows if any(row[3:])] == [
        (1, "extra", 1, 0, 1, 0),
        (1, "fare_amount", 1, 1, 0, 0),
        (1, "tip_amount", 1, 0, 0, 1),
    ]


def test_clock_faults_allows_records_up_to_one_month_late(rows_of):
    pickup_times = [
        datetime(2023, 11, 30, 23, 59),
        datetime(2023, 12, 1),
        datetime(2024, 2, 1),
    ]
    trips = [
        *make_trips_varying("start", pickup_times),
        *make_trips_varying("seconds", [0.9, -1, -5]),
    ]
    trips.append(make_trip(tpep_dropoff_datetime=None))
    assert rows_of("clock_faults", trips) == [(1, JANUARY, 7, 1, 1, 2, 1, 1, 1)]


def test_delay_bucket_lower_bound_is_inclusive(rows_of):
    dropoff = make_trip()["tpep_dropoff_datetime"]
    delays = [-5, 3599, 3600, 86_400]
    updates = [
        update(n, make_trip(), dropoff + timedelta(seconds=s))
        for n, s in enumerate(delays)
    ]
    assert rows_of(
        "update_delays", [], trip_updates=[*updates, updates[0], void(9, 1)]
    ) == [
        (1, 0, 2, 0.5),
        (1, 1, 1, 0.75),
        (1, 24, 1, 1),
    ]


def test_feed_gap_requires_over_600_seconds_and_20_other_records_strictly_inside(
    rows_of,
):
    def to_timestamp(offset_seconds: int) -> datetime:
        return datetime(2024, 1, 1) + timedelta(seconds=offset_seconds)

    sparse_offsets = [0, 600, 1201, 1802]
    dense_offsets = [300] * 20 + [1200] * 20 + [1201] + [1500] * 19 + [1803] * 20
    trips = [
        make_trip(n, to_timestamp(s), vendorid=1 + (n >= len(sparse_offsets)))
        for n, s in enumerate(sparse_offsets + dense_offsets)
    ]
    assert rows_of("feed_gaps", [*trips, trips[50]]) == [
        (1, to_timestamp(600), to_timestamp(1201), 601, 20, 1, False),
        (1, to_timestamp(1802), datetime(2024, 2, 1), 31 * 86_400 - 1802, 20, 1, True),
    ]


def test_missing_values_are_imputed_with_route_lower_median(
    spark, make_data, output_dir
):
    valid_trips = [
        make_trip(1, trip_distance=1.0),
        make_trip(2, passenger_count=4, trip_distance=3.0),
    ]
    valid_trips += [
        make_trip(3, passenger_count=5, trip_distance=9.0, dolocationid=None)
    ] * 3
    incomplete_trips = [
        make_trip(4, passenger_count=None, trip_distance=math.nan),
        make_trip(5, passenger_count=0, dolocationid=None),
        make_trip(6, passenger_count=7, trip_distance=0.0),
    ]
    result_df = rejected_trip_repair(
        spark, make_data(trips=valid_trips + incomplete_trips), output_dir
    )
    assert sorted(result_df.collect()) == [
        (4, 1, 1.0, "both", "route", 2, True),
        (5, 4, 2.0, "passengers", "all", 3, True),
        (6, 7, 1.0, "distance", "route", 2, False),
    ]
    repaired_df = spark.read.parquet(f"{output_dir}/repaired_trips")
    audit_columns = [
        "trip_id",
        "passenger_count",
        "original_passenger_count",
        "missing_values",
    ]
    assert sorted(repaired_df.select(audit_columns).collect())[2:] == [
        (3, 5, 5, None),
        (4, 1, None, "both"),
        (5, 4, 0, "passengers"),
    ]
    assert spark.read.parquet(f"{output_dir}/repair_report").collect() == [(2, 20.0)]

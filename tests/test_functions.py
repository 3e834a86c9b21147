"""Tests for rounding, timezone-naive timestamp arithmetic and cleaning rule boundaries."""

import itertools
import math
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from meterline.functions import csv_text
from meterline.functions.clock import epoch_second, epoch_to_timestamp
from meterline.functions.measures import calendar_fields
from meterline.functions.money import round_to_cents
from meterline.functions.rules import TripRules
from meterline.operators.cleaning import kept_trips, with_measures
from meterline.quality.rejects import find_rejected_trips
from meterline.sources.tables import create_inline_table
from tests.support import create_dataframe, make_trip


def evaluate_expression(spark, values, data_type, expression):
    df = create_inline_table(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def round_half_up(amount: float) -> float:
    return float(
        Decimal(repr(amount)).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
        )
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.integers(-(10**14), 10**14), min_size=50),
    st.lists(st.floats(-1e12, 1e12)),
)
def test_rounding_matches_decimal_half_up(spark, cents, random_amounts):
    midpoints = [(cent + 0.5) / 100 for cent in [*cents, *range(-300, 300)]]
    neighbours = [
        math.nextafter(x, toward) for x in midpoints for toward in (-math.inf, math.inf)
    ]
    amounts = [*midpoints, *neighbours, *random_amounts, 1e300, 1234567890123.456]
    rounded = evaluate_expression(spark, amounts, "double", round_to_cents("x"))
    assert rounded == [round_half_up(amount) for amount in amounts]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=20))
def test_timestamps_truncate_to_seconds_without_timezone_shift(spark, times):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 700_000)
    times = [*times, in_dst_gap, datetime(1969, 12, 31, 23, 59, 59, 1)]
    truncated = evaluate_expression(
        spark, times, "timestamp_ntz", epoch_to_timestamp(epoch_second("x"))
    )
    assert truncated == [time.replace(microsecond=0) for time in times]
    fields = evaluate_expression(
        spark, times, "timestamp_ntz", array(*calendar_fields("x").values())
    )
    assert fields == [
        [t.hour, t.isoweekday() % 7 + 1, t.isoweekday() > 5] for t in times
    ]


BOUNDARY_CASES = [
    ({}, None),
    ({"trip_distance": 99.99}, None),
    ({"trip_distance": 100.0}, "distance"),
    ({"trip_distance": 0.0}, "distance,fare_per_mile"),
    ({"trip_distance": None}, "distance,fare_per_mile"),
    ({"trip_distance": -1.0}, "distance"),
    ({"fare_amount": 0.0}, "fare"),
    ({"fare_amount": math.nan}, "fare,fare_per_mile"),
    ({"fare_amount": 999.99, "trip_distance": 50.0}, None),
    ({"fare_amount": 1000.0, "trip_distance": 50.0}, "fare"),
    ({"passenger_count": 6}, None),
    ({"passenger_count": 7}, "passengers"),
    ({"passenger_count": 0}, "passengers"),
    ({"passenger_count": None}, "passengers"),
    ({"seconds": 1}, None),
    ({"seconds": 0.9}, "duration"),
    ({"seconds": -60}, "duration"),
    ({"seconds": 10799}, None),
    ({"seconds": 10800}, "duration"),
    ({"tpep_dropoff_datetime": None}, "duration"),
    ({"fare_amount": 49.994, "trip_distance": 1.0}, None),
    ({"fare_amount": 49.995, "trip_distance": 1.0}, "fare_per_mile"),
    ({"pulocationid": None, "dolocationid": 999}, None),
]


def test_cleaning_rules_at_boundary_values(spark):
    records = [
        make_trip(index, **overrides)
        for index, (overrides, _) in enumerate(BOUNDARY_CASES)
    ]
    trips = create_dataframe(spark, "trips", records)
    outcomes = [(row.trip_id, None) for row in kept_trips(trips).collect()]
    outcomes += [
        (row.trip_id, row.reasons) for row in find_rejected_trips(trips).collect()
    ]
    assert [reasons for _, reasons in sorted(outcomes)] == [
        case[1] for case in BOUNDARY_CASES
    ]


@pytest.mark.parametrize("bound", [5, 5.004, 5.01])
def test_custom_fare_per_mile_bound_applies_to_rounded_ratio(spark, bound):
    fares = [4.99 + step / 1000 for step in range(30)]
    trips = create_dataframe(
        spark, "trips", [make_trip(fare_amount=f, trip_distance=1.0) for f in fares]
    )
    clean_rows = kept_trips(trips, TripRules(max_fare_per_mile=bound)).collect()
    assert sorted(row.fare_amount for row in clean_rows) == [
        f for f in fares if round_half_up(f) < bound
    ]


def test_derived_measures_match_expected_values(spark):
    saturday = datetime(2024, 1, 6, 10)
    records = [
        make_trip(1, saturday, 420, fare_amount=10.005, trip_distance=3.0),
        make_trip(
            2, saturday + timedelta(days=2), 0, fare_amount=2.675, trip_distance=1.0
        ),
        make_trip(3, datetime(2024, 3, 10, 1, 30), 7200),
        make_trip(4, tpep_pickup_datetime=None),
    ]
    result = with_measures(create_dataframe(spark, "trips", records)).orderBy("trip_id")
    assert [row[-6:] for row in result.collect()] == [
        (7.0, 3.34, 1.43, 10, 7, 1),
        (0.0, 2.68, None, 10, 2, 0),
        (120.0, 5.0, 0.08, 1, 1, 1),
        (None, 5.0, None, None, None, 0),
    ]


def test_date_regex_matches_exactly_the_valid_dates():
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    candidates = itertools.product([0, 2023, 2024], range(14), range(33))
    for year, month, day in [*candidates, *((year, 2, 29) for year in range(10_000))]:
        matches = re.fullmatch(csv_text.DATE, f"{year:04d}-{month:02d}-{day:02d}")
        assert bool(matches) == is_valid_date(year, month, day), (year, month, day)

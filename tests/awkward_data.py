"""Synthetic edge-case test data with many ties and deliberately invalid values."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, isfinite, nan

from tests.support import make_trip, update, void

# Timestamps near midnight, month end, the DST gap, the Unix epoch and the min and max dates.
_BASE_TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 20),
    datetime(2024, 2, 29, 23, 40),
    datetime(2024, 3, 10, 1, 40),
    datetime(2024, 3, 10, 23, 30),
    datetime(1969, 12, 31, 23, 30),
    datetime(1, 1, 2, 0, 0),
    datetime(9999, 12, 29, 23, 30),
    *[
        datetime(2024, 3, 26, 8) - timedelta(weeks=weeks)
        for weeks in (0, 0, 0, 1, 2, 3, 4)
    ],
]
_MONTHS = [date(2023, 11, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)]
_ZONE_IDS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 999, -1, 2**62, None]
_EDGE_CASE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    1e300,
    1e9,
    -1e9 - 1,
    0.005,
    -2.675,
    1.005,
    1e-7,
]
_EDGE_CASE_VALUES = {
    "vendorid": [None],
    "tpep_pickup_datetime": [None],
    "tpep_dropoff_datetime": [None],
    "passenger_count": [None, 0, 7, -1],
    "ratecodeid": [None, 2, 2, 99],
    "store_and_fwd_flag": ["", "Y ", "n"],
    "payment_type": [None, 0, 3, 4, 5, -7],
    "trip_distance": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        -1.0,
        100.0,
        99.99,
        1.0,
        5.0,
        1e-300,
    ],
    "fare_amount": [
        *_EDGE_CASE_AMOUNTS,
        1000.0,
        999.99,
        49.995,
        49.994,
        99.99,
        2.675,
        10.005,
    ],
    "tip_amount": _EDGE_CASE_AMOUNTS,
    "extra": _EDGE_CASE_AMOUNTS,
    "total_amount": _EDGE_CASE_AMOUNTS,
}

_CSV_TIMESTAMPS = "2023-10-01 00:02:20,2023-10-01 00:09:23"
ARCHIVE_LINES = {
    f"{_CSV_TIMESTAMPS},1,1.70,214,28,10.20,": "ok",
    f'{_CSV_TIMESTAMPS},"-1","007",0,-0,"-10.20"," a ""quoted"", remark "\r': "ok",
    f'{_CSV_TIMESTAMPS},1,1.7,1,2,9,"' + 'é"",' * 20_000 + '"': "ok",
    f"{_CSV_TIMESTAMPS},1,1.7,1,2,9,two returns\r\r": "ok",
    f"{_CSV_TIMESTAMPS},1,1.7,1,2,9,line separator": "ok",
    '2024-03-10 02:30:00,"",,,,,,""""': "ok",
    ",,,,,,,": "ok",
    f"{_CSV_TIMESTAMPS},1,1.7,1,2,9": "bad_shape",
    f"{_CSV_TIMESTAMPS},1,1.7,1,2,9,,": "bad_shape",
    f'{_CSV_TIMESTAMPS},1,1.7,1,2,9,"open': "bad_shape",
    f'{_CSV_TIMESTAMPS},1,1.7,1,2,9,"closed" late': "bad_shape",
    f'{_CSV_TIMESTAMPS},1,1.7,1,2,9,stray"quote': "bad_shape",
    f'{_CSV_TIMESTAMPS},1,1.7,1,2,9,"' + '""' * 20_000: "bad_shape",
    " ": "bad_shape",
    "\r\r": "bad_shape",
    f"{_CSV_TIMESTAMPS},two,1.7,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS}, 1,1.7,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},+1,1.7,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},١,1.7,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},1\r,1.7,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},1.0,1.7,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},1,1.,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},1,.5,1,2,9,": "bad_value",
    f"{_CSV_TIMESTAMPS},1,1e3,1,2,NaN,": "bad_value",
    f"{_CSV_TIMESTAMPS},1,1.7,1234567890123456789,2,9,": "bad_value",
    "2023-02-29 00:00:00,,,,,,,": "bad_value",
    "2023-10-01 24:00:00,,,,,,,": "bad_value",
    "2023-10-01 23:59:60,,,,,,,": "bad_value",
    "2023-10-01T00:00:00,,,,,,,": "bad_value",
    "2023-10-1 00:00:00,,,,,,,": "bad_value",
    '"tpep_pickup_datetime",,,,,,,': "bad_value",
    "tpep_pickup_datetime,a header in mid-file": None,
    "": None,
    "\r": None,
}
ZONE_LINES = {
    '"LocationID","Borough","Zone","service_zone"\r': None,
    '1,"Harbour","Old Quay","Core"\r': "ok",
    '"2",Harbour,fish market,Core': "ok",
    '4,"Upland","The ""Mile"", East","Outer"\r': "ok",
    '9,"",,""\r': "ok",
    '999,"N/A"," New ","Outer"\r': "ok",
    '3,"Harbour","A","Outer"\r': "repeated_id",
    '003,"Harbour","B","Outer"\r': "repeated_id",
    '1,"Harbour","Old Quay"\r': "malformed",
    '5,"a","b","c","d"\r': "malformed",
    '6,"a","b,"c"\r': "malformed",
    '-7,"a","b","c"\r': "malformed",
    ',"a","b","c"\r': "malformed",
    "\r": None,
}


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trips = _trips(rng)
    return {
        "trips": trips,
        "trip_updates": _random_updates(rng, trips),
        "outer_trips": [_to_outer_trip(_random_trip(rng, 0)) for _ in range(300)],
        "archive_csv_lines": [
            {
                "line_id": line_no,
                "file_name": "old.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(ARCHIVE_LINES, 1)
        ],
        "zone_csv_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(ZONE_LINES, 1)
        ],
    }


def _random_trip(rng: random.Random, trip_id: int) -> dict:
    offset = 300 * rng.randrange(16) + rng.choice([0, 0, 0, 1, -1, 0.5, 0.999999])
    duration_seconds = rng.choice(
        [300, 300, 600, 599, 900, 1799.7, 0, 0.9, 1, -60, 10799, 10800]
    )
    miles = rng.choice([1.0, 2.0, round(rng.uniform(0.3, 25), 2)])
    fare = rng.choice([10.0, 10.0, 12.5, round(3 + 2.5 * miles + rng.random(), 3)])
    tip = rng.choice([0.0, 1.5, 2.25])
    record = make_trip(
        trip_id,
        rng.choice(_BASE_TIMESTAMPS) + timedelta(seconds=offset),
        duration_seconds,
        vendorid=rng.choice([1, 2, 2]),
        passenger_count=rng.randint(1, 6),
        trip_distance=miles,
        pulocationid=rng.choice(_ZONE_IDS),
        dolocationid=rng.choice(_ZONE_IDS),
        payment_type=rng.choice([1, 1, 2]),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=fare + tip + rng.choice([0, 0, 0, 0.01, -3]),
        file_month=rng.choice(_MONTHS),
    )
    for column, values in _EDGE_CASE_VALUES.items():
        if rng.random() < 0.05:
            record[column] = rng.choice(values)
    return record


def _trips(rng: random.Random) -> list[dict]:
    ids = [-(2**63), 2**63 - 1, *range(-5, 3000)]
    trips = [_random_trip(rng, trip_id) for trip_id in ids]
    new_ids = iter(rng.sample(range(10_000, 20_000), 2000))
    for trip in rng.choices(trips[:120], k=500):
        fare = trip["fare_amount"] and trip["fare_amount"] * rng.choice([1, -1])
        passengers = rng.choice([1, None])
        trips.append(
            trip
            | {
                "trip_id": next(new_ids),
                "fare_amount": fare,
                "passenger_count": passengers,
            }
        )
    for i in range(300):
        start = datetime(2024, 1, 30, 12) + timedelta(seconds=600 * i)
        trips.append(
            make_trip(next(new_ids), start, 500, pulocationid=77, dolocationid=77)
        )
    trips.append(
        make_trip(next(new_ids), fare_amount=0.0, file_month=date(2023, 12, 1))
    )
    trips += [make_trip(next(new_ids), datetime(2024, 3, 10, 2, 30))] * 1000
    trips += rng.choices(trips, k=300)
    rng.shuffle(trips)
    return trips


def _random_updates(rng: random.Random, trips: list[dict]) -> list[dict]:
    existing_trips = rng.sample(trips, 150)
    updates = []
    for update_id in range(-3, 600):
        original = rng.choice(existing_trips)
        trip_id = rng.choice([original["trip_id"], 2**40 + rng.randrange(100)])
        cutoff = rng.choice(
            [datetime(2024, 2, 1, 2), datetime(2024, 3, 11, 2), datetime(2024, 3, 25)]
        )
        received_at = cutoff + timedelta(seconds=rng.choice([0, -0.000001, 3600]))
        record = rng.choice(
            [None, original, original | {"extra": 0.5}, _random_trip(rng, trip_id)]
        )
        make_change, payload = (update, record) if record else (void, trip_id)
        updates.append(make_change(update_id, payload, received_at))
    updates += rng.choices(updates, k=100)
    rng.shuffle(updates)
    return updates


def _to_outer_trip(record: dict) -> dict:
    fare = record["fare_amount"]
    passengers = record["passenger_count"]
    fits_decimal = fare is not None and isfinite(fare) and abs(fare) < 1e6
    return record | {
        "lpep_pickup_datetime": record["tpep_pickup_datetime"],
        "lpep_dropoff_datetime": record["tpep_dropoff_datetime"],
        "passenger_count": passengers and passengers - 0.5,
        "fare_amount": Decimal(f"{fare:.2f}") if fits_decimal else None,
        "tip_amount": None,
    }

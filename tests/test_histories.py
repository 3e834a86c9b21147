"""Tests for trip version history (SCD Type 2) and scheduled run history."""

from datetime import date, datetime

from meterline.plans.run_history import RunHistory, run_summary_history
from meterline.plans.scheduled import ScheduledJob
from meterline.plans.version_history import (
    TRIP_HISTORY,
    trip_version_history,
    trips_as_of,
)
from meterline.sources.tables import table_path
from tests.support import assert_aggregated_in_parallel, make_trip, update, void


def april_date(day: int) -> datetime:
    return datetime(2024, 4, day)


def test_history_skips_superseded_updates_and_supports_as_of_reads(
    spark, make_data, output_dir
):
    updates = [
        update(1, make_trip(1, fare_amount=11.0), april_date(2)),
        update(2, make_trip(1, fare_amount=12.0), april_date(2)),
        update(3, make_trip(1, fare_amount=13.0), april_date(9)),
        void(4, 1, april_date(4)),
        update(5, make_trip(1, fare_amount=15.0), april_date(6)),
        void(6, 7, april_date(1)),
    ]
    data_dir = make_data(
        trips=[make_trip(1), make_trip(2), make_trip(2)], trip_updates=updates * 2
    )
    history = trip_version_history(spark, data_dir, output_dir)
    assert [row[:6] for row in sorted(history.collect())] == [
        (1, 1, None, None, april_date(2), False),
        (1, 2, 2, april_date(2), april_date(4), False),
        (1, 3, 4, april_date(4), april_date(6), True),
        (1, 4, 5, april_date(6), None, False),
        (2, 1, None, None, None, False),
        (7, 1, 6, april_date(1), None, True),
    ]
    stored = spark.read.parquet(f"{output_dir}/{TRIP_HISTORY}")
    for day, expected_fares in {
        1: [10, 10],
        2: [12, 10],
        4: [10],
        30: [15, 10],
    }.items():
        snapshot = trips_as_of(stored, april_date(day)).orderBy("trip_id")
        assert [row.fare_amount for row in snapshot.collect()] == expected_fares


def test_rerun_overwrites_history_for_its_execution_date_only(
    spark, make_data, output_dir
):
    january = date(2024, 1, 31)
    march = date(2024, 3, 31)
    march_trip = make_trip(
        2, fare_amount=30.0, pulocationid=None, file_month=date(2024, 3, 1)
    )
    messages = []
    run_summary_history(
        spark, make_data(trips=[make_trip(1), march_trip]), output_dir, messages.append
    )
    assert [text.split()[3] for text in messages] == [
        f"{day}," for day in (january, march, march)
    ]

    revised_dir = make_data(trips=[make_trip(1, pulocationid=None)] * 3)
    job = ScheduledJob(
        table_path(revised_dir, "trips"), table_path(revised_dir, "zones"), output_dir
    )
    RunHistory(spark, output_dir).record(
        job.run(spark, retries=0, execution_date=january)
    )
    borough_stats = (
        RunHistory(spark, output_dir).read().filter("table_name = 'borough_stats'")
    )
    assert set(borough_stats.drop("table_name", "avg_distance").collect()) == {
        (january, None, 3, 10.0, 3, None),
        (march, None, 1, 30.0, -2, 10.0),
        (march, "Harbour", 1, 10.0, 1, None),
    }


def test_each_history_run_aggregates_trips_in_parallel(spark, make_data):
    assert_aggregated_in_parallel(
        spark, run_summary_history, make_data(trips=[make_trip()]), times=2
    )

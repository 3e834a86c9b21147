"""Tests for incremental updates: out-of-order delivery, idempotency and failure recovery."""

from datetime import date, datetime

import pytest

from meterline.plans import trip_store
from meterline.plans.changed_days import (
    open_daily_table,
    rewrite_changed_days,
    write_daily_table,
)
from meterline.plans.stats_refresh import (
    BoroughStatsUpdater,
    borough_stats_refresh,
    read_current_stats,
)
from meterline.plans.trip_store import TripStore
from meterline.sources import compaction
from meterline.sources.id_ranges import RANGE_BITS
from meterline.sql import load_sql
from tests.support import (
    ZONES,
    assert_same_rows,
    create_dataframe,
    run_sql,
    fail_before_commit,
    make_trip,
    update,
    void,
)


@pytest.fixture
def updates_of(spark):
    return lambda *records: create_dataframe(spark, "trip_updates", list(records))


@pytest.fixture
def store(spark, output_dir):
    loaded_store = TripStore(spark, output_dir)
    loaded_store.load(
        create_dataframe(spark, "trips", [make_trip(trip_id) for trip_id in range(80)])
    )
    return loaded_store


def get_fares_by_trip_id(store: TripStore) -> dict[int, float]:
    return dict(store.trips().select("trip_id", "fare_amount").collect())


@pytest.mark.parametrize("first", [TripStore.merge, TripStore.upsert])
@pytest.mark.parametrize("second", [TripStore.merge, TripStore.upsert])
def test_stale_update_does_not_overwrite_newer_update_or_void(
    store, updates_of, first, second
):
    voids = void(6, 2), void(7, 500), void(8, 3)
    first(store, updates_of(update(5, make_trip(1, fare_amount=15.0)), *voids))
    for _ in range(2):
        second(
            store,
            updates_of(
                *(
                    update(seq, make_trip(trip_id))
                    for seq, trip_id in [(1, 1), (2, 2), (3, 500), (9, 3)]
                )
            ),
        )
        fares = get_fares_by_trip_id(store)
        assert [fares.get(trip_id) for trip_id in (1, 2, 500, 3)] == [
            15.0,
            None,
            None,
            10.0,
        ]
        assert store.trips().count() == 79


def test_merge_rewrites_only_affected_id_ranges(spark, updates_of, output_dir):
    trip_ids = [range_index << RANGE_BITS for range_index in (1, 2, 3)]
    store = TripStore(spark, output_dir)
    store.load(
        create_dataframe(spark, "trips", [make_trip(trip_id) for trip_id in trip_ids])
    )
    initial_folders = sorted(store.snapshot.folders())

    store.merge(
        updates_of(update(1, make_trip(trip_ids[0], file_month=date(2024, 2, 1))))
    )
    assert set(initial_folders) & set(store.snapshot.folders()) == set(
        initial_folders[1:]
    )
    months = store.trips().selectExpr("trip_id", "month(file_month)").collect()
    assert sorted(months) == list(zip(trip_ids, [2, 1, 1]))


def test_upserts_do_not_rewrite_files_until_compaction(store, updates_of, monkeypatch):
    monkeypatch.setattr(trip_store, "UPSERTS_PER_SNAPSHOT", 2)
    initial_fares = get_fares_by_trip_id(store)
    store.upsert(updates_of(update(1, make_trip(1, fare_amount=11.0))))
    initial_folders = set(store.recent_changes.folders())
    store.upsert(updates_of(update(2, make_trip(5_000_000, fare_amount=12.0))))
    assert initial_folders < set(store.recent_changes.folders())
    assert store.snapshot.version == 1

    store.upsert(updates_of(update(3, make_trip(3, fare_amount=13.0))))
    assert store.snapshot.version == 2 and store.recent_changes.read().isEmpty()
    assert get_fares_by_trip_id(store) == initial_fares | {
        1: 11.0,
        5_000_000: 12.0,
        3: 13.0,
    }


@pytest.mark.parametrize("apply", [TripStore.merge, TripStore.upsert])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, store, updates_of, output_dir, monkeypatch, apply
):
    initial_fares = get_fares_by_trip_id(store)
    fail_before_commit(monkeypatch, "trip_store")
    with pytest.raises(ConnectionError):
        apply(store, updates_of(update(1, make_trip(4, fare_amount=44.0))))
    restarted_store = TripStore(spark, output_dir)
    assert get_fares_by_trip_id(restarted_store) == initial_fares
    apply(restarted_store, updates_of(update(1, make_trip(4, fare_amount=44.0))))
    assert get_fares_by_trip_id(restarted_store) == initial_fares | {4: 44.0}


def test_rewrites_only_changed_date_partitions(spark, updates_of, output_dir):
    trips_by_day = {
        day: make_trip(day, datetime(2024, 1, day, 12)) for day in range(1, 6)
    }
    earlier_updates = [void(9, 5, received_at=datetime(2024, 2, 1))]
    later_updates = [
        update(1, trips_by_day[1]),
        update(2, trips_by_day[3] | {"trip_id": 2}),
        update(3, trips_by_day[4] | {"extra": 1.0}),
        update(4, trips_by_day[5]),
    ]
    table = open_daily_table(spark, output_dir)
    write_daily_table(
        table,
        create_dataframe(spark, "trips", list(trips_by_day.values())),
        updates_of(*earlier_updates),
    )
    initial_folders = table.folders()

    changes_df = rewrite_changed_days(
        table, updates_of(*earlier_updates, *later_updates), date(2024, 3, 1)
    )
    assert {row[0].day: row[1:] for row in changes_df.collect()} == {
        2: (1, 0, 0, 1, 0),
        3: (1, 2, 1, 0, 0),
        4: (1, 1, 0, 0, 1),
    }
    unchanged_by_date = {
        folder.rpartition("=")[2]: folder in initial_folders
        for folder in table.folders()
    }
    assert unchanged_by_date == {
        "2024-01-01": True,
        "2024-01-03": False,
        "2024-01-04": False,
    }
    assert rewrite_changed_days(
        table, updates_of(*earlier_updates, *later_updates), date(2024, 3, 1)
    ).isEmpty()
    assert table.version == 2


def test_stats_are_unchanged_by_replay_or_compaction(
    spark, awkward_dir, output_dir, monkeypatch
):
    monkeypatch.setattr(compaction, "CHANGES_PER_COMPACTION", 3)
    expected = run_sql(awkward_dir, load_sql("plans", "borough_stats_refresh"))
    for _ in range(2):
        assert_same_rows(
            borough_stats_refresh(spark, awkward_dir, output_dir), expected
        )


@pytest.mark.parametrize("stopped_table", ["trip_ledger", "fare_totals"])
def test_min_max_exclude_retracted_fares_after_failure_and_retry(
    spark, updates_of, output_dir, monkeypatch, stopped_table
):
    def create_updater():
        return BoroughStatsUpdater(create_dataframe(spark, "zones", ZONES), output_dir)

    trips = [
        make_trip(trip_id, fare_amount=10.0 * trip_id) for trip_id in (1, 2, 3, 4)
    ] + [make_trip(5, pulocationid=6)]
    create_updater().start(create_dataframe(spark, "trips", trips))
    updates_df = updates_of(
        void(1, 1), void(2, 4), update(3, make_trip(5, pulocationid=None))
    )
    fail_before_commit(monkeypatch, stopped_table)
    with pytest.raises(ConnectionError):
        create_updater().apply(updates_df)

    for _ in range(2):
        create_updater().apply(updates_df)
        stats_df = read_current_stats(spark, output_dir)
        actual_df = stats_df.select(
            "pickup_borough", "total_trips", "min_fare", "max_fare", "trips_change"
        )
        assert set(actual_df.collect()) == {
            ("Harbour", 2, 20.0, 30.0, -2),
            (None, 1, 10.0, 10.0, 1),
        }

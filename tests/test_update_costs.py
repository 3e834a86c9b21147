"""Test that small update batches keep shuffle and write costs low, even without broadcast joins."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    sequence,
    xxhash64,
)

from meterline.plans.changed_days import (
    open_daily_table,
    rewrite_changed_days,
    write_daily_table,
)
from meterline.plans.stats_refresh import BoroughStatsUpdater
from meterline.plans.trip_store import TripStore
from meterline.session import temporary_settings
from meterline.sources.id_ranges import ID_RANGE
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import materialize
from meterline.streaming.batches import append_unseen
from tests.support import (
    ZONES,
    data_files,
    create_dataframe,
    measure_shuffle_bytes,
    make_trip,
)

pytestmark = pytest.mark.usefixtures("nothing_is_small", "many_partitions")

TRIPS, DAYS = 100_000, 10


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def trips(spark):
    day_offset = make_dt_interval((col("trip_id") % DAYS).cast("int"))
    base_trips = create_dataframe(spark, "trips", [make_trip()]).withColumn(
        "trip_id", explode(sequence(lit(1).cast("long"), lit(TRIPS)))
    )
    varied_trips = base_trips.withColumns(
        {
            "tpep_pickup_datetime": col("tpep_pickup_datetime") + day_offset,
            "tpep_dropoff_datetime": col("tpep_dropoff_datetime") + day_offset,
            "trip_distance": 2 + xxhash64("trip_id") / 2.0**64,
        }
    )
    return materialize(varied_trips, "trips")


@pytest.fixture(scope="module")
def delivery(trips):
    """Return corrections for every 997th trip, so the updates span the whole table."""
    corrections = trips.filter("trip_id % 997 = 0").withColumn("fare_amount", lit(11.0))
    metadata = (
        "trip_id AS update_id",
        "TIMESTAMP_NTZ '2024-04-01' AS received_at",
        "false AS is_void",
    )
    return materialize(corrections.selectExpr(*metadata, "*"), "delivery")


@pytest.fixture
def assert_cheap(spark, trips, output_dir):
    """Return a helper that asserts limits on an action's shuffle size and new file count.

    The action must shuffle less than half as many bytes as repartitioning `columns` for all
    trips, and add at most `max_files` data files.
    """

    def check_cost(action, columns: list[str], max_files: int) -> None:
        baseline = measure_shuffle_bytes(
            spark, trips.select(columns).repartition("trip_id").toArrow
        )
        files_before = data_files(output_dir)
        assert measure_shuffle_bytes(spark, action) < baseline / 2
        assert len(data_files(output_dir) - files_before) <= max_files

    return check_cost


def test_merge_and_read_avoid_shuffling_unchanged_trips(
    spark, trips, delivery, output_dir, assert_cheap
):
    store = TripStore(spark, output_dir)
    store.load(trips)
    store.upsert(delivery)
    assert_cheap(lambda: store.trips().toArrow(), trips.columns, max_files=0)
    assert_cheap(partial(store.merge, delivery), trips.columns, max_files=3)
    assert (
        store.trips().groupBy().sum("fare_amount").first()[0]
        == 10 * TRIPS + delivery.count()
    )


def test_rewrite_adds_at_most_two_files_per_changed_day(
    spark, trips, delivery, output_dir, assert_cheap
):
    table = open_daily_table(spark, output_dir)
    write_daily_table(table, trips, delivery.limit(0))
    rewrite = partial(rewrite_changed_days, table, delivery, date(2024, 3, 1))
    assert_cheap(rewrite, trips.columns, max_files=2 * DAYS)
    assert table.read().count() == TRIPS


def test_stats_refresh_avoids_full_ledger_shuffle(
    spark, trips, delivery, output_dir, assert_cheap
):
    updater = BoroughStatsUpdater(create_dataframe(spark, "zones", ZONES), output_dir)
    updater.start(trips)
    assert_cheap(
        partial(updater.apply, delivery), ["trip_id", "trip_distance"], max_files=5
    )


def test_deduplication_avoids_full_table_shuffle(
    spark, trips, delivery, output_dir, assert_cheap
):
    table = VersionedTable(spark, output_dir, ID_RANGE)
    append_unseen(trips.filter("trip_id > 997"), table, "trip_id")
    resend = partial(append_unseen, delivery.select(trips.columns), table, "trip_id")
    assert_cheap(resend, ["trip_id"], max_files=1)
    assert table.read().count() == TRIPS - 996

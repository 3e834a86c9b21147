"""Test every streaming job across a restart that replays an already written micro-batch."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterline.errors import InputError
from meterline.functions.rules import DEFAULT_RULES
from meterline.plans import trip_store
from meterline.plans.trip_store import TripStore
from meterline.session import temporary_settings
from meterline.sources import compaction, versioned
from meterline.sources.schemas import TRIP_SCHEMA, UPDATE_SCHEMA
from meterline.sources.tables import read_table, table_path
from meterline.sql import load_sql, with_shared_views
from meterline.streaming import (
    arrivals,
    compacted,
    intake,
    monitors,
    spells,
    updates,
    windows,
)
from meterline.streaming.arrivals import run_available_now, read_landing_stream, replay
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    data_files,
    create_dataframe,
    run_sql,
    fail_before_commit,
    make_trip,
    update,
    write_records,
)


class LandingFeed:
    """A landing directory that receives one table's edge-case rows in four batches."""

    def __init__(self, spark, folder: Path, table: str):
        self.folder, self.table = folder, table
        folder.mkdir()
        schema = TRIP_SCHEMA if table == "trips" else UPDATE_SCHEMA
        self.stream = read_landing_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, records: list[dict]) -> None:
        write_records(
            self.folder / f"{len(data_files(self.folder))}.parquet", self.table, records
        )

    def run_with_restart(self, make_writer, output_dir: str) -> None:
        records = awkward_data.tables()[self.table]
        random.Random(3).shuffle(records)
        self.deliver(records[0::3])
        self.deliver(records[1::3])
        run_available_now(make_writer(self.stream))

        # Simulate a crash after writing the second batch but before its checkpoint commit.
        for commit_file in Path(output_dir).glob("checkpoints/*/commits/*1*"):
            commit_file.unlink()
        self.deliver([])
        self.deliver(records[2::3])
        assert (
            run_available_now(make_writer(self.stream)).recentProgress[0].batchId == 1
        )

        files_before = data_files(output_dir)
        run_available_now(make_writer(self.stream))
        assert data_files(output_dir) == files_before


@pytest.fixture
def trip_feed(spark, tmp_path):
    return LandingFeed(spark, tmp_path / "trips", "trips")


@pytest.fixture
def update_feed(spark, tmp_path):
    return LandingFeed(spark, tmp_path / "updates", "trip_updates")


@pytest.fixture
def zones(spark, awkward_dir):
    return read_table(spark, awkward_dir, "zones")


@pytest.fixture
def expected(awkward_dir):
    return lambda name, package="streaming": run_sql(
        awkward_dir, load_sql(package, name)
    )


def test_processed_trips_survive_restart(spark, trip_feed, zones, output_dir, expected):
    trip_feed.run_with_restart(
        lambda s: intake.processed_trips_writer(s, zones, output_dir), output_dir
    )
    actual = spark.read.parquet(f"{output_dir}/{intake.PROCESSED_TRIPS}")
    assert_same_rows(actual, expected("trip_etl_run", "plans"))


def test_deduplication_state_survives_restart(
    spark, trip_feed, awkward_dir, output_dir
):
    trip_feed.run_with_restart(
        lambda s: intake.unique_trips_writer(s, output_dir), output_dir
    )
    actual = intake.read_unique_trips(spark, output_dir)
    assert_same_rows(actual, run_sql(awkward_dir, "SELECT DISTINCT * FROM trips"))


def test_running_statistics_survive_restart(
    spark, trip_feed, zones, output_dir, expected
):
    trip_feed.run_with_restart(
        lambda s: monitors.running_stats_writer(s, zones, output_dir), output_dir
    )
    actual = monitors.read_running_stats(spark, output_dir)
    assert_same_rows(actual, expected("stream_running_stats"))


def test_quality_alerts_survive_restart(spark, trip_feed, output_dir, expected):
    trip_feed.run_with_restart(
        lambda s: monitors.quality_alerts_writer(s, output_dir), output_dir
    )
    actual = monitors.read_quality_alerts(spark, output_dir)
    assert_same_rows(actual, expected("stream_quality_alerts"))


def test_ten_minute_demand_survives_restart(spark, trip_feed, output_dir, expected):
    trip_feed.run_with_restart(
        lambda s: windows.ten_minute_demand_writer(s, output_dir), output_dir
    )
    actual = windows.read_ten_minute_demand(spark, output_dir)
    assert_same_rows(actual, expected("stream_ten_minute_demand"))


def test_trailing_hour_window_survives_restart(
    spark, trip_feed, zones, output_dir, expected
):
    trip_feed.run_with_restart(
        lambda s: windows.trailing_hour_writer(s, zones, output_dir), output_dir
    )
    assert_same_rows(
        windows.read_trailing_hour(spark, output_dir), expected("stream_trailing_hour")
    )


def test_busy_sessions_survive_restart(spark, trip_feed, output_dir, expected):
    trip_feed.run_with_restart(
        lambda s: spells.busy_spells_writer(s, output_dir), output_dir
    )
    assert_same_rows(
        spells.read_busy_sessions(spark, output_dir), expected("stream_busy_spells")
    )


def test_upserts_survive_restart(spark, update_feed, awkward_dir, output_dir, expected):
    trips = read_table(spark, awkward_dir, "trips")
    TripStore(spark, output_dir).load(trips)
    update_feed.run_with_restart(
        lambda s: updates.upsert_writer(s, output_dir), output_dir
    )
    merged = expected("trip_updates_merge", "plans")
    assert_same_rows(
        TripStore(spark, output_dir).trips().select(merged.column_names), merged
    )
    assert_same_rows(
        updates.classify_update_outcomes(trips, output_dir),
        expected("stream_updates_upsert"),
    )


def test_late_update_split_survives_restart(spark, update_feed, output_dir, expected):
    update_feed.run_with_restart(
        lambda s: updates.late_split_writer(s, output_dir), output_dir
    )
    assert_same_rows(
        updates.summarize_lateness_by_date(spark, output_dir),
        expected("stream_late_split"),
    )


def test_compacted_monthly_trips_survive_restart(
    spark, trip_feed, awkward_dir, output_dir
):
    def make_writer(stream):
        return compacted.MonthlyTrips(spark, output_dir).writer(
            stream, batches_per_merge=2
        )

    trip_feed.run_with_restart(make_writer, output_dir)
    valid_trips = read_table(spark, awkward_dir, "trips").filter(
        DEFAULT_RULES.is_kept()
    )
    assert_same_rows(
        compacted.MonthlyTrips(spark, output_dir).table.read(), valid_trips
    )


def test_compaction_leaves_one_file_per_small_partition(spark, data_dir, output_dir):
    summary = compacted.stream_table_compaction(
        spark, data_dir, output_dir, reader_grace_seconds=1
    )
    totals_sql = """SELECT file_month, count(*) AS trip_count,
        count(DISTINCT trip_id) AS distinct_trips, sum(fare_amount) AS total_fare
        FROM kept GROUP BY 1"""
    totals = summary.drop("files_appended", "data_files")
    assert_same_rows(totals, run_sql(data_dir, with_shared_views(totals_sql)))
    assert all(1 == row.data_files <= row.files_appended for row in summary.collect())
    assert len(data_files(f"{output_dir}/{compacted.MONTHLY_TRIPS}")) == summary.count()


def test_failed_compaction_causes_no_loss_or_duplicates(
    spark, trip_feed, output_dir, monkeypatch
):
    for trip_id in (1, 2, 3):
        trip_feed.deliver([make_trip(trip_id)])
    run_available_now(compacted.monthly_trips_writer(trip_feed.stream, output_dir))
    fail_before_commit(monkeypatch, compacted.MONTHLY_TRIPS)
    with pytest.raises(ConnectionError):
        compaction.compact(compacted.MonthlyTrips(spark, output_dir).table)
    monthly_trips = compacted.MonthlyTrips(spark, output_dir)
    assert monthly_trips.summary().first()[1:] == (3, 3, 30.0, 3, 3)

    trip_feed.deliver([make_trip(3)])
    run_available_now(monthly_trips.writer(trip_feed.stream, batches_per_merge=4))
    assert monthly_trips.summary().first()[1:] == (4, 3, 40.0, 4, 1)


def test_late_rows_trigger_and_clear_alert(spark, trip_feed, output_dir):
    def ingest_and_get_alert(records):
        trip_feed.deliver(records)
        run_available_now(monitors.quality_alerts_writer(trip_feed.stream, output_dir))
        return monitors.read_quality_alerts(spark, output_dir).first().alert

    assert not ingest_and_get_alert([make_trip(passenger_count=None)] * 3)
    assert ingest_and_get_alert([make_trip()] * 2)
    assert not ingest_and_get_alert([make_trip()])


def test_monitor_limits_state_partitions_and_preserves_session_config(
    spark, tiny_dir, output_dir
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        monitors.stream_quality_alerts(spark, tiny_dir, output_dir)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert len(list(Path(output_dir).glob("checkpoints/*/state/0/[0-9]*"))) == 4


def test_table_rejects_stream_with_different_checkpoint(
    trip_feed, tmp_path, output_dir
):
    for trip_id in (1, 2):
        trip_feed.deliver([make_trip(trip_id)])
    writer = windows.ten_minute_demand_writer(trip_feed.stream, output_dir)
    run_available_now(writer)
    with pytest.raises(StreamingQueryException, match="doesn't belong"):
        run_available_now(
            writer.option("checkpointLocation", str(tmp_path / "from-scratch"))
        )


def test_replay_streams_full_table_in_multiple_batches(spark, tiny_dir, tmp_path):
    stream = replay(
        spark, table_path(tiny_dir, "trips"), TRIP_SCHEMA, str(tmp_path / "pieces")
    )
    writer = stream.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    batch_sizes = [
        progress.numInputRows for progress in run_available_now(writer).recentProgress
    ]
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == read_table(spark, tiny_dir, "trips").count()


def test_replay_to_same_output_dir_is_idempotent(
    spark, awkward_dir, output_dir, expected
):
    for _ in range(2):
        demand = windows.stream_ten_minute_demand(spark, awkward_dir, output_dir)
    assert_same_rows(demand, expected("stream_ten_minute_demand"))


@pytest.mark.parametrize("files", [1, 2, 3])
def test_second_replay_ingests_new_files_exactly_once(
    spark, tmp_path, output_dir, files
):
    feed = LandingFeed(spark, tmp_path / "trips.parquet", "trips")
    for trip_id in range(files):
        feed.deliver([make_trip(trip_id)])
    first_run = monitors.stream_quality_alerts(spark, str(tmp_path), output_dir)
    assert first_run.first().row_count == files
    feed.deliver([make_trip(trip_id) for trip_id in range(100, 110)])
    second_run = monitors.stream_quality_alerts(spark, str(tmp_path), output_dir)
    assert second_run.first().row_count == files + 10


def test_replay_rejects_modified_single_file_source(spark, tmp_path):
    path = tmp_path / "trips.parquet"
    staging_dir = str(tmp_path / "pieces")
    write_records(path, "trips", [make_trip(1)])
    replay(spark, str(path), TRIP_SCHEMA, staging_dir)
    write_records(path, "trips", [make_trip(1), make_trip(2)])
    with pytest.raises(InputError, match="has changed"):
        replay(spark, str(path), TRIP_SCHEMA, staging_dir)


def test_replay_respects_max_batch_bytes(spark, trip_feed, tmp_path, monkeypatch):
    for trip_id in range(12):
        trip_feed.deliver([make_trip(trip_id)])
    max_batch_bytes = 2 * max(
        path.stat().st_size for path in data_files(trip_feed.folder)
    )
    monkeypatch.setattr(arrivals, "MAX_BATCH_BYTES", max_batch_bytes)
    stream = replay(spark, str(trip_feed.folder), TRIP_SCHEMA, str(tmp_path / "pieces"))
    writer = stream.writeStream.format("noop").option(
        "checkpointLocation", str(tmp_path / "at")
    )
    assert [
        progress.numInputRows for progress in run_available_now(writer).recentProgress
    ] == [2] * 6


def test_monitor_stays_readable_after_batch_failure(
    spark, trip_feed, output_dir, monkeypatch
):
    trip_feed.deliver([make_trip(1)])
    run_available_now(monitors.quality_alerts_writer(trip_feed.stream, output_dir))
    trip_feed.deliver([make_trip(2)])
    fail_before_commit(monkeypatch, monitors.QUALITY_ALERTS)
    with pytest.raises(StreamingQueryException):
        run_available_now(monitors.quality_alerts_writer(trip_feed.stream, output_dir))
    assert monitors.read_quality_alerts(spark, output_dir).first().row_count == 1


@pytest.mark.parametrize(
    ("table", "make_writer", "most_files"),
    [
        ("trips", intake.unique_trips_writer, 3),
        ("trips", windows.ten_minute_demand_writer, 1),
        ("trip_updates", updates.late_split_writer, 3),
        ("trip_updates", updates.upsert_writer, 9),
    ],
)
def test_file_count_stays_bounded_across_batches(
    spark, tmp_path, output_dir, monkeypatch, table, make_writer, most_files
):
    monkeypatch.setattr(versioned, "READER_GRACE_SECONDS", 0)
    monkeypatch.setattr(compaction, "CHANGES_PER_COMPACTION", 3)
    monkeypatch.setattr(trip_store, "UPSERTS_PER_SNAPSHOT", 3)
    TripStore(spark, output_dir).load(create_dataframe(spark, "trips", []))
    feed = LandingFeed(spark, tmp_path / "landing", table)
    for record_id in range(10):
        feed.deliver([update(record_id, make_trip(record_id))])
    run_available_now(make_writer(feed.stream, output_dir))
    assert 1 <= len(data_files(output_dir)) <= most_files

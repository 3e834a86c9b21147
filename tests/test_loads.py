"""Tests for the output written by the load, quarantine and deduplication jobs."""

import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterline.errors import InputError
from meterline.plans import backfill
from meterline.plans.archive import archive_csv_ingest
from meterline.plans.backfill import Backfill
from meterline.plans.daily_table import daily_partitioned_write
from meterline.plans.scheduled import ScheduledJob
from meterline.plans.zone_lookup import (
    check_zone_header,
    zone_lookup_load,
    zone_lookup_upsert,
)
from meterline.quality.duplicates import RIDE_KEY_COLUMNS, duplicate_rides
from meterline.quality.rejects import reject_quarantine
from meterline.sources.sinks import replace_partitions
from meterline.sources.tables import read_table, table_path
from meterline.sql import with_shared_views
from tests.awkward_data import ARCHIVE_LINES, ZONE_LINES
from tests.support import (
    assert_same_rows,
    data_files,
    create_dataframe,
    run_sql,
    make_trip,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))

TRIPS_PER_DATE_SQL = """
SELECT pickup_date, count(*) AS trip_count, sum(fare_amount) AS total_fare,
    count(*) FILTER (pickup_zone_id IS NULL OR dropoff_zone_id IS NULL) AS unmatched_trips
FROM kept GROUP BY pickup_date
"""


def test_daily_table_contains_all_clean_trips(spark, data_dir):
    daily_stats = daily_partitioned_write(spark, data_dir).drop("data_files")
    assert_same_rows(
        daily_stats, run_sql(data_dir, with_shared_views(TRIPS_PER_DATE_SQL))
    )


def test_daily_table_limits_rows_per_file_and_drops_stale_partitions(
    spark, make_data, output_dir
):
    daily_partitioned_write(
        spark, make_data(trips=[make_trip(1, datetime(2020, 5, 5))]), output_dir
    )
    data_dir = make_data(trips=[make_trip()] * 25)
    (stats,) = daily_partitioned_write(
        spark, data_dir, output_dir, max_rows_per_file=10
    ).collect()

    files = data_files(output_dir)
    assert {file.parent.name for file in files} == {"pickup_date=2024-01-06"}
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [5, 10, 10]
    assert (stats.trip_count, stats.data_files) == (25, 3)


@pytest.fixture
def backfill_of(spark, make_data, output_dir):
    def make_backfill(fares: dict[date, float]) -> Backfill:
        data_dir = make_data(
            trips=[make_trip(file_month=m, fare_amount=f) for m, f in fares.items()]
        )
        trips = read_table(spark, data_dir, "trips")
        zones = read_table(spark, data_dir, "zones")
        return Backfill(trips, zones, output_dir)

    return make_backfill


def get_load_status(job: Backfill) -> dict:
    return {
        row.file_month: (row.total_fare, row.times_loaded)
        for row in job.status().collect()
    }


def test_backfill_resumes_after_failure_between_write_and_commit(
    backfill_of, monkeypatch
):
    fares = {JANUARY: 11.0, FEBRUARY: 12.0, MARCH: 13.0}
    assert backfill_of(fares).resume(stop_after=1) == [JANUARY]
    original_write = backfill.replace_partitions

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "replace_partitions", write_then_fail)
        backfill_of(fares).resume()

    job = backfill_of(fares)
    assert job.resume() == [FEBRUARY, MARCH]
    assert job.resume() == []
    assert get_load_status(job) == {month: (fare, 1) for month, fare in fares.items()}


def test_backfill_handles_extreme_dates(backfill_of):
    fares = {date(1, 1, 1): 11.0, date(1582, 10, 1): 12.0, date(9999, 12, 1): 13.0}
    job = backfill_of(fares)
    job.resume()
    assert get_load_status(job) == {month: (fare, 1) for month, fare in fares.items()}


def test_reload_overwrites_only_requested_partitions_even_with_no_rows(backfill_of):
    initial_job = backfill_of({JANUARY: 11.0, FEBRUARY: 12.0, MARCH: 13.0})
    initial_job.resume()
    march_files = data_files(Path(initial_job.table_path, f"file_month={MARCH}"))

    reload_job = backfill_of({JANUARY: 21.0, FEBRUARY: -1.0, MARCH: 23.0})
    reload_job.load([JANUARY, FEBRUARY])
    assert get_load_status(reload_job) == {
        JANUARY: (21.0, 2),
        FEBRUARY: (0.0, 2),
        MARCH: (13.0, 1),
    }
    assert march_files and march_files <= data_files(initial_job.table_path)
    with pytest.raises(InputError, match="2019-01-01"):
        reload_job.load([date(2019, 1, 1)])


def test_archive_lines_are_routed_to_batch_job_or_quarantine(
    spark, awkward_dir, output_dir
):
    ingested = archive_csv_ingest(spark, awkward_dir, output_dir)
    lines = {row.line_id: row for row in ingested.collect()}
    expected = {
        n: status for n, status in enumerate(ARCHIVE_LINES.values(), 1) if status
    }
    assert {n: row.status for n, row in lines.items()} == expected
    assert lines[2][4:] == (-1, 7.0, 0, 0, -10.2, ' a "quoted", remark ')
    assert lines[3].remark == 'é",' * 20_000

    quarantine = spark.read.parquet(f"{output_dir}/archive_quarantine")
    invalid_lines = {
        text: status
        for text, status in ARCHIVE_LINES.items()
        if status not in ("ok", None)
    }
    assert dict(quarantine.select("line_text", "status").collect()) == invalid_lines
    assert {"file_name", "line_no"} <= set(quarantine.columns)

    job = ScheduledJob(
        f"{output_dir}/archive_trips", table_path(awkward_dir, "zones"), output_dir
    )
    assert job.run(spark, retries=0).counts.kept_trips == 4


def test_zone_load_assigns_expected_line_statuses(spark, awkward_dir):
    statuses = dict(
        zone_lookup_load(spark, awkward_dir).select("line_no", "status").collect()
    )
    assert statuses == {
        n: status for n, status in enumerate(ZONE_LINES.values(), 1) if status
    }


@pytest.mark.parametrize(
    "header", ["LocationID,Zone,Borough,service_zone", "1,a,b", ""]
)
def test_invalid_zone_header_is_reported(spark, header, caplog):
    lines = create_dataframe(
        spark, "zone_csv_lines", [{"line_no": 1, "line_text": header}]
    )
    assert not check_zone_header(lines)
    assert "should start with" in caplog.text
    with pytest.raises(InputError):
        check_zone_header(lines, strict=True)


def test_upsert_stores_unique_ids_and_reports_invalid_lines(
    spark, awkward_dir, output_dir
):
    changes = zone_lookup_upsert(spark, awkward_dir, output_dir)
    stored = spark.read.parquet(f"{output_dir}/zones")
    invalid_lines = spark.read.parquet(f"{output_dir}/unusable_lines")
    assert_same_rows(stored, changes.select(stored.columns))
    assert sorted(row.locationid for row in stored.collect()) == [*range(1, 11), 999]
    assert dict(invalid_lines.select("line_text", "status").collect()) == {
        text: status
        for text, status in ZONE_LINES.items()
        if status not in ("ok", None)
    }


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, awkward_dir, output_dir
):
    reject_quarantine(spark, awkward_dir, output_dir)
    clean = spark.read.parquet(f"{output_dir}/clean_trips")
    rejected = spark.read.parquet(f"{output_dir}/quarantine").drop(
        "first_reason", "reasons"
    )
    assert_same_rows(clean.union(rejected), run_sql(awkward_dir, "FROM trips"))


def test_ride_deduplication_keeps_lowest_trip_id(spark, awkward_dir, output_dir):
    duplicate_rides(spark, awkward_dir, output_dir)
    dedup_sql = f"SELECT DISTINCT ON ({', '.join(RIDE_KEY_COLUMNS)}) * FROM trips ORDER BY trip_id"
    expected = run_sql(awkward_dir, dedup_sql)
    stored = spark.read.parquet(f"{output_dir}/unique_rides")
    assert_same_rows(stored.select(expected.column_names), expected)


def test_twelve_interleaved_partitions_are_written_concurrently(
    spark, tmp_path, output_dir
):
    marker_file = tmp_path / "files-open-before-the-last-row"

    def poll_output_files(batches):
        yield from batches
        for _ in range(100):
            if len(list(Path(output_dir).rglob("*.parquet"))) == 12:
                marker_file.touch()
                return
            time.sleep(0.2)

    df = spark.range(120_000, numPartitions=1).selectExpr("id", "int(id % 12) AS month")
    instrumented_df = df.mapInArrow(poll_output_files, df.schema)
    replace_partitions(instrumented_df, output_dir, "month", map(str, range(12)))
    assert marker_file.exists()
    assert_same_rows(spark.read.parquet(output_dir), df)

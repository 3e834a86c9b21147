"""Tests for the batch job, including input validation, output verification and retries."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from meterline.errors import InputError, OutputBusyError, OutputError
from meterline.plans.etl import run_etl
from meterline.plans.input_checks import batch_job_inputs, check_inputs, input_check
from meterline.plans.output_checks import audit_outputs
from meterline.plans.scheduled import ScheduledJob, scheduled_run_report
from meterline.plans.statistics import STATISTICS_COLUMNS, borough_stats, hourly_stats
from meterline.sources.lease import exclusive_use
from meterline.sources.schemas import REQUIRED_TRIP_COLUMNS
from meterline.sources.tables import read_table, table_path
from meterline.sql import load_sql
from tests.support import (
    ZONES,
    query_with_views,
    assert_same_rows,
    assert_aggregated_in_parallel,
    data_files,
    run_sql,
    make_trip,
)


def get_input_paths(data_dir):
    return table_path(data_dir, "trips"), table_path(data_dir, "zones")


def write_zone_csv(path, zones):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerow(["LocationID", "Borough", "Zone", "service_zone"])
        writer.writerows(zone.values() for zone in zones)
    return str(path)


def assert_output_matches_clean_run(spark, data_dir, output_dir):
    query_names = {
        "processed_trips": "trip_etl_run",
        **{name: name for name in STATISTICS_COLUMNS},
    }
    for table_name, query_name in query_names.items():
        expected = run_sql(data_dir, load_sql("plans", query_name))
        assert_same_rows(spark.read.parquet(f"{output_dir}/{table_name}"), expected)


def test_etl_accepts_csv_lookup_and_reports_counts(
    spark, awkward_dir, tmp_path, output_dir
):
    zones_path = write_zone_csv(tmp_path / "zones.csv", ZONES)
    report = run_etl(spark, table_path(awkward_dir, "trips"), zones_path, output_dir)

    (funnel,) = run_sql(awkward_dir, load_sql("quality", "quality_funnel")).to_pylist()
    assert {name: getattr(report, name) for name in funnel} == funnel
    assert len(report.preview) == 5
    assert_output_matches_clean_run(spark, awkward_dir, output_dir)


def test_required_columns_are_sufficient_and_case_insensitive(
    spark, make_data, tmp_path, output_dir
):
    data_dir = make_data(trips=[make_trip()])
    minimal_df = read_table(spark, data_dir, "trips").select(*REQUIRED_TRIP_COLUMNS)
    minimal_df = minimal_df.withColumn("PULocationID", col("pulocationid").cast("int"))
    minimal_df.withColumn("Note", lit("as is")).write.parquet(str(tmp_path / "trips"))

    ScheduledJob(str(tmp_path / "trips"), get_input_paths(data_dir)[1], output_dir).run(
        spark, retries=0
    )
    row = spark.read.parquet(f"{output_dir}/processed_trips").first()
    assert (row.PULocationID, row.Note, row.pickup_borough) == (1, "as is", "Harbour")


def test_duplicate_zone_id_is_reported_before_any_write(
    spark, tiny_dir, tmp_path, output_dir
):
    zones_path = write_zone_csv(tmp_path / "zones.csv", [*ZONES, ZONES[6]])
    with pytest.raises(InputError, match="ids: 7$"):
        run_etl(spark, table_path(tiny_dir, "trips"), zones_path, output_dir)
    assert not Path(output_dir).exists()


def test_missing_required_columns_raise_input_error(spark, tiny_dir, output_dir):
    with pytest.raises(InputError, match="tpep_pickup_datetime, tpep_dropoff_datetime"):
        run_etl(
            spark,
            table_path(tiny_dir, "outer_trips"),
            get_input_paths(tiny_dir)[1],
            output_dir,
        )


def test_statistics_are_overwritten_as_single_sorted_files(
    spark, tiny_dir, awkward_dir, output_dir
):
    def assert_single_sorted_files():
        (borough_file,) = data_files(f"{output_dir}/borough_stats")
        (hourly_file,) = data_files(f"{output_dir}/hourly_stats")
        assert (
            pq.read_table(borough_file)["total_trips"]
            .to_pandas()
            .is_monotonic_decreasing
        )
        assert (
            pq.read_table(hourly_file)["pickup_hour"]
            .to_pandas()
            .is_monotonic_increasing
        )

    run_etl(spark, *get_input_paths(awkward_dir), output_dir)
    assert_single_sorted_files()
    borough_stats(spark, tiny_dir, output_dir)
    hourly_stats(spark, tiny_dir, output_dir)
    assert_single_sorted_files()


def test_input_check_reports_each_issue_independently(spark, awkward_dir):
    results = {
        (row[0], row[1]): row[2:] for row in input_check(spark, awkward_dir).collect()
    }
    counts = query_with_views(
        awkward_dir, "SELECT count(*), count(*) - count(fare_amount) FROM trips"
    )
    row_count, null_count = counts.iloc[0]
    assert len(results) == 24
    assert results["trips", "fare_amount"] == ("ok", row_count, null_count)
    assert results["zones", "borough"] == ("ok", len(ZONES), 1)
    assert results["outer_trips", "tpep_pickup_datetime"] == (
        "missing_column",
        300,
        None,
    )
    assert results["outer_trips", "passenger_count"] == ("wrong_type", 300, None)
    assert results["outer_trips", "fare_amount"][0] == "ok"
    for name in REQUIRED_TRIP_COLUMNS:
        assert results["absent", name] == ("missing_input", None, None)


def test_strict_input_check_lists_all_errors(spark, tiny_dir, tmp_path):
    inputs = batch_job_inputs(table_path(tiny_dir, "outer_trips"), str(tmp_path))
    with pytest.raises(InputError) as exc_info:
        check_inputs(spark, inputs, strict=True)
    assert str(exc_info.value).split("; ") == [
        "trips.tpep_pickup_datetime: missing_column",
        "trips.tpep_dropoff_datetime: missing_column",
        "trips.passenger_count: wrong_type",
        f"zones: missing_input at {tmp_path}",
    ]


def test_run_reports_all_missing_inputs_and_writes_nothing(spark, tmp_path, output_dir):
    job = ScheduledJob(
        str(tmp_path / "no-trips"), str(tmp_path / "no-zones.csv"), output_dir
    )
    with pytest.raises(InputError, match="no-trips.*no-zones"):
        job.run(spark, retry_delay=0)
    assert not Path(output_dir).exists()


def test_run_report_matches_output_files(spark, data_dir, output_dir):
    valid_count = len(query_with_views(data_dir, "SELECT trip_id FROM kept"))
    report = scheduled_run_report(spark, data_dir, output_dir).collect()
    assert len(report) == 4
    for table in report:
        files = data_files(f"{output_dir}/{table.table_name}")
        row_count = sum(pq.read_metadata(file).num_rows for file in files)
        assert table[1:] == (
            row_count,
            valid_count,
            True,
            len(files),
            sum(f.stat().st_size for f in files),
        )


def test_retry_recovers_from_partial_overwrite(
    spark, tiny_dir, awkward_dir, output_dir
):
    ScheduledJob(*get_input_paths(tiny_dir), output_dir).run(spark, retries=0)
    pending_failures = ["hourly_stats", "processed_trips"]

    def fail_twice(table_name):
        if pending_failures[-1:] == [table_name]:
            raise ConnectionError(pending_failures.pop())

    job = ScheduledJob(
        *get_input_paths(awkward_dir), output_dir, on_table_written=fail_twice
    )
    assert job.run(spark, "nightly", retry_delay=0).run_id == "nightly"
    assert not pending_failures
    assert_output_matches_clean_run(spark, awkward_dir, output_dir)


def test_run_fails_after_two_retries(spark, tiny_dir, output_dir):
    written_tables = []

    def always_fail(table_name):
        written_tables.append(table_name)
        raise ConnectionError

    job = ScheduledJob(
        *get_input_paths(tiny_dir), output_dir, on_table_written=always_fail
    )
    with pytest.raises(ConnectionError):
        job.run(spark, retry_delay=0)
    assert written_tables == ["processed_trips"] * 3


def test_run_fails_if_output_dir_is_locked(spark, tiny_dir, output_dir):
    with exclusive_use(spark, output_dir), pytest.raises(OutputBusyError):
        ScheduledJob(*get_input_paths(tiny_dir), output_dir).run(spark, retries=0)
    assert not data_files(output_dir)


def test_run_fails_if_table_is_corrupted_after_write(spark, tiny_dir, output_dir):
    def duplicate_hourly_file(table_name):
        if table_name == "hourly_stats":
            (file,) = data_files(f"{output_dir}/hourly_stats")
            file.with_name("again.parquet").write_bytes(file.read_bytes())

    job = ScheduledJob(
        *get_input_paths(tiny_dir), output_dir, on_table_written=duplicate_hourly_file
    )
    with pytest.raises(OutputError, match="hourly_stats: totals_differ"):
        job.run(spark, retries=0)


def test_output_audit_distinguishes_failure_types(spark, tiny_dir, output_dir):
    assert {audit.status for audit in audit_outputs(spark, output_dir)} == {"missing"}
    valid_count = run_etl(spark, *get_input_paths(tiny_dir), output_dir).kept_trips
    borough_file, hourly_file, weekend_file = (
        data_files(f"{output_dir}/{n}").pop() for n in STATISTICS_COLUMNS
    )
    borough_file.with_name("again.parquet").write_bytes(borough_file.read_bytes())
    missing_column_df = spark.createDataFrame(
        pq.read_table(hourly_file).drop_columns("avg_fare")
    )
    missing_column_df.write.mode("overwrite").parquet(str(hourly_file.parent))
    # Deliberately corrupt the file for this test.
    weekend_file.write_bytes(b"this is not a Parquet file")

    assert [
        (audit.status, audit.trips_covered)
        for audit in audit_outputs(spark, output_dir)
    ] == [
        ("ok", valid_count),
        ("totals_differ", 2 * valid_count),
        ("bad_schema", valid_count),
        ("unreadable", None),
    ]
    with pytest.raises(OutputError, match="borough_stats.*hourly_stats.*weekend_stats"):
        audit_outputs(spark, output_dir, strict=True)


def test_scheduled_run_aggregates_trips_in_parallel(spark, make_data):
    assert_aggregated_in_parallel(
        spark, scheduled_run_report, make_data(trips=[make_trip()])
    )

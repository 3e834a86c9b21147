"""End-to-end CLI tests, from argument parsing to exit code."""

import json

import pytest

from meterline.cli import main
from meterline.plans.trip_store import TripStore
from meterline.sources.tables import table_path
from tests.support import data_files, make_trip, update, void, write_records


@pytest.fixture
def meterline(spark):
    def run_cli(*args, **options) -> int:
        flags = [
            part
            for name, value in options.items()
            for part in (f"--{name}", str(value))
        ]
        return main([*args, *flags], spark)

    return run_cli


@pytest.fixture
def small_dir(make_data):
    trips = [
        make_trip(1),
        make_trip(2, trip_distance=30.0),
        make_trip(3, fare_amount=None),
    ]
    return make_data(trips=trips, trip_updates=[void(1, 1), update(2, make_trip(4))])


@pytest.fixture
def inputs(small_dir):
    return {name: table_path(small_dir, name) for name in ("trips", "zones")}


def test_run_prints_json_report_and_output_passes_verification(
    meterline, inputs, output_dir, capsys
):
    options = "--max-distance=20", "--run-id=night", "--json"
    assert meterline("run", *options, **inputs, output=output_dir) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["run_id"], report["counts"]["kept_trips"]) == ("night", 1)
    assert [table["verified"] for table in report["tables"]] == [True] * 4
    assert meterline("verify", output=output_dir) == 0


def test_run_prints_execution_date_and_statistics(
    meterline, inputs, output_dir, capsys
):
    options = "--run-id=night", "--execution-date=2024-01-31"
    assert meterline("run", *options, **inputs, output=output_dir) == 0
    heading, *sections = capsys.readouterr().out.strip().split("\n\n")
    last_rows = {text.split()[0]: text.splitlines()[-1].split() for text in sections}
    assert heading.startswith("run night for 2024-01-31, finished at ")
    assert last_rows["borough_stats"][:4] == ["Harbour", "2", "16.0", "10.0"]
    assert last_rows["hourly_stats"] == ["10", "2", "10.0", "16.0"]
    assert last_rows["weekend_stats"] == ["1", "2", "10.0", "16.0", "10.0"]
    assert meterline("history", output=output_dir) == 0
    assert capsys.readouterr().out.count("2024-01-31") == 3


def test_strict_upsert_fails_on_invalid_header(spark, meterline, make_data, output_dir):
    csv_lines = ["LocationID,Zone,Borough,service_zone", "1,Old Quay,Harbour,Core"]
    records = [
        {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(csv_lines, 1)
    ]
    paths = {"data": make_data(zone_csv_lines=records), "output": output_dir}
    assert meterline("job", "zone_lookup_upsert", **paths, set="strict=true") == 1
    assert not data_files(output_dir)
    assert meterline("job", "zone_lookup_load", **paths) == 0
    rejected_df = spark.read.parquet(f"{output_dir}/unusable_lines")
    assert rejected_df.collect() == [(1, None, "wrong_header", csv_lines[0])]


def test_restore_rebuilds_snapshot_from_version_history(
    spark, meterline, small_dir, tmp_path, output_dir
):
    assert (
        meterline("job", "trip_version_history", data=small_dir, output=output_dir) == 0
    )
    assert (
        meterline(
            "restore", "--as-of=2024-03-31", output=output_dir, result=tmp_path / "t"
        )
        == 0
    )
    assert {row.trip_id for row in spark.read.parquet(f"{tmp_path}/t").collect()} == {
        1,
        2,
        3,
    }


def test_validation_failures_return_nonzero_exit_code(
    meterline, inputs, output_dir, capsys
):
    assert meterline("check", **inputs) == 0
    assert meterline("verify", output=output_dir) == 1
    assert meterline("check", trips=inputs["zones"], zones=inputs["zones"]) == 1
    assert meterline(
        "run", "--retries=0", trips=output_dir, zones=output_dir, output=output_dir
    )
    assert "trips: missing_input" in capsys.readouterr().err


def test_rerunning_completed_backfill_is_noop(meterline, inputs, output_dir):
    assert meterline("backfill", **inputs, output=output_dir) == 0
    files_before = data_files(output_dir)
    assert meterline("backfill", **inputs, output=output_dir) == 0
    assert files_before and data_files(output_dir) == files_before
    assert meterline("backfill", **inputs, output=output_dir, reload="2019-01-01") == 1


def test_merge_applies_updates_only_after_initial_load(
    spark, meterline, small_dir, output_dir
):
    updates_path = table_path(small_dir, "trip_updates")
    assert meterline("merge", updates=updates_path, output=output_dir) == 1
    assert (
        meterline("merge", trips=table_path(small_dir, "trips"), output=output_dir) == 0
    )
    assert meterline("merge", updates=updates_path, output=output_dir) == 0
    assert {row.trip_id for row in TripStore(spark, output_dir).trips().collect()} == {
        2,
        3,
        4,
    }


def test_stream_ingests_new_files_on_each_run(
    spark, meterline, inputs, tmp_path, output_dir
):
    paths = {"landing": tmp_path / "landing", "output": output_dir}
    for batch_no in (1, 2):
        write_records(
            paths["landing"] / f"{batch_no}.parquet", "trips", [make_trip(batch_no)]
        )
        assert (
            meterline("stream", "processed_trips", **paths, zones=inputs["zones"]) == 0
        )
        assert (
            spark.read.parquet(f"{output_dir}/live_processed_trips").count() == batch_no
        )
    assert meterline("stream", "processed_trips", **paths) == 1


def test_job_runs_by_name_with_job_specific_settings(
    spark, meterline, small_dir, output_dir
):
    forecast_args = "job", "demand_forecast"
    assert (
        meterline(
            *forecast_args,
            data=small_dir,
            result=output_dir,
            set="first_day=2024-01-01",
        )
        == 0
    )
    assert spark.read.parquet(output_dir).groupBy().sum("actual_trips").first()[0] == 2
    assert meterline(*forecast_args, data=small_dir, set="seed=1") == 1

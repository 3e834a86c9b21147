"""Tests that results are unchanged when tasks fail midway and are retried, as on executor loss."""

import pytest

from meterline.estimates.sampling import sample_by_hour
from meterline.operators.cleaning import kept_trips
from meterline.plans.etl import publish_trips
from meterline.plans.trip_store import TripStore
from meterline.sources.tables import read_table
from meterline.sql import load_sql
from tests.support import assert_same_rows, fail_first_task_attempt, run_sql


@pytest.fixture
def flaky_trips(spark, tiny_dir, tmp_path):
    """Yield a trips DataFrame whose tasks each fail once after emitting their rows."""
    marker_file = tmp_path / "a task failed"
    yield fail_first_task_attempt(read_table(spark, tiny_dir, "trips"), marker_file)
    assert marker_file.exists()


def test_batch_job_rows_and_counts_are_unchanged_on_retry(
    spark, tiny_dir, flaky_trips, output_dir
):
    report = publish_trips(
        flaky_trips, read_table(spark, tiny_dir, "zones"), output_dir
    )
    (funnel,) = run_sql(tiny_dir, load_sql("quality", "quality_funnel")).to_pylist()
    assert {name: getattr(report, name) for name in funnel} == funnel
    stored = spark.read.parquet(f"{output_dir}/processed_trips")
    assert_same_rows(stored, run_sql(tiny_dir, load_sql("plans", "trip_etl_run")))


def test_trip_store_has_no_duplicates_on_retry(
    spark, tiny_dir, flaky_trips, output_dir
):
    store = TripStore(spark, output_dir)
    store.load(flaky_trips, read_table(spark, tiny_dir, "trip_updates"))
    assert_same_rows(
        store.trips(), run_sql(tiny_dir, load_sql("plans", "trip_updates_merge"))
    )


def test_sampling_is_deterministic_on_retry(spark, tiny_dir, flaky_trips):
    expected = sample_by_hour(kept_trips(read_table(spark, tiny_dir, "trips")))
    assert_same_rows(sample_by_hour(kept_trips(flaky_trips)), expected)

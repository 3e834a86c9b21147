"""Test the physical plan properties that job performance depends on."""

import re

import pytest

from meterline.catalog import JOBS
from meterline.operators.cleaning import processed_trips, read_clean_trips
from meterline.operators.totals import aggregate_trips
from meterline.operators.updates import apply_updates
from meterline.plans.statistics import build_statistics_table
from meterline.sources.tables import read_table
from tests.support import assert_aggregated_in_parallel, make_trip

REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[1] in ("analytics", "quality", "estimates", "models")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_processing_pushes_down_filters_and_avoids_shuffles(spark, tiny_dir, plan_of):
    trips = read_table(spark, tiny_dir, "trips")
    zones = read_table(spark, tiny_dir, "zones")
    plan = plan_of(processed_trips(trips, zones))
    assert "Exchange" not in get_plan_operators(plan)
    assert get_plan_operators(plan).count("BroadcastHashJoin") == 2
    assert "LessThan(trip_distance,100.0)" in plan
    assert "LessThanOrEqual(passenger_count,6)" in plan


def test_totals_use_column_pruning_and_partial_aggregation(spark, tiny_dir, plan_of):
    plan = plan_of(aggregate_trips(read_clean_trips(spark, tiny_dir), "pickup_hour"))
    assert get_plan_operators(plan)[-4:-1] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 5


def test_merge_shuffles_once_after_map_side_deduplication(spark, tiny_dir, plan_of):
    tables = (read_table(spark, tiny_dir, name) for name in ("trips", "trip_updates"))
    operators = get_plan_operators(plan_of(apply_updates(*tables)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_python_udfs(spark, tiny_dir, plan_of, name):
    operators = " ".join(get_plan_operators(plan_of(JOBS[name](spark, tiny_dir))))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", operators)


def test_statistics_repartition_only_after_final_aggregation(spark, tiny_dir, plan_of):
    totals = aggregate_trips(
        read_clean_trips(spark, tiny_dir), "pickup_hour", "is_weekend"
    )
    operators = get_plan_operators(
        plan_of(build_statistics_table("hourly_stats", totals))
    )
    first_shuffle = operators.index("Exchange")
    assert operators[first_shuffle + 1 : first_shuffle + 3] == [
        "HashAggregate",
        "Exchange",
    ]
    assert operators.count("Exchange") == 2


def test_batch_job_aggregates_trips_in_parallel(spark, make_data):
    assert_aggregated_in_parallel(
        spark, JOBS["trip_etl_run"], make_data(trips=[make_trip()])
    )

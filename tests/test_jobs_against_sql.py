"""Parity tests for every job that has a reference SQL query."""

from importlib.resources import files
from pathlib import Path

import pytest

from meterline.catalog import JOBS
from meterline.session import run_concurrently
from meterline.sql import load_sql
from tests.support import assert_same_rows, run_sql

PACKAGE_BY_STATEMENT = {
    path.stem: package
    for package in {job.__module__.split(".")[1] for job in JOBS.values()}
    for path in Path(files("meterline"), package).glob("sql/*.sql")
}


@pytest.mark.parametrize("name", sorted(PACKAGE_BY_STATEMENT))
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_sql(data_dir: str) -> None:
        expected = run_sql(data_dir, load_sql(PACKAGE_BY_STATEMENT[name], name))
        assert_same_rows(JOBS[name](spark, data_dir), expected)

    run_concurrently(spark, assert_matches_sql, [sample_dir, awkward_dir, empty_dir])

"""Test versioned tables, the output lease and the shared directory."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from meterline.errors import InputError, OutputBusyError, SettingsError
from meterline.plans.etl import trip_etl_run
from meterline.sources.compaction import compact
from meterline.sources.lease import CLAIMS_FOLDER, exclusive_use
from meterline.sources.tables import create_inline_table
from meterline.sources.versioned import VersionedTable
from meterline.sources.workspace import materialize, get_shared_dir
from tests.support import data_files


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_inline_table(spark, pairs, "part int, value string")


@pytest.fixture
def reopen(spark, output_dir):
    return lambda: VersionedTable(spark, output_dir, "part")


def test_replace_overwrites_only_specified_partitions(rows, reopen):
    reopen().replace(rows((1, "a"), (2, "b"), (-3, "c")))
    before = reopen()
    reopen().replace(rows((2, "B"), (4, "D")), {"2", "-3", "4"}, notes={"batch_id": 5})

    after = reopen()
    assert sorted(after.read().collect()) == [(1, "a"), (2, "B"), (4, "D")]
    assert sorted(before.read().collect()) == [(-3, "c"), (1, "a"), (2, "b")]
    assert after.read({"4", "-3"}).collect() == [(4, "D")]
    assert after.folders({"1"}) == before.folders({"1"}) != []
    assert after.notes == {"batch_id": 5}
    superseded = [Path(folder).name for folder in after.superseded_folders()]
    assert sorted(superseded) == ["part=-3", "part=2"]


def test_append_adds_to_partition_and_replace_overwrites_it(rows, reopen):
    reopen().append(rows((1, "a"), (2, "b")))
    reopen().append(rows((1, "c")))
    assert sorted(reopen().read({"1"}).collect()) == [(1, "a"), (1, "c")]
    reopen().replace(rows((1, "d")), {"1"})
    assert sorted(reopen().read().collect()) == [(1, "d"), (2, "b")]


def test_failed_write_leaves_table_unchanged(rows, reopen):
    reopen().replace(rows((1, "a")))
    failing_df = (
        rows((1, "b"))
        .repartition(2)
        .withColumn("value", raise_error("lost").cast("string"))
    )
    with pytest.raises(Exception, match="lost"):
        reopen().replace(failing_df)
    with pytest.raises(ValueError, match="outside"):
        reopen().replace(rows((1, "b")), {"2"})
    assert reopen().read().collect() == [(1, "a")]


def test_second_concurrent_writer_is_rejected(rows, reopen):
    first, second = reopen(), reopen()
    first.replace(rows((1, "first")))
    with pytest.raises(OutputBusyError):
        second.replace(rows((1, "second")))
    assert reopen().read().collect() == [(1, "first")]


def test_reading_uninitialized_table_raises(reopen):
    with pytest.raises(InputError):
        reopen().read()


def test_writer_expires_only_own_superseded_files_after_grace_period(rows, reopen):
    reopen().replace(rows((1, "of an earlier run")))
    table = reopen()
    previous_run_folders = table.folders()
    table.replace(rows((1, "a"), (2, "b")))
    snapshot = reopen().read()
    table.replace(rows((1, "c")), {"1"})
    assert sorted(snapshot.collect()) == [(1, "a"), (2, "b")]

    table.expire(grace_seconds=0)
    assert table.superseded_folders() == previous_run_folders
    assert sorted(reopen().read().collect()) == [(1, "c"), (2, "b")]


def test_compaction_rewrites_only_small_files(rows, reopen):
    table = reopen()
    for part, count in [
        (1, 60),
        (1, 45),
        (1, 45),
        (1, 45),
        (2, 70),
        (2, 5),
        (-3, 1),
        (-3, 1),
    ]:
        table.append(rows(*[(part, str(n)) for n in range(count)]).coalesce(1))
    rows_before = sorted(table.read().collect())
    unchanged_folders = table.folders({"2"})

    compact(table, rows_per_file=100)
    files = [file for folder in table.folders() for file in data_files(folder)]
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [
        2,
        5,
        60,
        67,
        68,
        70,
    ]
    assert sorted(table.read().collect()) == rows_before
    assert table.folders({"2"}) == unchanged_folders
    version = table.version
    compact(table, rows_per_file=100)
    assert table.version == version


def test_batch_job_respects_lease(spark, awkward_dir, output_dir):
    with exclusive_use(spark, output_dir), pytest.raises(OutputBusyError):
        trip_etl_run(spark, awkward_dir, output_dir)
    assert not data_files(output_dir)


def test_lease_renewal_failure_aborts_job(spark, output_dir):
    slow_df = (
        spark.range(600)
        .coalesce(1)
        .selectExpr("reflect('java.lang.Thread', 'sleep', 100L)")
    )
    with pytest.raises(OutputBusyError, match="could not keep"):
        with exclusive_use(spark, output_dir, stale_after=1.5):
            lease_dir = Path(output_dir, CLAIMS_FOLDER)
            lease_dir.rename(lease_dir.with_name("out_of_reach"))
            lease_dir.touch()
            slow_df.toDF("value").write.parquet(f"{output_dir}/table")
    assert not Path(output_dir, "table", "_SUCCESS").exists()


def test_lease_is_exclusive_until_released(spark, output_dir):
    with exclusive_use(spark, output_dir, stale_after=1.5):
        time.sleep(2)
        with pytest.raises(OutputBusyError), exclusive_use(
            spark, output_dir, stale_after=1.5
        ):
            pass
    with exclusive_use(spark, output_dir):
        pass


def test_stale_lease_is_ignored_but_not_deleted(spark, output_dir):
    stale_lease = Path(output_dir, CLAIMS_FOLDER, "run-killed")
    stale_lease.parent.mkdir(parents=True)
    stale_lease.touch()
    os.utime(stale_lease, (time.time() - 3600,) * 2)
    with exclusive_use(spark, output_dir):
        pass
    assert list(stale_lease.parent.iterdir()) == [stale_lease]


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

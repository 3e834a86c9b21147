"""Shared scratch storage for intermediate results that must survive executor loss."""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterline.errors import SettingsError
from meterline.sources.files import ManagedLocation

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, purpose: str) -> ManagedLocation:
    """Return a unique scratch location under the shared directory."""
    return ManagedLocation(
        spark, posixpath.join(get_shared_dir(spark), "meterline"), purpose
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch directory."""
    return output_dir or new_scratch_location(spark, "output").path


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size.
    """
    spark = frame.sparkSession
    location = new_scratch_location(spark, purpose)
    frame.write.parquet(location.path)
    location.remove_at_exit()
    return spark.read.schema(frame.schema).parquet(location.path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()

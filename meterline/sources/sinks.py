"""Plain Parquet table writers, for output that a job can recompute from its inputs."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter

from meterline.session import run_concurrently, temporary_settings
from meterline.sources.files import Location
from meterline.sources.tables import partition_names

DEFAULT_ROWS_PER_FILE = 1_000_000

# Once a task has this many open writers, it sorts its remaining rows instead of opening more files.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def replace_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    max_rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the written data."""
    _overwrite_writer(frame, "static", max_rows_per_file).parquet(
        path, partitionBy=partition_by
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def replace_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite the named tables under `output_dir` concurrently and return them in order."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: replace_table(tables[name], posixpath.join(output_dir, name)),
        tables,
    )


def replace_partitions(
    frame: DataFrame, path: str, partition_by: str, values: Iterable[str]
) -> None:
    """Overwrite the partitions listed in `values` with `frame`, leaving the others unchanged.

    Each task keeps one file open per partition to avoid buffering and sorting all its rows.
    """
    existing_dirs = set(Location(frame.sparkSession, path).names())
    existing_values = {
        value for value in values if f"{partition_by}={value}" in existing_dirs
    }
    with temporary_settings(frame.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        _overwrite_writer(frame, "dynamic", DEFAULT_ROWS_PER_FILE).parquet(
            path, partitionBy=partition_by
        )
    if existing_values:
        # Dynamic partition overwrite skips partitions that receive no rows, so clear them here.
        empty_df = frame.drop(partition_by).limit(0)
        for value in existing_values - partition_names(frame, partition_by):
            replace_table(empty_df, posixpath.join(path, f"{partition_by}={value}"))


def append_rows(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a table, creating it if it does not exist."""
    writer = frame.write.mode("append").option(
        "maxRecordsPerFile", DEFAULT_ROWS_PER_FILE
    )
    writer.parquet(path, partitionBy=partition_by)


def rebalance_by(frame: DataFrame, column: str) -> DataFrame:
    """Rebalance by `column` so that a partitioned write produces few files per partition.

    Unlike `repartition`, this lets adaptive query execution split a skewed key across tasks.
    """
    return frame.hint("rebalance", column)


def _overwrite_writer(
    frame: DataFrame, overwrite_mode: str, max_rows_per_file: int
) -> DataFrameWriter:
    if max_rows_per_file < 1:
        raise ValueError("max_rows_per_file must be at least 1")
    return frame.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=max_rows_per_file
    )

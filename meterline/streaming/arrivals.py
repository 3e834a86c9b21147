"""Streaming file sources and a runner that uses the available-now trigger."""

import math
import posixpath
from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterline.errors import InputError
from meterline.sources.files import Location
from meterline.sources.schemas import TRIP_SCHEMA, UPDATE_SCHEMA
from meterline.sources.sinks import DEFAULT_ROWS_PER_FILE, replace_table
from meterline.sources.tables import table_path

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 256 * 1024**3
_MIN_ROWS_PER_TASK = 25_000


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, with an explicit schema.

    Micro-batch size is limited by `files_per_batch` if set, otherwise by `bytes_per_batch`.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(landing_dir)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    pieces_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, to run a job on historical data.

    A directory is always streamed in place, so later runs pick up newly added files. A single-file
    table is first split into chunks under `pieces_dir`.
    """
    if Location(spark, path).is_file():
        _write_replay_chunks(
            spark.read.schema(schema).parquet(path), path, pieces_dir, batches
        )
        path = pieces_dir
    elif Location(spark, pieces_dir).exists():
        raise InputError(
            f"{path} was a single file when its replay began; use a new output folder"
        )
    num_files = max(len(spark.read.schema(schema).parquet(path).inputFiles()), 1)
    # Add half an average file of headroom so a batch isn't cut off just below its target size.
    batch_bytes = math.ceil(
        Location(spark, path).size() * (1 / batches + 0.5 / num_files)
    )
    return read_landing_stream(
        spark, path, schema, bytes_per_batch=min(batch_bytes + 1, MAX_BATCH_BYTES)
    )


def replay_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    job: str,
    columns: Iterable[str] = TRIP_SCHEMA.names,
) -> DataFrame:
    """Replay the trips in `data_dir` for one job, reading only the given columns."""
    schema = StructType([TRIP_SCHEMA[name] for name in columns])
    return replay(
        spark,
        table_path(data_dir, "trips"),
        schema,
        _replay_chunks_dir(output_dir, job),
    )


def replay_updates(
    spark: SparkSession, data_dir: str, output_dir: str, job: str
) -> DataFrame:
    path = table_path(data_dir, "trip_updates")
    return replay(spark, path, UPDATE_SCHEMA, _replay_chunks_dir(output_dir, job))


def run_available_now(
    writer: DataStreamWriter, startup_context: AbstractContextManager | None = None
) -> StreamingQuery:
    """Process all data available since the writer's checkpoint, then stop. Failures propagate.

    A query captures its Spark config at startup, so `startup_context` can apply overrides for it.
    """
    with startup_context or nullcontext():
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def _write_replay_chunks(
    df: DataFrame, path: str, pieces_dir: str, batches: int
) -> None:
    """Split the source into chunks only once, so an interrupted replay reuses the same files."""
    source = Location(df.sparkSession, path)
    marker = Location(df.sparkSession, pieces_dir, "_source")
    fingerprint = f"{source.size()} bytes, changed at {source.modification_time()}"
    if not marker.exists():
        replace_table(df, pieces_dir, max_rows_per_file=_rows_per_chunk(df, batches))
        marker.publish_text(fingerprint)
    elif marker.read_text() != fingerprint:
        raise InputError(
            f"{path} has changed since its replay began; use a new output folder"
        )


def _rows_per_chunk(df: DataFrame, batches: int) -> int:
    """Return a size that gives each core a chunk per batch, unless tasks would be too small."""
    rows_per_batch = max(math.ceil(df.count() / batches), 1)
    rows_per_core = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        max(rows_per_core, _MIN_ROWS_PER_TASK), rows_per_batch, DEFAULT_ROWS_PER_FILE
    )


def _replay_chunks_dir(output_dir: str, job: str) -> str:
    return posixpath.join(output_dir, "replayed", job)

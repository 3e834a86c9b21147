"""Helpers for materializing intermediate tables between operator stages."""

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.small import broadcast_if_small
from meterline.session import temporary_settings
from meterline.sources.workspace import materialize

_STAGE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Narrow rows compress well, so they take about 20x their on-disk size in a hash table.
MAX_LOOKUP_BYTES = 2 * 1024 * 1024


def stored(df: DataFrame, stage_name: str) -> DataFrame:
    """Materialize a DataFrame to shared storage so it is computed once and survives executor loss."""
    with temporary_settings(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, stage_name)


def materialize_lookup(
    df: DataFrame, stage_name: str, max_bytes: int = MAX_LOOKUP_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it fits in `max_bytes`.

    Otherwise both sides are shuffled and Spark splits any skewed partitions. That optimization
    applies only because this side is now a table scan rather than an aggregate.
    """
    return broadcast_if_small(stored(df, stage_name), max_bytes)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(spark: SparkSession, size: int, size_per_group: int) -> int:
    """Return the number of groups needed to bound group size and keep every task busy."""
    return max(-(-size // size_per_group), 2 * shuffle_partitions(spark))

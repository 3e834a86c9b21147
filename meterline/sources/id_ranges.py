"""Range partitioning for tables that are queried and updated by id.

A row's partition depends only on its id, and ids issued together share a partition, so a batch of
recent records reads and rewrites only a small part of the table. Range numbers wrap around, which
bounds the number of partitions however sparse the ids are.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright

from meterline.sources.sinks import rebalance_by

ID_RANGE = "id_range"

RANGE_BITS = 22
_NUM_RANGES = 1024


def with_id_range(df: DataFrame, id_column: str) -> DataFrame:
    range_index = pmod(
        shiftright(col(id_column).cast("long"), RANGE_BITS), lit(_NUM_RANGES)
    )
    return df.withColumn(ID_RANGE, range_index.cast("int"))


def cluster_by_id_range(df: DataFrame, id_column: str) -> DataFrame:
    """Rebalance to write few files per range, and sort by id so that lookups can skip pages."""
    return rebalance_by(df, ID_RANGE).sortWithinPartitions(ID_RANGE, id_column)

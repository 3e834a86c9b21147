"""Expand aggregated counts into individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

COPIES_PER_CHUNK = 100_000


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in column `times`, numbering the copies from 1 in `copy`.

    Large counts are split into chunks and repartitioned across the cluster before being exploded.
    `df` is read twice, so it should be materialized.
    """
    count, chunk_start = col(times), col("_first")
    one = lit(1).cast("long")
    single_chunk = df.filter(count.between(1, COPIES_PER_CHUNK)).withColumn(
        "_first", one
    )
    multi_chunk = df.filter(count > COPIES_PER_CHUNK).withColumn(
        "_first", explode(sequence(one, count, lit(COPIES_PER_CHUNK)))
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(num_partitions, "_first", times)
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + (COPIES_PER_CHUNK - 1), count)
    )
    return chunks.withColumn("copy", explode(copy_numbers)).drop("_first")

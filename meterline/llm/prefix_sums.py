"""Distributed prefix sums that avoid sorting a whole group in one task. DataFrame API only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from meterline.llm.stages import materialize_lookup, stored


def materialize_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition and materialize rows, with a `slice` id that is non-decreasing in sort order.

    Spark picks the range bounds by random sampling. Materializing keeps them stable, even across
    task retries.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "slice", spark_partition_id()
    )
    return stored(partitioned, "range-slices")


def with_prefix_sums(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add `<column>_before` for each value column: its exclusive prefix sum within the group.

    Rows are range-partitioned by the group and order columns, so a large group spans many
    partitions. Each partition is summed independently, then offset by the group's total over the
    preceding partitions. `group_col` must not contain nulls.
    """
    partitioned = materialize_range_partitions(df, [group_col, *order_cols])
    totals = partitioned.groupBy(group_col, "slice").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offset_window = Window.partitionBy(group_col).orderBy("slice")
    offsets = totals.select(
        group_col,
        "slice",
        *[
            (F.sum(c).over(offset_window) - col(c)).alias(f"{c}_before")
            for c in value_cols
        ],
    )
    running_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(
        materialize_lookup(offsets, "slice-offsets"), [group_col, "slice"]
    ).select(
        *df.columns,
        *[
            (col(f"{c}_before") + F.sum(c).over(running_window) - col(c)).alias(
                f"{c}_before"
            )
            for c in value_cols
        ],
    )

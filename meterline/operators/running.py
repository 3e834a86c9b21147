"""Exact running totals, ranks and minima within groups of any size.

A window function processes each group in a single task. To handle skew, oversized groups are split
into similarly sized slices at the quantiles of the ordering column. Each slice is processed in its
own task and combined with aggregates of the other slices. Slice boundaries only balance the load;
they don't affect the result.

In every function, `order` must uniquely identify the rows of a group, and its first column must be
numeric, finite and nearly unique within the group. Null keys are grouped like any other value.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from meterline.operators.small import broadcast_if_small
from meterline.operators.totals import sum_columns
from meterline.sources.workspace import materialize

MAX_WINDOW_ROWS = 200_000

_SLICE_KEYS = ["_group", "_slice"]


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add each weight's inclusive running sum `<weight>_so_far` and group sum `<weight>_total`."""
    materialized = materialize(df, "running-totals")
    sliced = _slice_large_groups(materialized, keys, order[0])
    if sliced is None:
        return _with_window_totals(materialized, keys, order, weights)

    offsets = broadcast_if_small(
        materialize(_slice_offsets(sliced, weights), "slice-offsets")
    )
    totals = _with_window_totals(sliced, _SLICE_KEYS, order, weights).join(
        offsets, _SLICE_KEYS, "left"
    )
    for weight in weights:
        totals = totals.withColumns(
            {
                f"{weight}_so_far": expr(
                    f"{weight}_so_far + coalesce(_before_{weight}, 0)"
                ),
                f"{weight}_total": coalesce(f"_whole_{weight}", f"{weight}_total"),
            }
        )
    return totals.drop("_is_large", *offsets.columns)


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `rank`, each row's 1-based position within its group."""
    running_counts = with_running_totals(
        df.withColumn("_one", lit(1)), keys, order, ["_one"]
    )
    return running_counts.withColumnRenamed("_one_so_far", "rank").drop(
        "_one", "_one_total"
    )


def with_following_min(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add `least_after`, the minimum of `column` over the group's later rows (null if none)."""
    materialized = materialize(df, "running-minima")
    sliced = _slice_large_groups(materialized, keys, order[0])
    if sliced is None:
        return materialized.withColumn(
            "least_after", _following_min(column, keys, order)
        )

    slice_minima = (
        sliced.filter("_is_large")
        .groupBy(_SLICE_KEYS)
        .agg(F.min(column).alias("_later"))
    )
    later_minima = slice_minima.withColumn(
        "_later", _following_min("_later", ["_group"], ["_slice"])
    )
    joined = sliced.join(
        broadcast_if_small(materialize(later_minima, "slice-minima")),
        _SLICE_KEYS,
        "left",
    )
    combined_min = least(_following_min(column, _SLICE_KEYS, order), "_later")
    return joined.select(*df.columns, combined_min.alias("least_after"))


def _following_min(column: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    descending_window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return F.min(column).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            **{f"{w}_so_far": F.sum(w).over(running_window) for w in weights},
            **{f"{w}_total": F.sum(w).over(group_window) for w in weights},
        }
    )


def _may_have_large_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group might exceed `MAX_WINDOW_ROWS`.

    No group is larger than its hash bucket, and counting a few buckets shuffles very little data.
    """
    row_count = df.count()
    if row_count <= MAX_WINDOW_ROWS:
        return False
    bucket = (
        pmod(xxhash64(*keys), lit(4 * row_count // MAX_WINDOW_ROWS))
        if keys
        else lit(True)
    )
    return df.groupBy(bucket).count().agg(F.max("count")).first()[0] > MAX_WINDOW_ROWS


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame | None:
    """Split oversized groups into numbered slices, or return None if there are no such groups.

    Every other group forms a single slice.
    """
    if not _may_have_large_groups(df, keys):
        return None
    large_groups = df.groupBy(*keys).count().filter(col("count") > MAX_WINDOW_ROWS)
    large_row_count = large_groups.agg(F.sum("count")).first()[0]
    if not large_row_count:
        return None
    group_key = struct(*keys).alias("_group")
    large_keys = materialize(
        large_groups.select(group_key, lit(True).alias("_is_large")), "large-groups"
    )
    flagged = df.select("*", group_key).join(
        broadcast_if_small(large_keys), "_group", "left"
    )

    num_slices = math.ceil(large_row_count / MAX_WINDOW_ROWS)
    probabilities = [index / num_slices for index in range(1, num_slices + 1)]
    boundaries = sorted(
        set(
            flagged.filter("_is_large").approxQuantile(
                column, probabilities, 0.25 / num_slices
            )
        )
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="_slice"
    )
    return bucketizer.transform(flagged).withColumn(
        "_slice", expr("if(_is_large, int(_slice), 0)")
    )


def _slice_offsets(sliced: DataFrame, weights: Sequence[str]) -> DataFrame:
    """For each slice of an oversized group, sum the weights of preceding slices and the group."""
    slice_totals = (
        sliced.filter("_is_large").groupBy(_SLICE_KEYS).agg(*sum_columns(*weights))
    )
    return _with_window_totals(
        slice_totals, ["_group"], ["_slice"], weights
    ).selectExpr(
        *_SLICE_KEYS,
        *[f"{weight}_so_far - {weight} AS _before_{weight}" for weight in weights],
        *[f"{weight}_total AS _whole_{weight}" for weight in weights],
    )

"""A regression model based on hierarchical group means with shrinkage.

A prediction starts at the global mean. Each level, from coarsest to finest, moves it toward the
mean of the row's group with weight `n / (n + k)`, where n is the group size. Large groups rely on
their own mean, small groups shrink toward the parent estimate, and unseen groups fall back to it.

`k` is estimated as in Bühlmann credibility: the level's within-group variance divided by the
variance that the level explains. Levels that explain no variance are skipped.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, grouping_id, lit

from meterline.operators.small import broadcast_if_small
from meterline.sources.sinks import replace_table

MAX_BROADCAST_MODEL_BYTES = 32 * 1024 * 1024


class NestedMeans:
    """A model stored at `path`. Each level lists the grouping columns it adds to its parent."""

    def __init__(self, path: str, levels: Sequence[Sequence[str]]):
        self._path = path
        self._keys_of_level = list(accumulate(map(list, levels), initial=[]))

    def fit(self, train_df: DataFrame) -> None:
        """Fit the `target` column in one pass and save one row per group at each level."""
        all_keys = self._keys_of_level[-1]
        leaf_stats = train_df.groupBy(*all_keys).agg(
            expr("count(*) AS n"),
            expr("sum(target) AS total"),
            expr("sum(target * target) AS squares"),
        )
        group_stats = leaf_stats.groupingSets(self._keys_of_level, *all_keys).agg(
            (len(all_keys) - bit_count(grouping_id())).alias("key_count"),
            expr("sum(n) AS examples"),
            expr("sum(total) / sum(n) AS mean"),
            expr(
                "greatest(sum(squares) - sum(total) * sum(total) / sum(n), 0) AS scatter"
            ),
        )
        replace_table(group_stats, self._path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an `estimate` column, which is null only if the training set was empty."""
        group_stats = df.sparkSession.read.parquet(self._path)
        level_stats = group_stats.groupBy("key_count").agg(
            expr("try_divide(sum(scatter), sum(examples - 1)) AS variance"),
            expr("max(mean) AS mean"),
        )
        level_stats = {level.key_count: level for level in level_stats.collect()}
        if not level_stats:
            return df.withColumn("estimate", lit(None).cast("double"))

        df = df.withColumn("estimate", lit(level_stats[0].mean))
        residual_variance = level_stats[0].variance
        for keys in self._keys_of_level[1:]:
            variance = level_stats[len(keys)].variance
            if variance is not None and variance < residual_variance:
                df = _refine_estimates(
                    df, group_stats, keys, variance / (residual_variance - variance)
                )
                residual_variance = variance
        return df


def _refine_estimates(
    df: DataFrame, group_stats: DataFrame, keys: list[str], k: float
) -> DataFrame:
    level_means = group_stats.filter(col("key_count") == len(keys)).select(
        *[col(key).alias(f"group_{key}") for key in keys],
        col("mean").alias("group_mean"),
        (col("examples") / (col("examples") + k)).alias("group_share"),
    )
    join_condition = expr(" AND ".join(f"{key} <=> group_{key}" for key in keys))
    updated_estimate = expr(
        "estimate + coalesce(group_share * (group_mean - estimate), 0)"
    )
    joined = df.join(
        broadcast_if_small(level_means, MAX_BROADCAST_MODEL_BYTES),
        join_condition,
        "left",
    )
    return joined.withColumn("estimate", updated_estimate).drop(*level_means.columns)

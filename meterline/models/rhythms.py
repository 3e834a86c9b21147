"""Cluster zones by hourly pickup profile, e.g. into office, residential and nightlife zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from meterline.errors import ConvergenceError
from meterline.operators.cleaning import read_clean_trips
from meterline.sources.workspace import materialize

CLUSTERS = 4
MIN_TRIPS = 20

_PROFILE_HOURS = 48
_MAX_ITERATIONS = 1000
_SEEDS = range(20)


def build_pickup_profiles(
    clean_trips: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Return each zone's pickup distribution over the 24 weekday and 24 weekend hours."""
    slot = expr("is_weekend * 24 + pickup_hour AS slot")
    slot_counts = (
        clean_trips.filter(isnotnull("pulocationid"))
        .groupBy("pulocationid", slot)
        .count()
    )
    zone_counts = slot_counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trip_count"),
        map_from_entries(collect_list(struct("slot", "count"))).alias("counts"),
    )
    profile = transform(
        sequence(lit(0), lit(_PROFILE_HOURS - 1)),
        lambda hour: coalesce(try_element_at("counts", hour), lit(0))
        / col("trip_count"),
    )
    eligible_zones = zone_counts.filter(col("trip_count") >= min_trips)
    return eligible_zones.select("pulocationid", "trip_count", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Run k-means to convergence. Each cluster's ID is its smallest zone ID."""
    labelled = _with_cluster_label(materialize(profiles, "zone-profiles"), num_clusters)
    centroid = expr(
        f"array({', '.join(f'avg(profile[{i}])' for i in range(_PROFILE_HOURS))})"
    )
    centroids = labelled.groupBy("label").agg(
        F.min("pulocationid").alias("cluster_id"), centroid.alias("centre")
    )
    distance = _euclidean_distance(col("profile"), col("centre")).alias(
        "centre_distance"
    )
    # Safe to broadcast: there are at most `num_clusters` centroids.
    return labelled.join(broadcast(centroids), "label").select(
        "pulocationid", "trip_count", "cluster_id", distance
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster and centroid distance of each pickup zone with enough trips."""
    return cluster_profiles(build_pickup_profiles(read_clean_trips(spark, data_dir)))


def _with_cluster_label(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if (
        len(profiles.select("profile").distinct().take(num_clusters + 1))
        <= num_clusters
    ):
        return profiles.withColumn("label", col("profile"))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    # A poor initialization can leave a cluster empty, so retry with another seed.
    for seed in _SEEDS:
        kmeans = KMeans(predictionCol="label", k=num_clusters, seed=seed)
        model = (
            kmeans.setInitSteps(2 + seed)
            .setMaxIter(_MAX_ITERATIONS)
            .setTol(1e-9)
            .fit(features_df)
        )
        sizes = model.summary.clusterSizes
        if (
            model.summary.numIter < _MAX_ITERATIONS
            and sum(size > 0 for size in sizes) == num_clusters
        ):
            return model.transform(features_df)
    raise ConvergenceError(f"k-means found no {num_clusters} settled clusters")


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

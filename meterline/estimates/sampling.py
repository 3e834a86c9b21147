"""A small weighted sample of trips, stratified by pickup hour, for quick exploration.

Each row gets a pseudorandom key hashed from the seed, trip id, file name and row index, and the
rows with the lowest keys in each hour are selected. The sample is therefore independent of
partitioning and task retries, and duplicates of a resent trip are sampled independently, like any
other rows. Rows with high keys are filtered out before the shuffle.
"""

import math
import posixpath
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, raise_error, when, xxhash64

from meterline.operators.cleaning import read_clean_trips
from meterline.operators.running import with_running_totals
from meterline.sources.sinks import replace_table
from meterline.sources.workspace import resolve_output_dir

MIN_SAMPLE_SIZE = 200
ONE_IN = 100


def sample_size(trip_count: int) -> int:
    return min(trip_count, max(MIN_SAMPLE_SIZE, math.ceil(trip_count / ONE_IN)))


def sample_by_hour(kept: DataFrame, seed: int = 0) -> DataFrame:
    """Sample exactly `sample_size` rows per hour without replacement and add a `weight` column.

    The input must come from a file source, because sampling uses the `_metadata` column.
    """
    counts = dict(kept.groupBy("pickup_hour").count().collect())
    sizes = {hour: sample_size(count) for hour, count in counts.items()}
    cutoffs = {hour: _safe_cutoff(sizes[hour], count) for hour, count in counts.items()}

    metadata = kept.metadataColumn("_metadata")
    random_key = (
        xxhash64(lit(seed), "trip_id", metadata.file_name, metadata.row_index) / 2.0**64
        + 0.5
    )
    keyed_trips = kept.withColumns({"draw": random_key, "draws": lit(1)})
    candidates = keyed_trips.filter(col("draw") <= _lookup_by_hour(cutoffs))
    ranked = with_running_totals(
        candidates, ["pickup_hour"], ["draw", "trip_id"], ["draws"]
    )

    weights = {hour: count / sizes[hour] for hour, count in counts.items()}
    weight = when(
        col("draws_total") >= _lookup_by_hour(sizes), _lookup_by_hour(weights)
    ).otherwise(
        raise_error("too few low draws for a whole sample; choose another seed")
    )
    sample = ranked.filter(col("draws_so_far") <= _lookup_by_hour(sizes))
    return sample.select(*kept.columns, weight.alias("weight"))


def estimate_hourly_stats(sample: DataFrame) -> DataFrame:
    """Estimate hourly statistics from a sample. The weights sum to the exact trip counts."""
    return sample.groupBy("pickup_hour").agg(
        F.round(F.max("weight") * F.count("*")).cast("long").alias("trip_count"),
        F.count("*").alias("sample_size"),
        avg("fare_amount").alias("avg_fare"),
        avg("trip_distance").alias("avg_distance"),
    )


def sampled_hourly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a sample stratified by pickup hour and use it to estimate hourly statistics."""
    sample = sample_by_hour(read_clean_trips(spark, data_dir), seed)
    path = posixpath.join(resolve_output_dir(spark, output_dir), "trip_sample")
    return estimate_hourly_stats(replace_table(sample, path))


def _safe_cutoff(size: int, row_count: int) -> float:
    """Return a threshold that at least `size` of `row_count` keys fall below with high probability.

    Only those rows need ranking. By the Chernoff bound, the failure probability is below exp(-40).
    """
    exponent = 40
    return (size + exponent + math.sqrt(exponent**2 + 2 * exponent * size)) / row_count


def _lookup_by_hour(values: Mapping[int, float]) -> Column:
    return lit([float(values.get(hour, 0)) for hour in range(24)])[col("pickup_hour")]

"""Detect meter faults and overcharging that the fixed cleaning thresholds miss.

Each trip gets three checks: fare given rate code, distance and duration; distance given route; and
duration given distance, location and hour. Each check uses the most specific peer group with enough
trips. The baseline is the group's median and spread on a log scale, both of which are robust to
outliers.
"""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    lit,
    log,
    percentile,
    stack,
    struct,
    when,
)

from meterline.functions.measures import PICKUP_TIME
from meterline.models.features import (
    distance_band,
    driving_effort,
    group_key,
    with_location_and_time_features,
)
from meterline.operators.cleaning import deduplicate_trips, read_clean_trips
from meterline.operators.small import broadcast_if_small
from meterline.operators.zones import ROUTE_COLUMNS
from meterline.sources.sinks import replace_table
from meterline.sources.tables import read_table
from meterline.sources.workspace import materialize, resolve_output_dir

MIN_PEERS = 20
ANOMALY_THRESHOLD = 5

# Bin values in 1% steps to bound the number of distinct values per peer group.
_STEPS_PER_LOG_UNIT = 100
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class AnomalyCheck:
    """A check that compares a trip's `column / scale()` with its peer group's baseline.

    `peers` lists grouping keys from finest to coarsest, ending with the global group. `scale`
    normalizes values so that they are comparable even across all trips. `min_spread` prevents
    low-variance groups from turning small differences into large scores.
    """

    name: str
    column: str
    scale: Callable[[], Column]
    peers: tuple[tuple[str, ...], ...]
    min_spread: float

    def peer_groups(self) -> list[Column]:
        return [
            group_key(f"{self.name} {level}", keys)
            for level, keys in enumerate(self.peers)
        ]


def _metered_miles() -> Column:
    """Return mile equivalents. The base fare and five minutes each typically cost about a mile."""
    return 1 + col("trip_distance") + col("trip_duration_minutes") / 5


ANOMALY_CHECKS = (
    AnomalyCheck(
        "fare",
        "fare_amount",
        scale=_metered_miles,
        peers=(("ratecodeid", "distance_band"), ("ratecodeid",), ()),
        min_spread=0.08,
    ),
    AnomalyCheck(
        "distance",
        "trip_distance",
        scale=lambda: lit(1),
        peers=(ROUTE_COLUMNS, ("pickup_borough", "dropoff_borough"), ()),
        min_spread=0.2,
    ),
    AnomalyCheck(
        "duration",
        "trip_duration_minutes",
        scale=driving_effort,
        peers=(
            ("distance_band", "pickup_borough", "pickup_hour"),
            ("pickup_hour",),
            (),
        ),
        min_spread=0.2,
    ),
)

_REQUIRED_COLUMNS = (
    "trip_id",
    PICKUP_TIME,
    "ratecodeid",
    *ROUTE_COLUMNS,
    *(c.column for c in ANOMALY_CHECKS),
)


def fit_baselines(clean_trips: DataFrame, zones: DataFrame, path: str) -> None:
    """Compute and save the median and spread of each peer group with enough trips, in one pass."""
    group_bin_pairs = [
        (group, floor(col(f"{check.name}_log_ratio") * _STEPS_PER_LOG_UNIT + 0.5))
        for check in ANOMALY_CHECKS
        for group in check.peer_groups()
    ]
    stacked = stack(
        lit(len(group_bin_pairs)),
        *(column for pair in group_bin_pairs for column in pair),
    )
    binned = _build_features(clean_trips, zones).select(
        stacked.alias("peer_group", "step")
    )
    histogram = binned.groupBy("peer_group", "step").count()
    group_stats = histogram.groupBy("peer_group").agg(
        F.sum("count").alias("peers"),
        percentile("step", [0.25, 0.5, 0.75], col("count")).alias("quartiles"),
    )
    q1, median, q3 = (col("quartiles")[i] / _STEPS_PER_LOG_UNIT for i in range(3))
    baseline = median.alias("median"), ((q3 - q1) / _NORMAL_IQR).alias("spread")
    replace_table(
        group_stats.filter(col("peers") >= MIN_PEERS).select("peer_group", *baseline),
        path,
    )


def score_trips(clean_trips: DataFrame, zones: DataFrame, path: str) -> DataFrame:
    """Return each trip's expected value and robust z-score for every check.

    `anomaly_score` is the largest absolute z-score, and `finding` gives its check and direction,
    e.g. `fare_high`. All are null if the baselines were fitted on fewer than `MIN_PEERS` trips.
    """
    baselines = broadcast_if_small(clean_trips.sparkSession.read.parquet(path))
    global_baselines = _global_baselines(baselines)
    scored = _build_features(clean_trips, zones)
    findings = []
    detail_columns = []
    score = col("anomaly_score")
    for check in ANOMALY_CHECKS:
        scored = _with_deviation(scored, baselines, global_baselines[check.name], check)
        deviation = col(f"{check.name}_deviation")
        high_finding = when(deviation == score, f"{check.name}_high")
        findings.append(high_finding.when(deviation == -score, f"{check.name}_low"))
        detail_columns += [f"usual_{check.name}", deviation]
    max_deviation = greatest(
        *[F.abs(f"{check.name}_deviation") for check in ANOMALY_CHECKS]
    )
    return scored.withColumn("anomaly_score", max_deviation).select(
        "trip_id",
        score,
        (score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        coalesce(*findings).alias("finding"),
        *detail_columns,
    )


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cleaned trips by ID, fit and save baselines, and score each trip against them."""
    projected = read_clean_trips(spark, data_dir).select(*_REQUIRED_COLUMNS)
    clean_trips = materialize(deduplicate_trips(projected), "scored-trips")
    zones = read_table(spark, data_dir, "zones")
    path = posixpath.join(resolve_output_dir(spark, output_dir), "trip_norms")
    fit_baselines(clean_trips, zones, path)
    return score_trips(clean_trips, zones, path)


def _build_features(clean_trips: DataFrame, zones: DataFrame) -> DataFrame:
    scales = {f"{check.name}_scale": check.scale() for check in ANOMALY_CHECKS}
    log_ratios = {
        f"{check.name}_log_ratio": log(check.column) - log(f"{check.name}_scale")
        for check in ANOMALY_CHECKS
    }
    return (
        with_location_and_time_features(clean_trips, zones)
        .withColumns({"distance_band": distance_band(), **scales})
        .withColumns(log_ratios)
    )


def _global_baselines(baselines: DataFrame) -> Row:
    """Collect each check's global median and spread. These are constants, so no join is needed."""
    baseline = struct("median", "spread")
    global_columns = [
        when(col("peer_group") == check.peer_groups()[-1], baseline)
        for check in ANOMALY_CHECKS
    ]
    return (
        baselines.agg(*map(F.max, global_columns))
        .toDF(*(check.name for check in ANOMALY_CHECKS))
        .first()
    )


def _with_deviation(
    trips: DataFrame,
    baselines: DataFrame,
    global_baseline: Row | None,
    check: AnomalyCheck,
) -> DataFrame:
    medians, spreads = [], []
    for level, group in enumerate(check.peer_groups()[:-1]):
        key, median, spread = (
            f"{check.name}_{column}_{level}" for column in baselines.columns
        )
        trips = trips.join(
            baselines.toDF(key, median, spread), col(key) == group, "left"
        )
        medians.append(median)
        spreads.append(spread)
    global_median, global_spread = map(lit, global_baseline or (None, None))
    median = coalesce(*medians, global_median)
    spread = greatest(coalesce(*spreads, global_spread), lit(check.min_spread))
    return trips.withColumns(
        {
            f"usual_{check.name}": exp(median) * col(f"{check.name}_scale"),
            f"{check.name}_deviation": (col(f"{check.name}_log_ratio") - median)
            / spread,
        }
    )

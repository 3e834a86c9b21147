"""Tests that approximate results stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from meterline.estimates import sampling
from meterline.estimates.distinct_routes import approx_distinct_routes
from meterline.estimates.quantiles import approx_fare_quantiles
from meterline.estimates.sampling import sample_by_hour, sampled_hourly_stats
from meterline.functions.measures import MEASURE_COLUMNS
from meterline.operators.cleaning import read_clean_trips
from meterline.sql import with_shared_views
from tests.support import query_with_views, run_sql, make_trip

EXACT_ROUTE_COUNTS_SQL = """
SELECT pickup_borough, date_trunc('month', pickup_date)::DATE AS pickup_month, count(*),
    count(DISTINCT (pulocationid, dolocationid)),
    count(DISTINCT (pulocationid, dolocationid, pickup_hour))
FROM kept WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY ALL
"""


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    clean_trips = query_with_views(data_dir, "FROM kept")
    trips_by_borough = dict(
        list(clean_trips.groupby(clean_trips["pickup_borough"].fillna("")))
    )
    rows = approx_fare_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 9 * len(trips_by_borough)
    for row in rows:
        values = np.sort(
            trips_by_borough[row.pickup_borough or ""][MEASURE_COLUMNS[row.measure]]
        )
        ranks = np.flatnonzero(values == row.quantile_value) + 1
        assert row.trip_count == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_distinct_route_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        data_dir, with_shared_views(EXACT_ROUTE_COUNTS_SQL)
    ).to_pylist()
    exact = {
        (borough, month): counts
        for borough, month, *counts in map(dict.values, exact_rows)
    }
    estimated = {
        row[:2]: row[2:] for row in approx_distinct_routes(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, (trip_count, *distinct_counts) in estimated.items():
        assert trip_count == exact[group_key][0]
        assert distinct_counts == pytest.approx(exact[group_key][1:], rel=0.05, abs=2)


def test_sample_means_are_within_six_standard_errors(spark, data_dir):
    trips_by_hour = dict(
        list(query_with_views(data_dir, "FROM kept").groupby("pickup_hour"))
    )
    rows = sampled_hourly_stats(spark, data_dir).collect()
    assert sorted(row.pickup_hour for row in rows) == sorted(trips_by_hour)
    for row in rows:
        trips = trips_by_hour[row.pickup_hour]
        size = min(len(trips), max(200, math.ceil(len(trips) / 100)))
        assert (row.trip_count, row.sample_size) == (len(trips), size)
        estimates = (row.avg_fare, trips.fare_amount), (
            row.avg_distance,
            trips.trip_distance,
        )
        for mean, values in estimates:
            tolerance = (
                0 if size == len(trips) else 6 * values.std(ddof=0) / math.sqrt(size)
            )
            assert mean == pytest.approx(values.mean(), abs=tolerance + 1e-9)


def test_duplicates_are_sampled_uniformly_regardless_of_partitioning(spark, make_data):
    data_dir = make_data(
        trips=[make_trip(0)] * 10_000 + [make_trip(n) for n in range(1, 20_002)]
    )
    clean_trips = read_clean_trips(spark, data_dir)

    def count_sampled_rows(trips, seed):
        return Counter(
            sample_by_hour(trips, seed).select("trip_id", "weight").collect()
        )

    sample = count_sampled_rows(clean_trips, seed=1)
    assert sample.total() == 301
    assert 60 < sample[0, 30_001 / 301] < 140
    assert sorted(sample.values())[-2] == 1
    assert count_sampled_rows(clean_trips.repartition(7), seed=1) == sample
    assert count_sampled_rows(clean_trips, seed=2) != sample


def test_undersized_sample_raises(spark, make_data, monkeypatch):
    monkeypatch.setattr(sampling, "_safe_cutoff", lambda size, count: size / count / 2)
    with pytest.raises(Exception, match="too few low draws"):
        sampled_hourly_stats(
            spark, make_data(trips=[make_trip(n) for n in range(2000)])
        )

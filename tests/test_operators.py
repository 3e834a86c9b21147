"""Test the operators for large groups, lowering thresholds so small inputs exercise them."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from meterline.catalog import JOBS
from meterline.errors import ConvergenceError
from meterline.operators import keys, repeat, running
from meterline.operators.chains import trace_chains
from meterline.operators.small import broadcast_if_small
from meterline.sources.tables import create_inline_table, read_table
from meterline.sources.workspace import materialize
from meterline.sql import load_sql
from tests.support import assert_same_rows, run_sql, measure_shuffle_bytes


def test_sliced_running_totals_match_plain_window(spark, monkeypatch):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 50)
    df = spark.range(2000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN id % 40 END AS key",
        "xxhash64(id) AS position",
        "id % 7 - 2 AS weight",
    )
    window = Window.partitionBy("key")
    expected = df.withColumns(
        {
            "weight_so_far": F.sum("weight").over(window.orderBy("position")),
            "weight_total": F.sum("weight").over(window),
        }
    )
    actual = running.with_running_totals(df, ["key"], ["position"], ["weight"])
    assert_same_rows(actual.select(expected.columns), expected)


@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("quality", "refund_matching"),
        ("quality", "monthly_drift"),
        ("quality", "feed_gaps"),
        ("quality", "rejected_trip_repair"),
        ("plans", "trip_version_history"),
        ("analytics", "route_travel_times"),
    ],
)
def test_jobs_match_reference_sql_above_window_row_limit(
    spark, awkward_dir, monkeypatch, package, name
):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 3)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(awkward_dir, load_sql(package, name))
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("quality", "refund_matching"),
        ("quality", "duplicate_rides"),
        ("quality", "corrected_fields"),
        ("plans", "trip_updates_merge"),
        ("plans", "changed_days_rewrite"),
        ("plans", "borough_stats_refresh"),
        ("streaming", "stream_resend_filter"),
        ("streaming", "stream_updates_upsert"),
        ("streaming", "stream_late_split"),
    ],
)
def test_jobs_match_reference_sql_above_broadcast_limit(
    spark, awkward_dir, package, name
):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(awkward_dir, load_sql(package, name))
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_key_set_split_outputs_reuse_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", 0)
    df = materialize(
        spark.range(50_000).selectExpr("id", "md5(string(id)) AS load"), "wide"
    )
    baseline = measure_shuffle_bytes(spark, df.repartition("id").toArrow)
    matched, unmatched = keys.KeySet(spark.range(0, 50_001, 100), "id").split(df)
    assert (
        0.5 * baseline
        < measure_shuffle_bytes(spark, matched.union(unmatched).toArrow)
        < 1.2 * baseline
    )


@pytest.mark.parametrize(
    ("broadcast_keys", "filter_words"), [(1000, 0), (0, 1000), (0, 8), (0, 0)]
)
def test_key_set_split_is_exact_at_any_threshold(
    spark, monkeypatch, broadcast_keys, filter_words
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(keys, "MAX_FILTER_WORDS", filter_words)
    ids = [None, *range(-500, 2000)]
    lookup_ids = range(-100, 1300, 7)
    key_set = keys.KeySet(create_inline_table(spark, zip(lookup_ids), "id int"), "id")
    matched, unmatched = key_set.split(create_inline_table(spark, zip(ids), "id long"))
    assert sorted(row.id for row in matched.collect()) == list(lookup_ids)
    assert Counter(row.id for row in unmatched.collect()) == Counter(
        set(ids) - set(lookup_ids)
    )


def test_repeat_rows_is_exact_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeat, "COPIES_PER_CHUNK", 10)
    counts = [0, 1, 10, 11, 20, 35]
    repeated = repeat.repeat_rows(
        create_inline_table(spark, zip(counts), "times long"), "times"
    )
    assert sorted(repeated.collect()) == [
        (n, copy) for n in counts for copy in range(1, n + 1)
    ]


def test_trace_chains_finds_root_for_any_chain_length(spark):
    ids = iter(random.Random(1).sample(range(-5000, 5000), 3000))
    chains = [[next(ids) for _ in range(length)] for length in [*range(2, 20), 1025]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    traced = trace_chains(
        create_inline_table(spark, edges, "trip_id long, next_trip_id long")
    )
    expected = [
        (t, chain[0], n) for chain in chains for n, t in enumerate(chain[1:], 2)
    ]
    assert sorted(traced.collect()) == sorted(expected)


def test_trace_chains_materializes_far_fewer_rows_than_edges(spark, monkeypatch):
    materialized = []

    def materialize_spy(df, purpose):
        materialized.append(materialize(df, purpose))
        return materialized[-1]

    monkeypatch.setattr("meterline.operators.chains.materialize", materialize_spy)
    edges = spark.range(6400).selectExpr("id AS trip_id", "id + 50 AS next_trip_id")
    expected = spark.range(6400).selectExpr(
        "id + 50 AS trip_id", "id % 50 AS chain_id", "id div 50 + 2 AS chain_position"
    )
    assert_same_rows(trace_chains(edges), expected)
    assert sum(df.count() for df in materialized) < 6400 / 5


def test_trace_chains_raises_on_cycle(spark):
    edges = create_inline_table(
        spark, [(1, 1), (2, 3), (3, 2)], "trip_id long, next_trip_id long"
    )
    with pytest.raises(ConvergenceError):
        trace_chains(edges)


def test_large_group_check_detects_skew(spark, monkeypatch):
    monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 500)
    assert not running._may_have_large_groups(spark.range(5000), ["id"])
    skewed = spark.range(5000).selectExpr("if(id > 500, id, NULL) AS id")
    assert running._may_have_large_groups(skewed, ["id"])


def test_broadcasts_only_tables_known_to_be_small(spark, awkward_dir):
    zones = read_table(spark, awkward_dir, "zones")
    unknown_size_df = spark.range(3)
    assert broadcast_if_small(zones).sameSemantics(broadcast(zones))
    assert broadcast_if_small(zones, max_bytes=100) is zones
    assert broadcast_if_small(unknown_size_df) is unknown_size_df

"""Test bottom-k estimates against exact values, and merged sketches against full-text sketches."""

import statistics

import pytest
from pyspark.sql.functions import col, lit

from meterline.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    from_hex,
    merge_sketches,
)
from meterline.sources.tables import create_inline_table
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    make_corpus,
    generate_text,
)


def make_shingle_text(prefix, start: int, end: int) -> str:
    """Build a text with one distinct shingle for each integer in `range(start, end)`."""
    return " ".join(f"{prefix}w{n}" for n in range(start, end + 4))


def compare_sketches(spark, pairs: list[tuple[str, str]]) -> list:
    bottom_k = BottomK()
    left = col("one")
    right = col("other")
    texts = create_inline_table(spark, pairs, "one string, other string")
    sketches = texts.withColumns(
        {name: bottom_k.sketch(col(name)) for name in texts.columns}
    )
    estimates = bottom_k.resemblance(left, right), bottom_k.containment(left, right)
    return sketches.select(*estimates, bottom_k.distinct_shingles(left)).collect()


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (make_shingle_text(1, 0, 40), make_shingle_text(1, 30, 80)),
        ("", ""),
        ("a b", ""),
        ("A  b", "a\nB"),
    ]
    assert compare_sketches(spark, pairs) == [
        (0.125, 0.25, 40),
        (1, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_estimates_are_unbiased_for_large_sets(spark):
    rows = compare_sketches(
        spark,
        [
            (make_shingle_text(n, 0, 1000), make_shingle_text(n, 400, 2000))
            for n in range(100)
        ],
    )
    for estimates, expected in zip(zip(*rows), (0.3, 0.6, 1000)):
        assert statistics.mean(estimates) == pytest.approx(expected, rel=0.05)
        assert statistics.stdev(estimates) < 0.22 * expected


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_text(1, 900).split()
    chunks = [(1, " ".join(words[n : n + 304])) for n in (0, 300, 600)] * 2 + [
        (1, None),
        (None, ""),
    ]
    sketches = fingerprint_documents(make_corpus(spark, chunks))
    full_sketch = (
        fingerprint_documents(make_corpus(spark, [" ".join(words)])).first().sketch
    )
    assert dict(merge_sketches(sketches, ["doc_id"]).collect()) == {
        1: full_sketch,
        None: [],
    }
    merged = BottomK().merge(*[lit(row.sketch) for row in sketches.take(3)])
    assert spark.range(1).select(merged).first()[0] == full_sketch


def test_merge_keeps_smallest_hashes_for_large_group_and_large_k(spark):
    sketches = spark.range(3000).selectExpr(
        "'web' AS source", "array(id - 1500, id) AS sketch"
    )
    merged = assert_no_python_udfs(
        lambda: merge_sketches(sketches, ["source"], BottomK(k=1024))
    )
    assert merged.collect() == [("web", list(range(-1500, -476)))]


def test_fingerprints_use_no_python_udfs_and_round_trip(spark):
    docs = make_corpus(
        spark, [generate_text(1, 500), generate_text(1, 500), generate_text(2, 3), None]
    )
    sketches = assert_no_python_udfs(lambda: fingerprint_documents(docs))
    rows = collect_by_id(sketches.withColumn("parsed", from_hex(col("fingerprint"))))
    assert all(row.parsed == row.sketch for row in rows.values())
    assert rows[0].fingerprint == rows[1].fingerprint
    assert [len(rows[n].fingerprint) for n in range(4)] == [1024, 1024, 16, 0]

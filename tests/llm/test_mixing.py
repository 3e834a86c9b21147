"""Test word budgets against an iterative reference allocation, and the mixed corpus against them."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.llm.mixing import Mixture, allocate_words, mix_sources
from meterline.llm.prefix_sums import with_prefix_sums
from meterline.llm.queries import source_mix
from meterline.session import temporary_settings
from meterline.sources.tables import create_inline_table
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

INPUT_SCHEMA = "doc_id long, text string, source string"
MIXTURE = Mixture(weights=(3, 1, 2), total_share=1.5, max_epochs=2)


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        words_per_weight = (budget - sum(capped.values())) / (uncapped_weight or 1)
        targets = {
            source: capped.get(source, words_per_weight * weights[source])
            for source in sizes
        }
        newly_capped = {
            s: max_epochs * size
            for s, size in sizes.items()
            if targets[s] > max_epochs * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_exact_budgets(rows: list) -> None:
    sizes, allocated = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = reference_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(allocated[row.source] - row.target) <= 0.5
        epochs = allocated[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
    assert (
        max(
            Counter(row.source for row in rows if row.taken % max(row.size, 1)).values()
        )
        == 1
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["", "B", "a", "\uff5e", "\U0001f600", None]
    rows = [
        (n, generate_text(n, rng.randrange(40)), rng.choice(sources))
        for n in range(400)
    ]
    return create_inline_table(spark, [*rows, (400, None, "silent")], INPUT_SCHEMA)


@pytest.fixture
def many_slices(spark):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(spark, settings):
        yield


@pytest.mark.usefixtures("many_slices")
def test_source_budgets_are_met_regardless_of_partitioning(docs):
    rows = collect_by_id(allocate_words(docs, MIXTURE))
    assert_exact_budgets(list(rows.values()))
    mixed = mix_sources(docs.repartition(7), MIXTURE).collect()
    word_counts = Counter()
    for row in mixed:
        assert rows[row.doc_id].text.startswith(row.text)
        assert len(split_words(row.text)) == row.n_words > 0
        word_counts[row.doc_id] += row.n_words
    assert word_counts == Counter({doc_id: row.taken for doc_id, row in rows.items()})
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)


def test_mixes_sample_without_python_udfs(spark, tiny_dir):
    result = assert_no_python_udfs(lambda: source_mix(spark, tiny_dir))
    assert_exact_budgets(result.collect())


def test_named_weights_upsample_source_and_truncate_documents(spark):
    rows = [(1, " a\tb\n\nc  d", "code"), (2, "x " * 6, "unnamed"), (3, "y z", None)]
    mixture = Mixture({"code": 11, None: 1, "absent": 5})
    mixed = mix_sources(create_inline_table(spark, rows, INPUT_SCHEMA), mixture)
    assert sorted(mixed.select("doc_id", "epoch", "text").collect()) == [
        (1, 0, rows[0][1]),
        (1, 1, rows[0][1]),
        (1, 2, " a\tb\n\nc"),
        (3, 0, "y"),
    ]


@pytest.mark.usefixtures("many_slices")
def test_prefix_sums_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "least(id % 9, 3) g", "xxhash64(id) AS at", "id % 7 n"
    )
    exclusive_sum = F.sum("n").over(Window.partitionBy("g").orderBy("at")) - col("n")
    result = with_prefix_sums(df, "g", ["at"], ["n"])
    assert_same_rows(result, df.withColumn("n_before", exclusive_sum))


@pytest.mark.parametrize("weights", [(), (1, -1), {"web": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)

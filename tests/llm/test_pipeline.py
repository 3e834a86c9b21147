"""End-to-end tests for the corpus pipeline. The password is a dummy test value."""

import pytest

import corpus_pipeline
from meterline.sources.tables import create_inline_table
from tests.llm.support import (
    make_corpus,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    original = generate_text(1, 200)
    texts = [None, "404 …", original, original, replace_random_words(original, 1, 2)]
    texts += [
        f"{generate_text(2, 50)} {BENCHMARK_ITEM}",
        f"{generate_text(3, 50)} password=9f8e7d6c5b4a3Zq",
        generate_text(4, 149),
    ]
    make_corpus(spark, texts).write.parquet(f"{path}/documents.parquet")
    benchmark_df = create_inline_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: row.text for row in rows if row.epoch == 0} == {
        2: generate_text(1, 200),
        6: f"{generate_text(3, 50)} password=[SECRET]",
        7: generate_text(4, 149),
    }
    assert sum(row.n_words for row in rows) == 1.5 * 400
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {0, 1, 2}),
        ("near_dedup", {9}),
        ("decontamination", set()),
        ("secret_scan", set()),
        ("source_mix", {0, 1, 2}),
    ],
)
def test_stage_handles_edge_cases_clashing_columns_and_empty_input(
    spark, folder, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_clashing_columns(make_edge_case_documents(spark))
    result_df = stage(spark, docs, folder)
    assert result_df.columns == docs.columns + ["epoch", "n_words"] * (
        name == "source_mix"
    )
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (docs, result_df)
    ]
    assert ids[0] - ids[1] == dropped
    assert stage(spark, docs.filter("doc_id = -1"), folder).collect() == []

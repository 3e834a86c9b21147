"""Operator contract tests: edge-case rows, empty input, column name collisions and task retries."""

import subprocess
import sys
from collections import Counter

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col

from meterline.llm.byte_dedup import remove_repeated_bytes
from meterline.llm.decontamination import find_contamination
from meterline.llm.fingerprints import fingerprint_documents
from meterline.llm.language import identify_languages, train_language_model
from meterline.llm.licenses import scan_licenses
from meterline.llm.mixing import Mixture, allocate_words
from meterline.llm.near_duplicates import group_near_duplicates
from meterline.llm.secret_scan import scan_secrets
from meterline.llm.substring_dedup import remove_repeated_words
from meterline.llm.url_filter import classify_urls
from meterline.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import fail_first_task_attempt

# Each operator and its expected output values for a row with null or empty text.
OPERATORS = {
    "mixing": (
        lambda docs: allocate_words(docs, Mixture([1, 2])),
        {"size": 0, "taken": 0},
    ),
    "repeated words": (remove_repeated_words, {"kept_text": "", "n_removed": 0}),
    "repeated bytes": (remove_repeated_bytes, {"kept_bytes": b"", "removed_spans": []}),
    "licenses": (
        scan_licenses,
        {"n_words": 0, "detections": [], "licenses": [], "score": 0},
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.selectExpr("doc_id item_id", "text").limit(9)
        ),
        {"contaminated": False, "matches": []},
    ),
    "languages": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        {"lang_pred": "und", "score": 0, "languages": []},
    ),
    "urls": (
        lambda docs: classify_urls(docs, docs.withColumn("is_bad", col("doc_id") > 5)),
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
    ),
    "secrets": (scan_secrets, {"secrets": []}),
    "fingerprints": (fingerprint_documents, {"sketch": [], "fingerprint": ""}),
    "near duplicates": (group_near_duplicates, {"n_shingles": 0, "kept": True}),
}

ISOLATED_EXECUTOR_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
sys.modules["meterline"] = None
pyspark.core.broadcast._from_id = id
pickle.load(sys.stdin.buffer)
"""


@pytest.fixture(scope="module")
def docs(spark):
    return make_edge_case_documents(spark).withColumn("url", col("text"))


@pytest.fixture
def executors_without_the_library(monkeypatch):
    """Fail the test if its task code cannot be unpickled without importing meterline."""

    def checked_dumps(serializer, task, dumps=CloudPickleSerializer.dumps) -> bytes:
        data = dumps(serializer, task)
        subprocess.run(
            [sys.executable, "-c", ISOLATED_EXECUTOR_SCRIPT], input=data, check=True
        )
        return data

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_extra_columns(docs, name):
    operator, empty_text_values = OPERATORS[name]
    input_df = with_clashing_columns(docs, *map(str.upper, empty_text_values))
    result = operator(input_df)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    rows = result.collect()

    assert Counter(row[: len(docs.columns)] for row in rows) == Counter(docs.collect())
    passthrough_columns = (
        set(input_df.columns)
        - set(docs.columns)
        - set(map(str.upper, empty_text_values))
    )
    assert {row[column] for row in rows for column in passthrough_columns} == {
        "foreign"
    }
    for row in (row for row in rows if not row.text):
        assert {
            column: row[column] for column in empty_text_values
        } == empty_text_values
    first, second = (row for row in rows if row.doc_id == 7)
    assert first == second


@pytest.mark.usefixtures("executors_without_the_library")
@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(docs, name):
    operator, added_columns = OPERATORS[name]
    result = operator(docs.filter("doc_id = -1"))
    assert result.collect() == []
    assert set(result.columns) >= {*docs.columns, *added_columns}


@pytest.mark.parametrize("name", ["mixing", "repeated bytes", "near duplicates"])
def test_materialized_stages_are_unaffected_by_task_retries(
    spark, tiny_dir, tmp_path, name
):
    (operator, _), docs = OPERATORS[name], read_table(spark, tiny_dir, "documents")
    assert collect_by_id(
        operator(fail_first_task_attempt(docs, tmp_path / "failed"))
    ) == collect_by_id(operator(docs))
    assert (tmp_path / "failed").exists()

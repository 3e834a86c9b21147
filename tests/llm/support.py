"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from meterline.llm import stages
from meterline.sources.tables import create_inline_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th e an ing er on wh tion ly sh ed of".split(),
    "de": "sch ein ung keit ü ch ver ß ie tz ge ä".split(),
    "es": "ción os ado que ll ñ rr mente as í ra do".split(),
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    """Generate pseudo-words resembling `lang`, deterministically for a given seed."""
    rng = random.Random(f"{seed}/{lang}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_corpus(spark, texts) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or (doc_id, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in pairs
    ]
    return create_inline_table(spark, rows, DOCUMENT_SCHEMA)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    duplicate_row = (7, generate_text(7, 60), "en", "web", 1)
    rows = [
        (0, None, None, None, None),
        (1, "", "en", "web", 0),
        (2, " \t\n", "en", "", 3),
    ]
    rows += [
        (3, "x", None, "web", None),
        (4, "\x00 😀 İß \u2028 ;", "de", None, 9),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (8, generate_text(8, 40), "en", "web", 1),
        (8, generate_text(9, 40, "de"), "de", "web", 1),
    ]
    rows += [
        (9, duplicate_row[1], "en", "web", 1),
        (None, generate_text(5, 30), "en", "web", 1),
    ]
    rows += [(10, f"{generate_text(10, 150_000)} {'z' * 100_000}", "en", "books", 1)]
    return create_inline_table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = "_found _KEY _result _draw _prediction row_key digest key row result words start a.b"
    return docs.select(
        "*", *[lit("foreign").alias(name) for name in (*names.split(), *extra_names)]
    )


def assert_no_python_udfs(operator: Callable[[], DataFrame]) -> DataFrame:
    """Assert that no final or materialized plan uses Python UDFs, RDDs, or Cartesian or nested loop joins."""
    with patch.object(stages, "materialize", wraps=stages.materialize) as materialize:
        result = operator()
    for df in [result, *(call.args[0] for call in materialize.call_args_list)]:
        with redirect_stdout(StringIO()) as plan:
            df.explain()
        assert not re.search(
            "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan.getvalue()
        )
    return result

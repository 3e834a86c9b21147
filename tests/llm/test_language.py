"""Test language identification accuracy on held-out data and proportions in multilingual text."""

import random
import zlib

import pytest

from meterline.errors import InputError
from meterline.llm import language
from meterline.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from meterline.llm.queries import language_id
from meterline.sources.tables import create_inline_table, read_table
from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, make_corpus, generate_text


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 200, lang), lang)
        for n in range(10)
        for lang in ("en", "de", "es")
    ]
    rows += [
        (None, "fr"),
        ("12 34", "fr"),
        ("unlabelled", None),
        ("undetermined", "und"),
    ]
    return create_inline_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    ground_truth = collect_by_id(read_table(spark, sample_dir, "documents"))
    rows = language_id(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(ground_truth) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id].lang for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["leak" if zlib.crc32(b"%d" % n) % 4 == 2 else "en" for n in range(20)]
    rows = [
        (n, generate_text(n, 30), label, "web", 0) for n, label in enumerate(labels)
    ]
    create_inline_table(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert "leak" in labels
    assert {row.lang_pred for row in language_id(spark, str(tmp_path)).collect()} == {
        "en"
    }


def test_proportions_match_byte_shares_and_ignore_isolated_word(spark, model):
    word_counts = [
        {"es": 300, "en": 100},
        {"de": 200, "en": 120, "es": 60},
        {"en": 300, "de": 1},
    ]
    passages = [
        {lang: generate_text(99, n, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    rows = collect_by_id(
        identify_languages(
            make_corpus(spark, [" ".join(p.values()) for p in passages]), model
        )
    )
    for doc_id in (0, 1):
        n_bytes = len(rows[doc_id].text.encode())
        shares = {
            lang: len(passage.encode()) / n_bytes
            for lang, passage in passages[doc_id].items()
        }
        assert dict(rows[doc_id].languages) == pytest.approx(shares, abs=0.02)
        assert [entry.lang for entry in rows[doc_id].languages] == list(shares)
        assert rows[doc_id].score == pytest.approx(max(shares.values()), abs=0.02)
    assert rows[2].languages == [("en", 1.0)]


def test_predictions_are_independent_of_partitioning(spark, model):
    texts = [
        "th",
        "SCH",
        generate_text(1, 5, "es"),
        "a",
        "b2",
        "!?",
        generate_text(2, 50),
    ]
    single_partition, repartitioned = (
        collect_by_id(identify_languages(docs, model))
        for docs in (
            make_corpus(spark, texts).coalesce(1),
            make_corpus(spark, texts).repartition(6),
        )
    )
    assert single_partition == repartitioned


def test_filters_out_texts_without_letters_or_majority_language(spark, model):
    mixed_text = " ".join(generate_text(5, 100, lang) for lang in model.languages)
    docs = make_corpus(
        spark, [None, "", "123 … €", mixed_text, generate_text(1, 8, "de").upper()]
    )
    assert model.languages == ("de", "en", "es")
    assert filter_by_language_score(docs, model).collect() == docs.collect()[4:]


def generate_foreign_text(first_letter: str, n_words: int) -> str:
    """Generate random words from the 26 code points starting at `first_letter`."""
    rng = random.Random(n_words)
    letters = [chr(ord(first_letter) + n) for n in range(26)]
    return " ".join("".join(rng.choices(letters, k=6)) for _ in range(n_words))


def test_unknown_languages_score_zero_and_are_filtered_out(spark, model):
    docs = make_corpus(
        spark,
        [generate_foreign_text(letter, n) for letter in "aб丁" for n in (3, 30, 3000)],
    )
    for row in identify_languages(docs, model).collect():
        assert row.lang_pred in model.languages
        assert (row.score, row.languages) == (0, [("und", 1)])
    assert filter_by_language_score(docs, model).isEmpty()


def test_single_unknown_word_is_not_marked_undetermined(spark, model):
    for row in identify_languages(make_corpus(spark, ["x", "Zyx."]), model).collect():
        assert row.lang_pred in model.languages and row.languages == [
            (row.lang_pred, 1)
        ]


def test_only_unknown_language_passage_is_marked_undetermined(spark, model):
    german_text = generate_text(99, 300, "de")
    docs = make_corpus(
        spark, [f"{german_text} {generate_foreign_text('б', n)}" for n in (60, 900)]
    )
    for row in identify_languages(docs, model).collect():
        share = len(german_text.encode()) / len(row.text.encode())
        assert dict(row.languages) == pytest.approx(
            {"de": share, "und": 1 - share}, abs=0.02
        )
        assert (row.lang_pred, row.score) == ("de", pytest.approx(share, abs=0.02))
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        0
    ]


def test_alphanumeric_codes_do_not_affect_prediction(spark, model):
    words = generate_text(99, 6, "es")
    code = "3fQ9zkx0PvW7bj" * 5
    rows = collect_by_id(
        identify_languages(make_corpus(spark, [words, f"{code} {words}", code]), model)
    )
    assert (rows[0].lang_pred, rows[0].score) == (rows[1].lang_pred, rows[1].score)
    assert rows[2].lang_pred in model.languages and rows[2].score < 0.5


def test_training_rejects_too_many_languages(labelled, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(InputError, match="more than 2"):
        train_language_model(labelled)

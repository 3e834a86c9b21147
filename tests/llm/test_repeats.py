"""Test word- and byte-level substring deduplication, and their indexes, against brute force."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import buffers
from meterline.llm.byte_dedup import remove_repeated_bytes
from meterline.llm.run_length_index import RunLengthIndex
from meterline.llm.substring_dedup import remove_repeated_words
from meterline.llm.suffix_automaton import SuffixAutomaton
from meterline.sources.tables import read_table
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
    split_words,
)

BYTE_ROWS_STRATEGY = st.lists(
    st.text("ab\x00é", max_size=40).map(str.encode), max_size=6
)


def reference_duplicate_flags(
    sequences: dict, window: int, within_documents: bool
) -> dict:
    """Return per-document flags marking each symbol covered by a previously seen window."""
    first_seen, flags = {}, {}
    for doc_id, symbols in sorted(sequences.items()):
        flags[doc_id] = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            position = (doc_id, start if within_documents else 0)
            if (
                first_seen.setdefault(symbols[start : start + window], position)
                < position
            ):
                flags[doc_id][start : start + window] = [True] * window
    return flags


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for removed, run in groupby(range(len(flags)), flags.__getitem__)
        if removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def assert_words_match(docs, window: int, **size_options):
    rows = collect_by_id(remove_repeated_words(docs, window, **size_options))
    words_by_id = {doc_id: tuple(split_words(row.text)) for doc_id, row in rows.items()}
    for doc_id, flags in reference_duplicate_flags(
        words_by_id, window, within_documents=False
    ).items():
        expected = [
            word for word, removed in zip(words_by_id[doc_id], flags) if not removed
        ]
        assert [tuple(span) for span in rows[doc_id].removed_spans] == flags_to_spans(
            flags
        )
        assert (split_words(rows[doc_id].kept_text), rows[doc_id].n_removed) == (
            expected,
            sum(flags),
        )


def assert_bytes_match(docs, window: int, **size_options):
    rows = collect_by_id(remove_repeated_bytes(docs, window, **size_options))
    bytes_by_id = {doc_id: (row.text or "").encode() for doc_id, row in rows.items()}
    for doc_id, flags in reference_duplicate_flags(
        bytes_by_id, window, within_documents=True
    ).items():
        expected = bytes(
            byte for byte, removed in zip(bytes_by_id[doc_id], flags) if not removed
        )
        assert [tuple(span) for span in rows[doc_id].removed_spans] == flags_to_spans(
            flags
        )
        assert (rows[doc_id].kept_bytes, rows[doc_id].n_removed) == (
            expected,
            sum(flags),
        )


@pytest.fixture(scope="module")
def repetitive(spark):
    """Shuffled corpus of exact and near duplicates, shared spans, periodic text and edge cases."""
    original = generate_text(1, 900, "de")
    passage = generate_text(2, 60)
    line = generate_text(3, 9)
    texts = [None, "", " \n ", "short", "a" * 9000, "ab " * 5000, "x y z " * 40]
    texts += [
        original,
        original,
        original.replace(" ", "\n\t"),
        generate_text(4, 40) * 3,
    ]
    texts += [replace_random_words(original, seed, 12) for seed in range(5)] + [
        generate_text(5, 30)
    ] * 50
    texts += [
        f"{generate_text(n, 20, 'es')} {passage} {generate_text(-n, 15)}"
        for n in range(10, 70)
    ]
    texts += [
        f"{generate_text(n % 7, 4)} {line} {generate_text(n, 15)}"
        for n in range(100, 180)
    ]
    ids = random.Random(0).sample(range(-(10**12), 10**12), len(texts))
    return make_corpus(spark, list(zip(ids, texts)))


@pytest.mark.parametrize("broadcast_text_bytes", [0, 3000, 10**6])
def test_word_spans_match_reference_at_any_broadcast_threshold(
    repetitive, broadcast_text_bytes
):
    assert_words_match(
        repetitive, 13, shard_bytes=2000, broadcast_text_bytes=broadcast_text_bytes
    )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(100, 2000), (100, 10**6), (5, 10**4), (40, 150)]
)
def test_byte_spans_match_reference_at_any_shard_size(repetitive, window, shard_bytes):
    assert_bytes_match(repetitive, window, shard_bytes=shard_bytes)


def test_word_and_byte_dedup_match_reference_on_sample_data(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    assert_words_match(docs, 13)
    assert_bytes_match(docs, 100)


def test_removes_repeated_spans_of_at_least_min_words(spark):
    texts = ["a b c d e", "x\ta  b c\ny", "x b c y c d", "q r s q r s", "A B C"]
    rows = collect_by_id(remove_repeated_words(make_corpus(spark, texts), min_words=3))
    # "b c y" is removed from the third text even though "b c" is also removed from the second.
    assert [rows[n].kept_text for n in range(5)] == [
        texts[0],
        "x\t\ny",
        "x  c d",
        *texts[3:],
    ]


def test_byte_matches_can_overlap_first_occurrence_but_not_span_documents(spark):
    rows = collect_by_id(
        remove_repeated_bytes(
            make_corpus(spark, ["aaaaaab", "cd", "abcd"]), min_bytes=4
        )
    )
    assert [rows[n].kept_bytes for n in range(3)] == [b"ab", b"cd", b"abcd"]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_duplicate_ids_rank_equally_and_null_ids_sort_last(spark, remove):
    text_a = generate_text(1, 40)
    text_b = generate_text(2, 40)
    docs = make_corpus(
        spark, [(None, text_a), (5, text_a), (5, text_a), (5, text_b), (6, text_b)]
    )
    removal_flags = [
        (row.doc_id or 0, row.n_removed > 0) for row in remove(docs).collect()
    ]
    assert sorted(removal_flags) == [
        (0, True),
        (5, False),
        (5, False),
        (5, False),
        (6, True),
    ]


def make_ragged(rows: list[bytes]) -> buffers.Ragged:
    return buffers.byte_rows(pa.array(rows, pa.binary()))


@settings(deadline=None, max_examples=300)
@given(BYTE_ROWS_STRATEGY, BYTE_ROWS_STRATEGY, st.integers(1, 17))
def test_run_length_index_finds_all_first_occurrences(indexed_rows, query_rows, window):
    queries = make_ragged(query_rows + indexed_rows)
    expected = []
    for base, query in zip(queries.bounds, query_rows + indexed_rows):
        for start in range(len(query) - window + 1):
            offsets = [row.find(query[start : start + window]) for row in indexed_rows]
            expected += [
                (base + start, n, offset)
                for n, offset in enumerate(offsets)
                if offset >= 0
            ][:1]
    index = RunLengthIndex.of(make_ragged(indexed_rows), window)
    assert list(zip(*index.first_occurrences(queries))) == expected


def test_duplicate_rows_add_at_most_two_index_runs():
    text = generate_text(1, 300).encode()
    single_index, repeated_index = (
        RunLengthIndex.of(make_ragged([text] * n), 100) for n in (1, 30)
    )
    assert len(repeated_index.run_keys) <= len(single_index.run_keys) + 2


@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", max_size=80).map(str.encode), BYTE_ROWS_STRATEGY, st.integers(1, 6)
)
def test_suffix_automaton_finds_all_first_occurrences(indexed_text, query_rows, window):
    expected = [
        (
            indexed_text.find(query[start : start + window])
            if start + window <= len(query)
            else -1
        )
        for query in [*query_rows, indexed_text]
        for start in range(len(query))
    ]
    automaton = SuffixAutomaton.of(np.frombuffer(indexed_text, np.uint8))
    assert (
        automaton.first_occurrences(
            make_ragged([*query_rows, indexed_text]), window
        ).tolist()
        == expected
    )

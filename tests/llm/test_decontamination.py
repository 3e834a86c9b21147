"""Test SimHash fingerprints and contamination matches against brute-force references."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import arrays_overlap, expr, lit

from meterline.llm import decontamination, simhash
from meterline.llm.decontamination import OverlapConfig, find_contamination
from meterline.llm.queries import benchmark_contamination
from meterline.sources.tables import create_inline_table, read_table
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = random.Random(1)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(40)]
    rows = [
        (hashes, size, start)
        for size in simhash.WINDOW_SIZES
        for start in (0, 40 - size)
    ]
    windows = create_inline_table(
        spark, rows, "hashes array<long>, size int, start int"
    )
    for size, start, fingerprint in simhash.with_fingerprint(windows).collect():
        salts = (
            int.from_bytes(hashlib.sha256(bytes([n])).digest()[:8]) for n in range(size)
        )
        window = [value ^ salt for value, salt in zip(hashes[start:], salts)]
        votes = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        assert fingerprint == to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * votes[bit] > size)
        )


def test_adder_tree_codegen_stays_below_jit_method_size_limit(spark, capsys):
    windows = spark.range(9).selectExpr(
        "sequence(id, 99) hashes", "int(id) size", "int(id) start"
    )
    simhash.with_fingerprint(windows).explain("codegen")
    assert (
        0
        < int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1])
        < 7000
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_block_key(spark, radius):
    rng = random.Random(radius)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(500)
    ]
    pairs = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(mask))
        for mask in [*flip_masks, 2**64 - 1]
    ]
    keys = (
        simhash.block_keys(expr(sql), lit(7), radius) for sql in ("bits", "bits ^ flip")
    )
    overlaps = create_inline_table(spark, pairs, "bits long, flip long").select(
        arrays_overlap(*keys)
    )
    assert [row[0] for row in overlaps.collect()] == [True] * 500 + [False]


def find_similar_spans(texts: list[str], items: list[str], threshold: float) -> dict:
    def get_shingles(words: list[str]) -> set:
        return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}

    def sum_weights(shingles: set) -> float:
        return sum(1 / max(item_frequency[shingle], 1) for shingle in shingles)

    texts, items = (
        [re.findall(r"[^\W_]+", text.lower()) for text in x] for x in (texts, items)
    )
    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    similar_spans = defaultdict(set)
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            for start in range(1 - len(item), len(words)):
                span_shingles = get_shingles(words[max(start, 0) : start + len(item)])
                item_shingles = get_shingles(item)
                similarity = round(
                    sum_weights(span_shingles & item_shingles)
                    / sum_weights(span_shingles | item_shingles),
                    9,
                )
                if similarity >= threshold:
                    similar_spans[doc_id, item_id].add((max(start, 0), similarity))
    return similar_spans


@pytest.mark.parametrize("index_rows", [2000, 10**6])
def test_matches_agree_with_brute_force_scan(spark, monkeypatch, index_rows):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", index_rows)
    template = "which of the following statements about the passage is true"
    items = [
        generate_text(n, n, "de") for n in (5, 6, 8, 12, 13, 17, 27, 37, 38, 60, 150)
    ]
    items += [f"{template} {generate_text(n, 9)}" for n in range(4)]
    injected = [item for item in items for _ in range(3)]
    injected += [
        items[6].replace(" ", ",\n").replace("ü", "Ü"),
        items[8][:80],
        template,
    ]
    injected += [replace_random_words(items[9], seed, 1) for seed in range(6)] + [
        replace_random_words(items[10], 1, 3)
    ]
    injected += [
        replace_random_words(items[9], 9, 6),
        " ".join(reversed(items[7].split())),
    ]
    texts = [
        f"{generate_text(n, n % 9, 'es')} {text} {generate_text(n, n % 4)}"
        for n, text in enumerate(injected)
    ]
    texts += [
        items[9].split(" ", 4)[-1],
        items[9].rsplit(" ", 4)[0],
        f"{items[3]} {items[3]}",
    ]

    benchmark_rows = [
        *enumerate(items),
        (90, items[2].title()),
        (91, None),
        (92, "two words"),
    ]
    benchmark = create_inline_table(spark, benchmark_rows, "item_id long, text string")
    rows = collect_by_id(find_contamination(make_corpus(spark, texts), benchmark))
    actual = {
        (n, match.item_id): match[1:]
        for n, row in rows.items()
        for match in row.matches
    }
    expected = find_similar_spans(texts, items, OverlapConfig().threshold)
    assert actual.keys() == expected.keys()
    for pair, spans in expected.items():
        exact_matches = [span for span in spans if span[1] == 1]
        assert actual[pair] in (sorted(exact_matches)[:1] or spans)
    assert sum(not row.contaminated for row in rows.values()) == 4


def test_detects_contamination_in_sample_without_python_udfs(spark, sample_dir):
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    docs = read_table(spark, sample_dir, "documents").collect()
    rows = collect_by_id(
        assert_no_python_udfs(lambda: benchmark_contamination(spark, sample_dir))
    )
    expected = {doc.doc_id: any(item in doc.text for item in items) for doc in docs}
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in rows.items()} == expected

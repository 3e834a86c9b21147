"""Test near-duplicate groups against brute force, and MinHash estimates against exact Jaccard."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import near_duplicates
from meterline.llm.components import connected_components
from meterline.llm.minhash import MinHash
from meterline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from meterline.sources.tables import create_inline_table
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    replace_random_words,
    generate_text,
)


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


@pytest.mark.parametrize("block_shingles", [8000, 10**6])
def test_groups_match_all_pairs_reference(spark, block_shingles):
    original = generate_text(1, 120)
    template = generate_text(2, 100, "de")
    chain = [generate_text(3, 150, "es")]
    for seed in range(100, 125):
        chain.append(replace_random_words(chain[-1], seed, 3))
    texts = [original] * 20 + [
        replace_random_words(original, seed, 1 + seed % 4) for seed in range(60)
    ]
    texts += [f"{template} {generate_text(n % 25, 14)} {n}" for n in range(40)]
    texts += [f"{template} {generate_text(n, 19, 'es')}" for n in range(150)]
    texts += [
        *chain,
        None,
        "",
        " ",
        "One two",
        "one\nTWO",
        "ÉTÉ",
        "été",
        original.upper(),
    ]
    random.Random(0).shuffle(texts)

    minhash = MinHash(shingle_words=3, threshold=0.85)
    rows = collect_by_id(
        group_near_duplicates(make_corpus(spark, texts), minhash, block_shingles)
    )
    shingle_sets = [shingles(text, 3) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    for doc_id, component in reference_connected_components(
        range(len(texts)), edges
    ).items():
        assert rows[doc_id][-3:] == (
            len(shingle_sets[doc_id]),
            component,
            component == doc_id,
        )


def test_shared_passage_does_not_cause_quadratic_comparisons(spark):
    passage = generate_text(1, 100)
    docs = make_corpus(
        spark, [f"{passage} {generate_text(n, 30, 'es')}" for n in range(1500)]
    )
    find_tile_edges = near_duplicates._links_in_tiles
    with patch.object(
        near_duplicates, find_tile_edges.__name__, wraps=find_tile_edges
    ) as spy:
        assert (
            group_near_duplicates(docs, block_shingles=20_000).filter("kept").count()
            == 1500
        )
    assert spy.call_args.args[0].count() < 10 * MinHash().bands


def test_threshold_is_inclusive_and_identical_rows_are_deduplicated(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(104)] for letter in "ab")
    texts = [
        (9, words_a),
        (3, words_a[:84]),
        (4, words_b),
        (5, words_b[:83]),
        (4, words_b),
        (None, words_a),
    ]
    docs = make_corpus(spark, [(doc_id, " ".join(words)) for doc_id, words in texts])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [0, 3, 4, 5]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 40, 90])
def test_estimates_are_corrected_for_chance_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bands=50, bits=bits)
    num_unique_words = (100 - shared) // 2

    def compute_signatures(word_ids: range) -> np.ndarray:
        texts = pa.array(
            [" ".join(f"{pair}w{n}" for n in word_ids) for pair in range(300)]
        )
        return minhash.signatures(minhash.minima(minhash.shingle_sets(texts)))

    left = compute_signatures(range(num_unique_words + shared))
    right = compute_signatures(range(num_unique_words, 100))
    assert left.shape[1] == -(-bits * 300 // 64)
    assert minhash.estimate(left, right).mean() == pytest.approx(
        shared / 100, abs=0.015
    )
    assert set(minhash.may_be_similar(left, right)) == {shared == 90}


def test_connected_components_on_long_paths_hubs_and_random_edges(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], node) for node in nodes[70:200]),
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(120)]
    labels = dict(
        connected_components(
            create_inline_table(spark, edges, "one long, other long")
        ).collect()
    )
    assert {
        node: labels.get(node, node) for node in nodes
    } == reference_connected_components(nodes, edges)

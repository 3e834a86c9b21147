"""Benchmark contamination detection, using only built-in DataFrame functions.

Each benchmark item is assigned the largest window size that fits it. Items are fingerprinted at
every offset, and documents at a stride small enough that any copy of the item fully contains at
least one window, so exact copies are always detected. Windows down to half that size are also
indexed, because they can fit between the edits in a modified copy.

A join on blocks of SimHash bits finds all window pairs within the Hamming radius. Each pair gives
a candidate offset for the item in the document, and the span at that offset is verified by
computing its exact similarity to the item.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterline.llm import simhash
from meterline.llm.documents import (
    ROW_KEY,
    keyed_texts,
    consecutive_elements,
    text_or_empty,
    join_sparse_doc_results,
    words,
)
from meterline.llm.stages import materialize_lookup, stored

# Enough to index about 8000 short items. Larger indexes are broadcast in chunks, one scan each.
MAX_INDEX_ROWS = 2_000_000


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document span to a benchmark item.

    Similarity is the weighted Jaccard index of the two shingle sets. Each shingle is weighted by
    the inverse of the number of items containing it, which down-weights shared template text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 3

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < 16
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "need shingle_words >= 1, 0 <= radius < 16 and 0 < threshold <= 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array to each document.

    `matches` lists each matched item with the `similarity` and `start_word` of its best match. Ties
    resolve to the earliest position.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and
    digits, indexed from 0. Items with identical words are deduplicated to the smallest id. Items
    and documents that are null or shorter than one shingle never match.
    """
    match_list = sort_array(collect_list(struct("item_id", "start_word", "similarity")))
    matches = (
        _find_matches(docs, benchmark, config)
        .groupBy(ROW_KEY)
        .agg(match_list.alias("matches"))
    )
    joined, result_col = join_sparse_doc_results(docs, matches)
    new_columns = {
        "contaminated": col(result_col).isNotNull(),
        "matches": coalesce(col(result_col)["matches"], array()),
    }
    return joined.withColumns(new_columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    matches = _find_matches(docs, benchmark, config).select(ROW_KEY).distinct()
    joined, result_col = join_sparse_doc_results(docs, matches)
    return joined.filter(col(result_col).isNull()).drop(result_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    items = (
        benchmark.groupBy(_tokenize().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("words") >= config.shingle_words)
        .select(
            "*", xxhash64("words").alias("item"), F.size("words").alias("item_words")
        )
    )
    items = stored(items, "benchmark-items")
    texts = keyed_texts(docs)
    spans = _extract_candidate_spans(
        texts, _find_candidates(texts, items, config.radius)
    )
    best_match = F.max(
        struct("similarity", (-col("start_word")).alias("earliness"))
    ).alias("best")
    return (
        _with_similarity(spans, items, config.shingle_words)
        .filter(col("similarity") >= config.threshold)
        .groupBy(*ROW_KEY, "item_id")
        .agg(best_match)
        .selectExpr(
            *ROW_KEY, "item_id", "-best.earliness AS start_word", "best.similarity"
        )
    )


def _tokenize() -> Column:
    return words(lower(text_or_empty()), r"[\p{L}\p{M}\p{N}]+")


def _stride(size: Column) -> Column:
    return shiftright(size, 2) + 1


def _keyed_windows(
    df: DataFrame, sizes: Column, stride: Column, radius: int
) -> DataFrame:
    """Explode `words` into one row per window and block: `size`, `start`, `fingerprint`, `key`."""
    size, num_words = col("size"), F.size("hashes")
    starts = when(num_words >= size, sequence(lit(0), num_words - size, stride))
    windows = (
        df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .drop("words")
        .withColumn("size", explode(sizes))
        .withColumn("start", explode(starts))
    )
    keys = simhash.block_keys(col("fingerprint"), size, radius)
    return simhash.with_fingerprint(windows).withColumn("key", explode(keys))


def _find_candidates(texts: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Return candidate item positions (`place`) from window pairs within the Hamming radius."""
    valid_sizes = F.filter(
        lit(list(simhash.WINDOW_SIZES)),
        lambda n: n + _stride(n) - 1 <= col("item_words"),
    )
    indexed_sizes = F.filter(
        valid_sizes, lambda size: 2 * size + 1 >= array_max(valid_sizes)
    )
    index = _keyed_windows(
        items.drop("item_id"), indexed_sizes, lit(1), radius
    ).selectExpr(
        "key",
        "item",
        "item_words",
        "size",
        "start AS item_start",
        "fingerprint AS item_print",
    )
    index = stored(index, "benchmark-index")
    num_chunks = index.count() // MAX_INDEX_ROWS + 1
    chunk_id = pmod(xxhash64("item", "size", "item_start"), lit(num_chunks))
    scans = (
        _find_similar_windows(texts, index.filter(chunk_id == i), radius)
        for i in range(num_chunks)
    )
    return reduce(
        DataFrame.union, (stored(scan.distinct(), "close-windows") for scan in scans)
    )


def _find_similar_windows(texts: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    sizes = lit(sorted(index.agg(collect_set("size")).first()[0])).cast("array<int>")
    windows = _keyed_windows(
        texts.select(*ROW_KEY, _tokenize().alias("words")),
        sizes,
        _stride(col("size")),
        radius,
    )
    position = struct(
        "item", "item_words", (col("start") - col("item_start")).alias("start")
    )
    return (
        windows.join(broadcast(index.drop("size")), "key")
        .filter(expr("bit_count(fingerprint ^ item_print)") <= radius)
        .select(*ROW_KEY, position.alias("place"))
    )


def _extract_candidate_spans(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the `words` of each candidate span, clipped to the document boundaries."""
    positions = candidates.groupBy(ROW_KEY).agg(collect_set("place").alias("places"))
    joined, result_col = join_sparse_doc_results(texts, positions)
    spans = (
        joined.filter(col(result_col).isNotNull())
        .select(*ROW_KEY, f"{result_col}.places", _tokenize().alias("words"))
        .select(*ROW_KEY, "words", inline("places"))
        .withColumn("start_word", greatest("start", lit(0)))
        .withColumn(
            "words", expr("slice(words, start_word + 1, item_words + least(start, 0))")
        )
    )
    return spans.dropDuplicates([*ROW_KEY, "item", "start"])


def _with_similarity(
    spans: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    last_start = F.size("words") - shingle_words
    shingles = transform(
        when(last_start >= 0, sequence(lit(0), last_start)),
        lambda start: concat_ws(
            " ", *consecutive_elements(col("words"), start, shingle_words)
        ),
    )
    shingle = explode(array_distinct(shingles)).alias("shingle")

    item_shingles = items.select("item", "item_id", shingle, lit(True).alias("in_item"))
    item_shingles = materialize_lookup(item_shingles, "benchmark-shingles")
    weights = item_shingles.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    weights = materialize_lookup(weights, "shingle-weights")
    item_weight = F.sum("weight").alias("item_weight")
    item_totals = (
        item_shingles.join(weights, "shingle")
        .groupBy("item", "item_id")
        .agg(item_weight)
    )

    span_key = [*ROW_KEY, "item", "start", "start_word"]
    return (
        spans.select(*span_key, shingle)
        .join(weights, "shingle", "left")
        .join(item_shingles.drop("item_id"), ["item", "shingle"], "left")
        .groupBy(span_key)
        .agg(
            expr("sum(if(in_item, weight, 0)) AS shared"),
            expr("sum(if(in_item, 0, coalesce(weight, 1))) AS extra"),
        )
        .join(materialize_lookup(item_totals, "item-weights"), "item")
        # Round so that floating-point summation order cannot affect whether a span matches.
        .withColumn("similarity", expr("round(shared / (item_weight + extra), 9)"))
    )

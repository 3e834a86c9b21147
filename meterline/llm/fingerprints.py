"""Bottom-k document fingerprints (Broder, 1997), using only built-in DataFrame functions.

A sketch is the sorted array of a text's k smallest distinct shingle hashes. It is a uniform sample
of the shingle set, drawn consistently across texts, so comparing two sketches estimates the overlap
of their sets. With fewer than k shingles, the sketch holds the full set and estimates are exact.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterline.llm.documents import (
    consecutive_elements,
    unique_column_name,
    text_or_empty,
    words,
)
from meterline.llm.stages import shuffle_partitions

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Column expressions for building, merging and comparing sketches of size `k`."""

    k: int = 64
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2, and shingle_words at least 1")

    def sketch(self, text: Column) -> Column:
        """Build a sketch of `text`, normalising case and whitespace.

        A text shorter than one shingle is treated as a single shingle.
        """

        def hash_shingles(hashes: Column) -> Column:
            last_start = greatest(size(hashes) - self.shingle_words, lit(0))
            starts = when(size(hashes) > 0, sequence(lit(0), last_start)).otherwise(
                array()
            )
            return transform(
                starts,
                lambda i: xxhash64(
                    *consecutive_elements(hashes, i, self.shingle_words)
                ),
            )

        word_hashes = transform(words(lower(text)), lambda word: xxhash64(word))
        return self._smallest(_bind_once(word_hashes, hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Return the sketch of the union of the underlying shingle sets.

        Merging chunks that overlap by `shingle_words - 1` words gives the sketch of the full text.
        """
        return self._smallest(concat(*sketches))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity. Returns 1 if both sketches are empty."""
        sample_size = self._count_comparable(array_union(left, right), left, right)
        return coalesce(
            try_divide(size(array_intersect(left, right)), sample_size), lit(1.0)
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the query's shingles that also occur in the reference.

        Returns 1 for an empty query, and null if the reference set is so much larger that none of
        the query's hashes fall within the range its sketch covers.
        """
        sample_size = self._count_comparable(query, query, reference)
        fraction = try_divide(size(array_intersect(query, reference)), sample_size)
        return when(size(query) == 0, 1.0).otherwise(fraction)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the set's cardinality, with a relative error of about `1 / sqrt(k - 2)`."""
        hash_space_fraction = self._limit(sketch) / 2.0**64 + 0.5
        estimate = try_divide(lit(self.k - 1), hash_space_fraction)
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            estimate
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _limit(self, sketch: Column) -> Column:
        """Return the threshold up to which the sketch contains every hash in its set."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))

    def _count_comparable(self, hashes: Column, left: Column, right: Column) -> Column:
        limit = least(self._limit(left), self._limit(right))
        return _bind_once(
            limit, lambda max_hash: size(F.filter(hashes, lambda h: h <= max_hash))
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def from_hex(fingerprint: Column) -> Column:
    return transform(
        words(fingerprint, ".{16}"), lambda h: conv(h, 16, -10).cast("long")
    )


def fingerprint_documents(docs: DataFrame, bottom_k: BottomK = BottomK()) -> DataFrame:
    """Add `sketch`, its hex encoding `fingerprint`, and `distinct_shingles`, without a shuffle.

    Identical texts get identical fingerprints. The fingerprint is empty if the text is null or has
    no words.
    """
    return docs.withColumn("sketch", bottom_k.sketch(text_or_empty())).withColumns(
        {
            "fingerprint": to_hex(col("sketch")),
            "distinct_shingles": bottom_k.distinct_shingles(col("sketch")),
        }
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], bottom_k: BottomK = BottomK()
) -> DataFrame:
    """Merge sketches into one `sketch` per group, e.g. a book's chapters or a source's documents.

    Salting spreads each group's hashes across tasks, and each salt bucket keeps only its k
    smallest, so groups can be arbitrarily large. Null keys form their own group, and null sketches
    are treated as empty.
    """
    hash_col = unique_column_name(sketches, "_hash")
    rank_col = unique_column_name(sketches, "_rank")
    hashes = sketches.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
    salt = pmod(col(hash_col), lit(shuffle_partitions(sketches.sparkSession)))
    for partition_keys in ([*keys, salt], keys):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(asc_nulls_last(hash_col))
        )
        hashes = (
            hashes.withColumn(rank_col, rank)
            .filter(col(rank_col) <= bottom_k.k)
            .drop(rank_col)
        )
    return hashes.groupBy(*keys).agg(sort_array(collect_list(hash_col)).alias("sketch"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func` as a bound variable.

    Inside a lambda, Spark would otherwise recompute the expression for every element.
    """
    return transform(array(value), func)[0]

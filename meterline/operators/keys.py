"""Filter a large table by the keys of a much smaller one, using semi and anti joins."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, count, expr

from meterline.sources.workspace import materialize

MAX_BROADCAST_KEYS = 2_000_000

# Maximum Bloom filter size in 64-bit words. Each key sets a few bits in one word. The false
# positive rate is 0.5% at 4 keys per word; the filter is skipped when most rows would pass it.
MAX_FILTER_WORDS = 2_000_000
_BEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
_BITS_PER_KEY = 4


class KeySet:
    """The keys in an integer column, with their count and range precomputed for cheap lookups.

    Small key sets are broadcast, so the filtered table is not shuffled. For larger sets, a Bloom
    filter of bounded size is broadcast and only the rows that pass it are shuffled. Each lookup
    rereads the keys DataFrame, so it should be materialized.
    """

    def __init__(self, keys_df: DataFrame, column: str):
        self._column = column
        self._values = keys_df.select(column)
        stats = keys_df.agg(count("*"), F.min(column), F.max(column))
        self._count, min_key, max_key = stats.first()
        self._are_few = self._count <= MAX_BROADCAST_KEYS
        self._in_range = col(column).between(min_key, max_key)

    def matches_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self.split(df)[0]

    def candidates_in(self, df: DataFrame) -> DataFrame:
        """Return the matching rows plus any false positives that would take a shuffle to remove."""
        return self.sift(df)[0]

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidates and definite non-matches without shuffling it.

        The scan for candidates reads only the range between the minimum and maximum key.
        """
        in_range = df.filter(self._in_range)
        if self._are_few:
            lookup = broadcast(self._values.toDF("_key"))
            join_condition = col(self._column) == col("_key")
        elif self._count <= MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD:
            lookup, join_condition = self._bloom_filter()
        else:
            return in_range, df.filter(~self._in_range.eqNullSafe(True))
        unmatched = df.join(lookup, join_condition & self._in_range, "left_anti")
        return in_range.join(lookup, join_condition, "left_semi"), unmatched

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return matched and unmatched rows. A query using both shuffles the candidates once."""
        candidates, unmatched = self.sift(df)
        if self._are_few:
            return candidates, unmatched
        matched, false_positives = (
            candidates.join(self._distinct, self._column, how).select(df.columns)
            for how in ("left_semi", "left_anti")
        )
        return matched, unmatched.union(false_positives)

    @cached_property
    def _distinct(self) -> DataFrame:
        # Materialize: Spark can split a skewed join only if neither side is an aggregate.
        return materialize(self._values.distinct(), "keys")

    def _bloom_filter(self) -> tuple[DataFrame, Column]:
        num_words = min(self._count // _BEST_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        hash_expr = f"xxhash64(bigint(`{self._column}`))"
        word_idx = expr(f"pmod(shiftright({hash_expr}, 32), {num_words})")
        bit_positions = (
            f"int(shiftright({hash_expr}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
        )
        mask = expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
        filter_df = self._values.groupBy(word_idx.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_idx == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return broadcast(filter_df), might_contain

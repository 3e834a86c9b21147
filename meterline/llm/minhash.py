"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010), for use inside tasks."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterline.llm import buffers
from meterline.llm.buffers import Ragged

# A pair right at the threshold is dropped by the estimate only this far out in its error.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class MinHash:
    """Which documents count as near duplicates, and the signatures that find them.

    Two sets of similarity s share no band with probability `(1 - s ** band_rows) ** bands`. For the
    defaults, that is one in two million at the threshold, and it falls steeply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_rows: int = 6
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.threshold <= 1:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the threshold above 0 and at most 1"
            )
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be at least 1")

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """The sorted, distinct 64-bit shingle hashes of each text, with A to Z in lower case.

        A text of fewer words than a shingle has them all as its only one.
        """
        words = buffers.word_hashes(buffers.byte_rows(pc.ascii_lower(texts)))
        padding = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
        starts = buffers.lengths_to_bounds(words.lengths + padding)[:-1]
        counts = np.maximum(words.lengths + padding - self.shingle_words + 1, 0)
        hashes = buffers.mix64(buffers.ngram_hashes(padded, self.shingle_words))
        shingles = buffers.extract_spans(hashes, starts, starts + counts)
        for row in range(len(counts)):
            shingles.row(row).sort()
        distinct = buffers.run_starts(
            shingles.values, np.repeat(np.arange(len(counts)), counts)
        )
        return Ragged(
            shingles.values[distinct], np.searchsorted(distinct, shingles.bounds)
        )

    def minima(self, sets: Ragged) -> np.ndarray:
        """For each set, none empty, its smallest value under every permutation.

        The values are scrambled afterwards, as the low bits of a product are far from random.
        """
        random = np.random.default_rng(self.seed)
        factors = random.integers(
            1 << 32, size=self.permutations, dtype=np.uint32
        ) | np.uint32(1)
        values = (sets.values >> np.uint64(32)).astype(np.uint32)
        smallest = [
            np.minimum.reduceat(values * factor, sets.bounds[:-1]) for factor in factors
        ]
        return buffers.mix64(np.column_stack(smallest).astype(np.uint64))

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64) * buffers.GOLDEN_RATIO_64
        for row in range(self.band_rows):
            keys = buffers.mix64(keys + minima[:, row :: self.band_rows])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """The lowest bits of the minima, packed into 64-bit words."""
        per_word = 64 // self.bits
        fields = np.pad(
            minima % (1 << self.bits), ((0, 0), (0, -self.permutations % per_word))
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return (
            fields.reshape(len(minima), -1, per_word).astype(np.uint64) << shifts
        ).sum(-1)

    def estimate(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Similarity from packed signatures, corrected for fields that agree by chance."""
        differing, width = ones ^ others, 1
        while width < self.bits:
            differing |= differing >> np.uint64(width)
            width *= 2
        lowest_bits = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        agreement = (
            1 - np.bitwise_count(differing & lowest_bits).sum(-1) / self.permutations
        )
        chance = 2.0**-self.bits
        return (agreement - chance) / (1 - chance)

    def may_be_similar(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        chance = 2.0**-self.bits
        agreement = chance + (1 - chance) * self.threshold
        error = math.sqrt(agreement * (1 - agreement) / self.permutations) / (
            1 - chance
        )
        return self.estimate(ones, others) >= self.threshold - _STANDARD_ERRORS * error

    def is_similar(self, shared, size, other_size):
        """Whether sets with so many shared elements reach the threshold, in exact arithmetic."""
        least = Fraction(self.threshold).limit_denominator(10**6)
        return (
            shared * least.denominator >= (size + other_size - shared) * least.numerator
        )

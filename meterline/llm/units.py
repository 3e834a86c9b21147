"""Units for measuring repeated text: words and bytes."""

from typing import Protocol

import numpy as np

from meterline.llm import buffers
from meterline.llm.buffers import Ragged


class Unit(Protocol):
    def grams(self, texts: Ragged, length: int) -> Ragged:
        """Return a hash for every n-gram of `length` symbols, with each text's symbol bounds.

        The texts are treated as one concatenated sequence, so some n-grams cross text boundaries.
        """

    def byte_spans(
        self, texts: Ragged, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol spans to start and end byte offsets in `texts.values`."""


class WordUnit(Unit):
    def grams(self, texts, length):
        hashes, bounds = buffers.word_hashes(texts)
        return Ragged(buffers.ngram_hashes(hashes, length), bounds)

    def byte_spans(self, texts, rows, starts, ends):
        words = buffers.find_words(texts)
        row_offsets = words.bounds[rows]
        return words.starts[row_offsets + starts], words.ends[row_offsets + ends - 1]


class ByteUnit(Unit):
    def grams(self, texts, length):
        if length < 8:
            return Ragged(
                buffers.ngram_hashes(texts.values.astype(np.uint64), length),
                texts.bounds,
            )
        packed_8grams = buffers.packed_bytes(texts.values, np.uint64)[:-7].copy()
        return Ragged(
            buffers.ngram_hashes(packed_8grams, length, covered=8), texts.bounds
        )

    def byte_spans(self, texts, rows, starts, ends):
        return texts.bounds[rows] + starts, texts.bounds[rows] + ends

"""Language identification using a per-document mixture model.

The model stores the likelihood of each hashed byte n-gram in each language. Documents are split
into short segments, each assumed to be in a single language drawn from the document's mixture
proportions. The proportions are estimated by expectation-maximisation (EM). A language is kept in
the mixture only if it improves the log-likelihood by more than a penalty.

An extra background component, `und`, is uniform over all hashes. A trained language fits its own
text better than this baseline and unrelated text worse, so `und` absorbs text that no trained
language explains. It is penalised even as the only component, so that a few rare words do not
cause a text to be classified as an unknown language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct
from pyspark.sql.types import StructType

from meterline.errors import InputError
from meterline.llm import buffers
from meterline.llm.buffers import Ragged
from meterline.llm.documents import (
    unique_column_name,
    valid_utf8_text,
    with_struct_fields,
)

UNDETERMINED = "und"

# The model uses `4 << _BUCKET_BITS` bytes per language, so this caps the broadcast at 65 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_NGRAM_BYTES = 4

# Interpolation weight for smoothing each language's n-gram distribution with the overall mean.
_SMOOTHING_MASS = 0.01
_ITERATIONS = 8

_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

# Keys, hashes and codes are language-neutral and must not count as text in an unknown language.
_WORD_WITH_DIGIT = "[a-z0-9]*[0-9][a-z0-9]*"

_SPACE = 0x20
_LETTERS_ONLY = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and n-gram log-likelihoods, with a column per language plus `und`."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """Segment size, maximum languages per document, and the penalty for each additional language.

    The required log-likelihood gain, in nats, is `penalty + log(num_segments) / 2`.
    """

    segment_bytes: int = 32
    max_languages: int = 3
    penalty: float = 20.0

    def __post_init__(self):
        if min(self.segment_bytes, self.max_languages) < 1:
            raise ValueError("segment_bytes and max_languages must be at least 1")


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on rows that have a `lang` other than `und` and letters in `text`."""
    lang = col("lang").cast("string")
    training_docs = (
        labelled_docs.filter(lang != UNDETERMINED)
        .select(lang, valid_utf8_text())
        .toDF("lang", "text")
    )
    counts = (
        training_docs.mapInArrow(_count_ngrams, "lang string, bucket int, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .groupBy("lang")
        .agg(collect_list(struct("bucket", "grams")).alias("counts"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(counts) > MAX_LANGUAGES:
        raise InputError(f"the column lang has more than {MAX_LANGUAGES} values")
    frequencies = np.zeros((1 << _BUCKET_BITS, len(counts)), np.float32)
    for lang_index, entry in enumerate(counts["counts"]):
        buckets, ngram_counts = (field.to_numpy() for field in entry.values.flatten())
        frequencies[buckets, lang_index] = ngram_counts / ngram_counts.sum()
    pooled = (frequencies.sum(1, keepdims=True) + 1 / len(frequencies)) / (
        len(counts) + 1
    )
    smoothed = (1 - _SMOOTHING_MASS) * frequencies + _SMOOTHING_MASS * pooled
    uniform = np.full((len(frequencies), 1), 1 / len(frequencies), np.float32)
    return LanguageModel(
        tuple(counts["lang"].to_pylist()), np.log(np.hstack([smoothed, uniform]))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add `lang_pred`, `score` and `languages`, predicted from `text` alone without a shuffle.

    `languages` lists the selected mixture by descending share, with `und` for text that matches no
    trained language. `lang_pred` is the trained language with the largest share, with ties broken
    by label order. `score` is that share times the language's posterior probability, among trained
    languages, on its portion of the text. Text entirely in an unknown language gets the most likely
    trained language and a score of 0.

    If the text is null or has no letters, or the model has no languages, the result is `und`, a
    score of 0 and an empty `languages` array.
    """
    prediction = _make_predict_udf(docs, model, settings)(valid_utf8_text())
    return with_struct_fields(
        docs, prediction, StructType.fromDDL(_PREDICTION_SCHEMA).names
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    settings: MixtureSettings = MixtureSettings(),
) -> DataFrame:
    """Keep rows with an identified language scoring at least `min_score`. No columns are added."""
    prediction_col = unique_column_name(docs, "_prediction")
    scored = docs.withColumn(
        prediction_col, _make_predict_udf(docs, model, settings)(valid_utf8_text())
    )
    is_identified = col(prediction_col)["lang_pred"] != UNDETERMINED
    score = col(prediction_col)["score"]
    return scored.filter(is_identified & (score >= min_score)).drop(prediction_col)


def _make_predict_udf(docs: DataFrame, model: LanguageModel, settings: MixtureSettings):
    languages = model.languages
    log_likelihoods_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predict_chunk = partial(
            _predict, LanguageModel(languages, log_likelihoods_bc.value), settings
        )
        chunks = buffers.text_slices(texts, 4 * buffers.SLICE_BYTES)
        return pa.concat_arrays([predict_chunk(texts[chunk]) for chunk in chunks])

    # Prevent the optimiser from duplicating the UDF call in filters on its result.
    return predict.asNondeterministic()


def _ngram_buckets(texts: pa.Array) -> Ragged:
    """Return the n-gram hash bucket at every byte offset of each normalised text.

    Texts are normalised to lowercase words, separated and surrounded by single spaces.
    """
    has_letter = pc.match_substring_regex(texts, r"\pL")
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    lowered = pc.replace_substring_regex(lowered, _WORD_WITH_DIGIT, " ")
    padded = pc.if_else(
        has_letter, pc.binary_join_element_wise("", lowered, "", " "), ""
    )
    data, bounds = buffers.byte_rows(padded)
    data = _LETTERS_ONLY.take(data)
    is_repeated_space = np.zeros(len(data) + 1, bool)
    is_repeated_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_repeated_space[bounds] = False
    bounds = bounds - np.searchsorted(np.flatnonzero(is_repeated_space), bounds)
    grams = buffers.packed_bytes(data[~is_repeated_space[:-1]], np.uint32).copy()
    for valid_bytes in range(1, _NGRAM_BYTES):
        ends = bounds[1:][np.diff(bounds) >= valid_bytes]
        grams[ends - valid_bytes] &= np.uint32((1 << 8 * valid_bytes) - 1)
    return Ragged(
        (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS), bounds
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if (
                language not in counts_by_language
                and len(counts_by_language) == MAX_LANGUAGES
            ):
                yield from _counts_to_batches(counts_by_language)
                counts_by_language = {}
            counts = counts_by_language.setdefault(
                language, np.zeros(1 << _BUCKET_BITS, np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in buffers.text_slices(texts):
                counts += np.bincount(
                    _ngram_buckets(texts[chunk]).values, minlength=len(counts)
                )
    yield from _counts_to_batches(counts_by_language)


def _counts_to_batches(
    counts_by_language: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts).astype(np.int32)
        columns = {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "grams": counts[buckets],
        }
        yield pa.record_batch(columns)


def _predict(
    model: LanguageModel, settings: MixtureSettings, texts: pa.Array
) -> pa.Array:
    grams = _ngram_buckets(texts)
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    top_languages = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    nonempty_rows = np.flatnonzero(grams.lengths)
    if model.languages and len(nonempty_rows):
        segments = _segment_likelihoods(
            model, grams, nonempty_rows, settings.segment_bytes
        )
        inference = _MixtureInference(*segments)
        proportions = inference.select(settings)
        shares[nonempty_rows], top_languages[nonempty_rows] = (
            proportions.T,
            inference.leaders(proportions),
        )
        scores[nonempty_rows] = inference.confidence(
            proportions, top_languages[nonempty_rows]
        )
    rows, columns = np.nonzero(shares)
    order = np.lexsort((-shares[rows, columns], rows))
    entries = pa.StructArray.from_arrays(
        [labels.take(columns[order]), shares[rows, columns][order]], ["lang", "share"]
    )
    language_lists = pa.ListArray.from_arrays(
        buffers.lengths_to_bounds((shares > 0).sum(1)), entries
    )
    return pa.StructArray.from_arrays(
        [labels.take(top_languages), scores.clip(0, 1), language_lists],
        ["lang_pred", "score", "languages"],
    )


def _segment_likelihoods(
    model: LanguageModel, grams: Ragged, rows: np.ndarray, segment_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-likelihoods by language and segment, and the segment count for each of `rows`."""
    lengths = grams.lengths[rows]
    segment_counts = -(-lengths // segment_bytes)
    segment_indices = buffers.concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    offsets = (
        segment_indices
        * np.repeat(lengths, segment_counts)
        // np.repeat(segment_counts, segment_counts)
    )
    bounds = np.append(
        np.repeat(grams.bounds[rows], segment_counts) + offsets, len(grams.values)
    )
    sums = []
    for chunk in buffers.batch_slices(
        bounds, buffers.SLICE_BYTES // model.log_likelihoods.shape[1]
    ):
        start = bounds[chunk.start]
        end = bounds[chunk.stop]
        ngram_log_likelihoods = model.log_likelihoods.take(
            grams.values[start:end], axis=0
        )
        sums.append(np.add.reduceat(ngram_log_likelihoods, bounds[chunk] - start))
    # N-grams overlap, so divide by their length to count each byte as evidence only once.
    return (
        np.ascontiguousarray(np.concatenate(sums).T, np.float64) / _NGRAM_BYTES,
        segment_counts,
    )


class _MixtureInference:
    """Mixture inference, vectorised over documents. Arrays have a row per language, `und` last."""

    def __init__(self, log_likelihoods: np.ndarray, segment_counts: np.ndarray):
        self._logs = log_likelihoods - log_likelihoods.max(0)
        self._likelihoods = np.exp(self._logs) + 1e-100
        self._counts = segment_counts
        self._starts = buffers.lengths_to_bounds(segment_counts)[:-1]

    def select(self, settings: MixtureSettings) -> np.ndarray:
        """Return each document's top-k language proportions, choosing k by penalised likelihood."""
        num_components = len(self._logs)
        full_mixture = self._fit(
            np.full((num_components, len(self._counts)), 1 / num_components)
        )
        ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
        best_mixture = (
            np.arange(num_components)[:, None] == self.leaders(full_mixture)
        ).astype(float)
        best_objective = self._log_likelihood(best_mixture)
        penalty = settings.penalty + np.log(self._counts) / 2
        for k in range(1, min(settings.max_languages, num_components) + 1):
            proportions = self._fit(np.where(ranks < k, full_mixture, 0))
            objective = self._log_likelihood(proportions) - max(k - 1, 1) * penalty
            best_mixture = np.where(
                objective > best_objective, proportions, best_mixture
            )
            best_objective = np.maximum(objective, best_objective)
        return best_mixture

    def leaders(self, proportions: np.ndarray) -> np.ndarray:
        """Return the index of the trained language with the largest share in each document.

        Falls back to the most likely trained language if all of their shares are zero.
        """
        trained_shares = proportions[:-1]
        most_likely = self._per_document(self._logs[:-1]).argmax(0)
        return np.where(trained_shares.any(0), trained_shares.argmax(0), most_likely)

    def confidence(
        self, proportions: np.ndarray, top_languages: np.ndarray
    ) -> np.ndarray:
        """Return the top language's share times its posterior on the segments assigned to it."""
        is_top = np.arange(len(proportions))[:, None] == top_languages
        segment_weights = (
            self._responsibilities(proportions) * self._per_segment(is_top)
        ).sum(0)
        log_evidence = self._per_document(self._logs[:-1] * segment_weights)
        odds = np.exp(log_evidence - log_evidence.max(0))
        return ((proportions * is_top)[:-1] * odds).sum(0) / odds.sum(0)

    def _fit(self, proportions: np.ndarray) -> np.ndarray:
        """Fit the mixture proportions with EM. Proportions initialised to zero remain zero."""
        for _ in range(_ITERATIONS):
            proportions = (
                self._per_document(self._responsibilities(proportions)) / self._counts
            )
        return proportions

    def _responsibilities(self, proportions: np.ndarray) -> np.ndarray:
        joint = self._per_segment(proportions) * self._likelihoods
        return joint * (1 / joint.sum(0))

    def _log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        marginal = (self._per_segment(proportions) * self._likelihoods).sum(0)
        return self._per_document(np.log(marginal))

    def _per_segment(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self._counts, axis=-1)

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts, axis=-1)

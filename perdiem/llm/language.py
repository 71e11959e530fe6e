"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of its hashed, lower-cased 1- to 3-grams. Document
frequencies are counted over all training documents. The weights are fitted on a bounded sample
using follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., 2013).
Probabilities are calibrated by temperature scaling on a held-out part of the sample.

A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
model has no languages. Ties go to the first language by name. Rows are classified independently,
so null ids and repeated rows need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.llm import arrays, corpus
from perdiem.llm.training import SampleLimits, collect_labelled_sample

UNDETERMINED = "und"

# A text's row index within its slice and a feature index are packed into 32 bits.
_FEATURE_BITS = 32 - (arrays.SLICE_ROWS - 1).bit_length()
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters, including the L1 and L2 penalties.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, vectors: list[SparseVector], class_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a features-by-classes weight matrix, with one update per vector per epoch."""
        linear_accum = np.zeros(shape, np.float32)
        squared_accum = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (features, values), class_id in zip(vectors, class_ids):
                linear = linear_accum[features]
                squared = squared_accum[features]
                weights = self._leader(linear, squared)
                error = _softmax(values @ weights)
                error[class_id] -= 1
                gradient = np.outer(values, error)
                new_squared = squared + gradient**2
                sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / self.alpha
                linear_accum[features], squared_accum[features] = (
                    linear + gradient - sigma * weights,
                    new_squared,
                )
        return self._leader(linear_accum, squared_accum)

    def _leader(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return soft_thresholded / (
            (self.beta + np.sqrt(squared)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has one row per language and one column per ``active`` feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float

    def identify(self, text: Column) -> Column:
        """Return a struct of the whole text's most likely ``language`` and its probability, ``score``."""
        return corpus.map_texts(
            self._identify, "struct<language: string, score: double>", text
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            probabilities = _softmax(self._logits(texts) / self.temperature)
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions[has_letters] = probabilities[has_letters].argmax(axis=1)
            scores[has_letters] = probabilities[has_letters].max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([names, scores], ["language", "score"])

    def _logits(self, texts: pa.Array) -> np.ndarray:
        row_indices, features, values = _compute_tf_idf(texts, self.idf)
        feature_to_column = np.full(_FEATURES, -1, np.int32)
        feature_to_column[self.active] = np.arange(len(self.active))
        is_active = feature_to_column[features] >= 0
        row_indices, columns, values = (
            row_indices[is_active],
            feature_to_column[features[is_active]],
            values[is_active],
        )
        logits = [
            np.bincount(row_indices, values * weights[columns], len(texts))
            for weights in self.weights
        ]
        return np.column_stack(logits)


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    optimizer: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Fit a model to the non-null ``lang`` labels, using a class-balanced sample within ``limits``."""
    labelled = docs.filter(F.col("lang").isNotNull())
    idf = _compute_idf(corpus.select_id_and_text(labelled).select("text"))
    labels = labelled.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = collect_labelled_sample(labelled, labels, limits, balanced=True)
    languages, class_ids = np.unique(sample["label"].to_pylist(), return_inverse=True)
    if not len(languages):
        return LanguageModel((), idf, np.empty(0, int), np.empty((0, 0)), 1.0)

    observed_features, vectors = _vectorize_sample(sample, idf)
    is_holdout = np.zeros(len(class_ids), bool)
    for class_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(class_ids == class_id)[
                _CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY
            ]
        ] = True
    train_indices = np.random.default_rng(limits.seed).permutation(
        np.flatnonzero(~is_holdout)
    )
    shape = (len(observed_features), len(languages))
    weights = optimizer.fit(
        [vectors[row] for row in train_indices], class_ids[train_indices], shape
    )

    logits = np.array([values @ weights[features] for features, values in vectors])
    temperature = fit_temperature(logits[is_holdout], class_ids[is_holdout])
    is_active = weights.any(axis=1)
    names = tuple(languages.tolist())
    return LanguageModel(
        names,
        idf,
        observed_features[is_active],
        weights[is_active].T.copy(),
        temperature,
    )


def fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of ``logits`` against ``class_ids``.

    As in Platt scaling, the targets are smoothed so that a sample without errors does not drive
    all probabilities to 1.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (np.eye(num_classes)[class_ids] * num_rows + 1) / (num_rows + num_classes)
    losses = [
        np.sum(
            np.logaddexp.reduce(logits / temperature, axis=1)
            - (targets * logits / temperature).sum(axis=1)
        )
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _vectorize_sample(
    sample: pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, list[SparseVector]]:
    """Return the observed features and each text's sparse vector, reindexed to those features."""
    vectors = []
    is_observed = np.zeros(_FEATURES, bool)
    for batch in arrays.slice_batches(sample.to_batches()):
        row_indices, features, values = _compute_tf_idf(batch["text"], idf)
        is_observed[features] = True
        for start, end in pairwise(
            np.searchsorted(row_indices, np.arange(len(batch) + 1))
        ):
            vectors.append((features[start:end], values[start:end].astype(np.float32)))
    feature_to_column = np.cumsum(is_observed) - 1
    return np.flatnonzero(is_observed), [
        (feature_to_column[features], values) for features, values in vectors
    ]


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF in one pass. An extra slot holds the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FEATURES + 1, np.int64)
        for batch in arrays.slice_batches(batches):
            counts[:-1] += np.bincount(
                _count_ngrams(batch["text"])[1], minlength=_FEATURES
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_doc_frequencies, "slot long, texts long")
    totals = partial_counts.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(_FEATURES + 1)
    counts[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _compute_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors in COO format: row indices, features and values."""
    row_indices, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    return (
        row_indices,
        features,
        values / np.sqrt(np.bincount(row_indices, values**2))[row_indices],
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded = [f" {text.lower()} " for text in arrays.decode_strings(texts)]
    if len(padded) > 1:
        keys, counts = np.unique(_ngram_keys(padded), return_counts=True)
        return keys >> _FEATURE_BITS, keys & (_FEATURES - 1), counts

    # The text in a single-row slice can be arbitrarily long, so count it in chunks.
    counts = np.zeros(_FEATURES, np.int64)
    chunk_size = arrays.SLICE_BYTES
    for start in range(0, len(padded[0]), chunk_size):
        overlapping_chunk = padded[0][
            start : start + chunk_size + _MAX_NGRAM_LENGTH - 1
        ]
        counts += np.bincount(
            _ngram_keys([overlapping_chunk], chunk_size), minlength=_FEATURES
        )
    features = np.flatnonzero(counts)
    return np.zeros_like(features), features, counts[features]


def _ngram_keys(texts: list[str], max_positions: int | None = None) -> np.ndarray:
    """Return a packed (row index, feature) key for each n-gram.

    If ``max_positions`` is given, include only n-grams that start before that position.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    shifted_indices = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    row_bits = np.repeat(shifted_indices, [len(text) for text in texts])

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        within_one_text = row_bits[: len(hashes)] == row_bits[offset:]
        packed_keys = row_bits[offset:] | hashes >> (32 - _FEATURE_BITS)
        keys.append(packed_keys[:max_positions][within_one_text[:max_positions]])
    return np.concatenate(keys)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

"""Toxicity classification by positive-unlabelled (PU) learning, with no labelled negatives.

Unlabelled text is a mixture with a known toxic fraction, the class prior. Subtracting that
fraction's loss from the unlabelled loss estimates the loss on non-toxic text. Overfitting can drive
the estimate below zero, so it is kept non-negative (Kiryo et al., 2017).

The classifier is linear in the words and stems that are significantly more frequent in toxic texts.
A null, empty or wordless text scores 0, as does every text if there were no confirmed examples.
Rows are scored independently, so null ids and duplicate rows need no special handling.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.llm import arrays, corpus
from perdiem.llm.training import SampleLimits, adam, collect_labelled_sample, sigmoid

_FEATURE_BITS = 48
_STEM_LENGTHS = range(4, 9)
_NO_STEM = -1
_SHORT_TEXT_WORDS = 100
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
# Repeating a word within a text adds evidence, but only up to this cap.
_MAX_TERM_FREQUENCY = 4
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_REGULARIZATION = 1e-6


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``size`` rows, one per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    size: int

    def over(self, vocabulary: np.ndarray) -> _SparseMatrix:
        """Filter to the features in a sorted ``vocabulary`` and reindex them by position in it."""
        indices = np.searchsorted(vocabulary, self.features)
        in_vocab = np.append(vocabulary, -1)[indices] == self.features
        return _SparseMatrix(
            self.rows[in_vocab], indices[in_vocab], self.values[in_vocab], self.size
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margin from one weight per feature followed by the bias."""
        return (
            np.bincount(self.rows, self.values * weights[self.features], self.size)
            + weights[-1]
        )

    def slopes(self, margin_grad: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate gradients from the margins to the weights and bias."""
        weight_grad = np.bincount(
            self.features, self.values * margin_grad[self.rows], n_features
        )
        return np.append(weight_grad, margin_grad.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted word and stem hashes. The last of ``weights`` is the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Score a full text's toxicity from 0 to 1, with a decision threshold of 0.5."""
        return corpus.map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        vectors = _vectorize_texts(texts)
        has_words = np.bincount(vectors.rows, minlength=vectors.size) > 0
        return pa.array(
            has_words * sigmoid(vectors.over(self.vocabulary).margins(self.weights))
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    confirmed_limits: SampleLimits = SampleLimits(),
    unlabelled_limits: SampleLimits = SampleLimits(rows=8_000, seed=1),
) -> ToxicityModel:
    """Fit a model with the ids in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in ``docs``. Each set is sampled within its limits.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share between 0 and 1.")
    dummy_label = F.lit(True).alias("label")
    toxic = collect_labelled_sample(
        docs, confirmed.select("doc_id", dummy_label), confirmed_limits
    )
    unlabelled = collect_labelled_sample(
        docs, docs.select("doc_id", dummy_label), unlabelled_limits
    )
    return fit_from_samples(toxic, unlabelled, prior)


def fit_from_samples(
    toxic: pa.Table, unlabelled: pa.Table, prior: float
) -> ToxicityModel:
    """Fit on two tables of ``text`` by minimising the non-negative PU risk with sigmoid loss."""
    if not (len(toxic) and len(unlabelled) and prior):
        return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf]))
    vocabulary = _select_features(
        _deduplicate_texts(toxic), _deduplicate_texts(unlabelled), prior
    )
    toxic_matrix = _build_feature_matrix(toxic, vocabulary)
    unlabelled_matrix = _build_feature_matrix(unlabelled, vocabulary)

    def mean_score_and_grad(
        vectors: _SparseMatrix, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(vectors.margins(weights))
        return scores.mean(), vectors.slopes(
            scores * (1 - scores) / vectors.size, len(vocabulary)
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        toxic_mean, toxic_grad = mean_score_and_grad(toxic_matrix, weights)
        unlabelled_mean, unlabelled_grad = mean_score_and_grad(
            unlabelled_matrix, weights
        )
        clean_risk = unlabelled_mean - prior * toxic_mean
        clean_grad = unlabelled_grad - prior * toxic_grad
        if clean_risk < 0:
            return -clean_grad
        return clean_grad - prior * toxic_grad + _REGULARIZATION * weights

    # Keep all weights except the bias non-negative so benign words cannot offset toxic ones.
    lower_bounds = np.append(np.zeros(len(vocabulary)), -np.inf)
    return ToxicityModel(
        vocabulary,
        adam(
            compute_gradient,
            np.zeros(len(lower_bounds)),
            _TRAINING_STEPS,
            _LEARNING_RATE,
            lower_bounds,
        ),
    )


def _deduplicate_texts(sample: pa.Table) -> pa.Table:
    """Drop duplicate texts, which add no evidence about their words."""
    return pa.table({"text": sample["text"].unique()})


def _select_features(toxic: pa.Table, unlabelled: pa.Table, prior: float) -> np.ndarray:
    """Select the features that are significantly overrepresented in toxic texts, using a G-test.

    Using term frequency rather than document frequency lets languages with few examples contribute
    features. A feature must still occur in at least two toxic texts. If a stem appears exclusive to
    toxic texts, its longer forms are dropped, since they could only cause overfitting.
    """
    batch_features = [
        _vectorize_texts(batch["text"]).features
        for batch in arrays.slice_batches(toxic.to_batches())
    ]
    features, doc_freq = np.unique(np.concatenate(batch_features), return_counts=True)
    features = features[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    toxic_counts = _count_feature_occurrences(toxic, features)
    unlabelled_counts = _count_feature_occurrences(unlabelled, features)

    toxic_rate = toxic_counts / len(toxic)
    unlabelled_rate = np.maximum(unlabelled_counts, 1e-9) / len(unlabelled)
    pooled_rate = (toxic_counts + unlabelled_counts) / (len(toxic) + len(unlabelled))
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_rate / pooled_rate
    ) + unlabelled_counts * np.log(unlabelled_rate / pooled_rate)
    # A word exclusive to toxic texts has a lift of 1 / prior; require half of that on a log scale.
    is_predictive = (2 * log_likelihood_ratio >= _MIN_G_STATISTIC) & (
        toxic_rate * prior**0.5 > unlabelled_rate
    )
    is_toxic_only = toxic_rate * prior * (1 + doc_freq**-0.5) >= unlabelled_rate
    return np.setdiff1d(
        features[is_predictive],
        _expand_stems(toxic, features[is_predictive & is_toxic_only]),
    )


def _expand_stems(sample: pa.Table, stems: np.ndarray) -> np.ndarray:
    longer_forms = []
    for batch in arrays.slice_batches(sample.to_batches()):
        forms, _ = _hash_word_forms(batch["text"])
        longer_forms.append(
            np.unique(forms[1:][np.logical_or.accumulate(np.isin(forms[:-1], stems))])
        )
    return np.concatenate(longer_forms)


def _count_feature_occurrences(sample: pa.Table, features: np.ndarray) -> np.ndarray:
    counts = np.zeros(len(features))
    for batch in arrays.slice_batches(sample.to_batches()):
        vectors = _vectorize_texts(batch["text"]).over(features)
        capped_counts = np.minimum(vectors.values, _MAX_TERM_FREQUENCY)
        counts += np.bincount(vectors.features, capped_counts, len(features))
    return counts


def _build_feature_matrix(sample: pa.Table, vocabulary: np.ndarray) -> _SparseMatrix:
    batches = arrays.slice_batches(sample.to_batches())
    blocks = [_vectorize_texts(batch["text"]).over(vocabulary) for batch in batches]
    row_offsets = arrays.sizes_to_offsets([block.size for block in blocks])
    return _SparseMatrix(
        np.concatenate(
            [block.rows + offset for block, offset in zip(blocks, row_offsets)]
        ),
        np.concatenate([block.features for block in blocks]),
        np.concatenate([block.values for block in blocks]),
        len(sample),
    )


def _vectorize_texts(texts: pa.Array) -> _SparseMatrix:
    """Count each text's lowercased words and stems, with length normalisation for long texts."""
    forms, word_offsets = _hash_word_forms(texts)
    row_bits = arrays.parent_indices(word_offsets) << _FEATURE_BITS
    entries, counts = np.unique(
        (row_bits | forms)[forms != _NO_STEM], return_counts=True
    )
    rows, features = np.divmod(entries, 1 << _FEATURE_BITS)
    length_norm = np.sqrt(np.maximum(np.diff(word_offsets) / _SHORT_TEXT_WORDS, 1))
    return _SparseMatrix(rows, features, counts / length_norm[rows], len(texts))


def _hash_word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of hashes per word (shortest stem to full word) and per-text word offsets."""
    lowered = pa.array(
        [text.lower() for text in arrays.decode_strings(texts)], pa.large_string()
    )
    data, offsets = arrays.flatten_bytes(lowered)
    starts, ends = arrays.find_true_runs(arrays.IS_WORD_BYTE[data], offsets)

    forms = np.full((len(_STEM_LENGTHS) + 1, len(starts)), _NO_STEM, np.int64)
    for stems, stem_length in zip(forms, _STEM_LENGTHS):
        has_stem = ends - starts > stem_length
        hashes = arrays.mix64(
            arrays.read_leading_bytes(data, starts[has_stem], stem_length)
        )
        stems[has_stem] = hashes >> (64 - _FEATURE_BITS)
    forms[-1] = arrays.hash_spans(data, starts, ends) >> (64 - _FEATURE_BITS)
    return forms, np.searchsorted(starts, offsets)

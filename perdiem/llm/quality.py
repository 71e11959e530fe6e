"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of the adjacent lines.
A document's score is the mean probability that its lines are good, weighted by line length.

Blank lines are ignored, and a null, empty or blank text scores 0. Rows are scored independently,
so null ids and duplicate rows need no special handling. A model fitted on no labels gives every
line 0.5.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.llm import arrays, corpus
from perdiem.llm.common_words import COMMON_WORDS
from perdiem.llm.crf import ChainCrf
from perdiem.llm.training import SampleLimits, collect_labelled_sample

QUALITY_THRESHOLD = 0.5

_REGULARIZATION = 1.0
# Additive smoothing: pseudo-counts of plain text keep short lines from producing extreme ratios.
_PLAIN_BYTES, _PLAIN_WORDS = 30, 5
_LINES_SCHEMA = "doc_id long, lines array<struct<start: long, end: long, good: double>>"

# Character classes whose ratios are used as line features. The rest of ASCII counts as symbols.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:?'\"()-",
)
_BYTE_TO_CHAR_CLASS = np.uint8(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if byte in chars),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ]
)
_SENTENCE_ENDS = np.frombuffer(b'.?"', np.uint8)


class _LineFeatures(NamedTuple):
    """Per-line byte ranges (relative to the text) and features, plus each text's line offsets."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features, which are first standardised by ``mean`` and ``spread``."""

    field: ChainCrf
    mean: np.ndarray
    spread: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the quality score of a whole text, from 0 to 1."""
        return corpus.map_texts(self._scores, "double", text)

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows whose text scores at least ``threshold``, keeping all columns."""
        return docs.filter(self.score(corpus.text()) >= threshold)

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``lines``: byte ranges and probability of being good."""

        def label_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                lines = _extract_line_features(batch["text"])
                fields = [lines.starts, lines.ends, self._marginals(lines)]
                labels = pa.StructArray.from_arrays(fields, ["start", "end", "good"])
                labels_by_doc = arrays.to_list_array(labels, lines.offsets)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "lines": labels_by_doc}
                )

        return corpus.select_id_and_text(docs).mapInArrow(label_batches, _LINES_SCHEMA)

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        text_idx = arrays.parent_indices(lines.offsets)
        lengths = lines.ends - lines.starts
        good_bytes = np.bincount(text_idx, lengths * self._marginals(lines), len(texts))
        total_bytes = np.bincount(text_idx, lengths, len(texts))
        return pa.array(np.clip(good_bytes / np.maximum(total_bytes, 1), 0, 1))

    def _marginals(self, lines: _LineFeatures) -> np.ndarray:
        features = _add_context_features(
            (lines.features - self.mean) / self.spread, lines.offsets
        )
        return self.field.marginals(features, lines.offsets)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits(rows=3_000)
) -> QualityModel:
    """Fit a model on a sample, capped by ``limits``, of documents with a ``quality`` of 0 or 1.

    Lines inherit their document's label. Documents are concatenated in pairs so that the CRF also
    sees transitions between good and bad text, like those within a page.
    """
    doc_labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = collect_labelled_sample(docs, doc_labels.filter("label IN (0, 1)"), limits)
    parts = [
        _extract_line_features(batch["text"])
        for batch in arrays.slice_batches(sample.to_batches())
    ]
    parts.append(_extract_line_features(pa.array([], pa.string())))
    features = np.concatenate([part.features for part in parts])
    n_lines = np.concatenate([np.diff(part.offsets) for part in parts])
    line_labels = np.repeat(sample["label"].to_numpy(), n_lines)
    chain_offsets = np.append(arrays.sizes_to_offsets(n_lines)[::2], len(features))

    count = max(len(features), 1)
    mean = features.sum(axis=0) / count
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / count) + 0.01
    inputs = _add_context_features((features - mean) / std, chain_offsets)
    return QualityModel(
        ChainCrf.fit(inputs, chain_offsets, line_labels, _REGULARIZATION), mean, std
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, reusing the line's own at chain boundaries.

    Two bias columns follow: one set on every line, and one set only on a chain's first line.
    """
    line_idx = np.arange(len(features))
    chain_idx = arrays.parent_indices(offsets)
    prev_idx = np.maximum(line_idx - 1, offsets[chain_idx])
    next_idx = np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)
    biases = [np.ones(len(line_idx)), prev_idx == line_idx]
    return np.column_stack([features, features[prev_idx], features[next_idx], *biases])


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    data, text_offsets = arrays.flatten_bytes(texts)
    starts, ends = arrays.find_true_runs(
        (data != ord("\n")) & (data != ord("\r")), text_offsets
    )
    char_counts = _count_char_classes(data, starts, ends)
    non_blank = char_counts[:, _BYTE_TO_CHAR_CLASS[ord(" ")]] < ends - starts
    starts = starts[non_blank]
    ends = ends[non_blank]
    char_counts = char_counts[non_blank]
    char_counts[:, _BYTE_TO_CHAR_CLASS[ord("a")]] += _PLAIN_BYTES

    offsets = np.searchsorted(starts, text_offsets)
    text_idx = arrays.parent_indices(offsets)
    features = np.column_stack(
        [
            np.log(ends - starts),
            1 / np.diff(offsets)[text_idx],
            np.isin(data[ends - 1], _SENTENCE_ENDS),
            char_counts / char_counts.sum(axis=1, keepdims=True),
            *_extract_word_features(data, text_offsets, starts),
        ]
    )
    text_start = text_offsets[text_idx]
    return _LineFeatures(starts - text_start, ends - text_start, features, offsets)


def _count_char_classes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Gaps and lines alternate, so the lines are the odd segments.
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    n_classes = len(_CHAR_CLASSES) + 1
    bins = np.repeat(np.arange(len(bounds) - 1) * n_classes, np.diff(bounds))
    bins += _BYTE_TO_CHAR_CLASS[data]
    return np.bincount(bins, minlength=(len(bounds) - 1) * n_classes).reshape(
        -1, n_classes
    )[1::2]


def _extract_word_features(
    data: np.ndarray, text_offsets: np.ndarray, line_starts: np.ndarray
) -> list[np.ndarray]:
    """Return each line's mean log word length and its ratios of common and repeated words."""
    starts, ends = arrays.find_true_runs(arrays.IS_WORD_BYTE[data], text_offsets)
    word_hashes = arrays.hash_spans(arrays.LOWER_ASCII[data], starts, ends)
    common_words, bounds = arrays.flatten_bytes(pa.array(COMMON_WORDS))
    common_words = np.sort(arrays.hash_spans(common_words, bounds[:-1], bounds[1:]))
    is_common = (
        common_words[np.searchsorted(common_words[:-1], word_hashes)] == word_hashes
    )

    word_offsets = np.searchsorted(starts, text_offsets)
    positions = arrays.places(word_offsets)
    text_idx = arrays.parent_indices(word_offsets).astype(np.uint64)
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (positions > 0)
    trigram_ends = np.flatnonzero(positions > 1)
    trigrams = text_idx[trigram_ends]
    for lag in range(3):
        trigrams = arrays.mix64(trigrams + word_hashes[trigram_ends - lag])
    _, trigram_idx, trigram_counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    trigram_repetition = np.zeros(len(word_hashes))
    trigram_repetition[trigram_ends] = 1 - 1 / trigram_counts[trigram_idx]

    line_idx = arrays.parent_indices(
        np.append(np.searchsorted(starts, line_starts), len(starts))
    )
    n_words = np.bincount(line_idx, minlength=len(line_starts)) + _PLAIN_WORDS
    features = [np.log(ends - starts), is_common, repeats_previous, trigram_repetition]
    return [
        np.bincount(line_idx, feature, len(line_starts)) / n_words
        for feature in features
    ]

"""Shared training utilities for the classifiers: bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perdiem.llm import corpus
from perdiem.operators.frames import top_n
from perdiem.operators.joins import lookup_join
from perdiem.workspace import ScratchDirectory


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the row count and total text size of a training sample.

    Rows are sampled by a hash of their id and ``seed``, independently of partitioning. Texts are
    never truncated: if their total size exceeds ``text_bytes``, the longest are dropped.
    """

    rows: int = 4_000
    text_bytes: int = 64 << 20
    seed: int = 0


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, balanced: bool = False
) -> pa.Table:
    """Collect ``text`` and ``label`` for a sample of documents, in a reproducible random order.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels are ignored, and duplicate ids
    resolve to the minimum label and text. A ``balanced`` sample has roughly the same number of rows
    per label, or all rows of a rare label.
    """
    spark = docs.sparkSession
    texts = corpus.select_id_and_text(docs)
    labelled_df = (
        labels.select(corpus.doc_id().alias("doc_id"), "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with ScratchDirectory(spark) as scratch, ExitStack() as cleanup:
        labelled_df = labelled_df.withColumn(
            "stratum", F.col("label") if balanced else F.lit(0)
        ).persist()
        cleanup.callback(labelled_df.unpersist)
        # "turn" is a row's expected rank in a random order of its stratum, computed without a sort.
        uniform_hash = F.xxhash64(F.lit(limits.seed), "doc_id") / 2.0**64 + 0.5
        candidates = (
            lookup_join(
                labelled_df,
                scratch.store(labelled_df.groupBy("stratum").count()),
                "stratum",
            )
            .select("doc_id", "label", (uniform_hash * F.col("count")).alias("turn"))
            .filter(F.col("turn") < 2 * limits.rows + 100)
        )
        sampled_ids = scratch.store(top_n(candidates, ["turn", "doc_id"], limits.rows))
        sample = (
            texts.join(F.broadcast(sampled_ids), "doc_id")
            .groupBy("position", "label")
            .agg(F.min("text").alias("text"))
            .withColumn("bytes", F.octet_length("text"))
            .persist()
        )
        cleanup.callback(sample.unpersist)
        sizes = np.sort(sample.select("bytes").toArrow()["bytes"].to_numpy())
        sizes_over_budget = sizes[np.cumsum(sizes) > limits.text_bytes]
        if len(sizes_over_budget):
            sample = sample.filter(F.col("bytes") < int(sizes_over_budget[0]))
        return sample.toArrow().sort_by("position").select(["text", "label"])


def adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear rate decay, clipping at ``lower_bounds``."""
    weights = initial_weights
    m = np.zeros_like(initial_weights)
    v = np.zeros_like(initial_weights)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(weights)
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        weights = np.maximum(
            weights - learning_rate * (1 - (step - 1) / n_steps) * direction,
            lower_bounds,
        )
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

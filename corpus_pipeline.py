"""Five-stage pipeline from raw documents to the token ids of a training mixture.

Each stage takes the session, the previous stage's output and the data directory. Every stage but
the last preserves its input schema. Null texts are treated as empty and dropped in the first stage;
null ids, duplicate rows and empty tables are handled by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdiem.llm import exact_dedup, jaccard, mixing, pieces, queries
from perdiem.workspace import ScratchDirectory


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return queries.quality_model(docs, queries.read_labels(spark, sf_dir)).keep_good(
        docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, jaccard=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document used in two epochs appears twice."""
    return mixing.mix_documents(docs, queries.TRAINING_RECIPE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with SentencePiece and check that the ids decode back to the text."""
    return pieces.encode_documents(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    only recomputes part of one stage. It is deleted once the next stage's output is written.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_dir = None
    for _, stage in STAGES:
        current_dir = ScratchDirectory(spark)
        docs = current_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.release()
        previous_dir = current_dir
    return docs

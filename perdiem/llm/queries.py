"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.llm import (
    corpus,
    exact_dedup,
    jaccard,
    language,
    mixing,
    pieces,
    quality,
    repeats,
    spotsigs,
    token_store,
    toxicity,
)
from perdiem.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0

_SOURCE_NUMBERS = {"web": range(0, 10), "news": range(10, 16), "books": range(16, 20)}

TRAINING_RECIPE = mixing.MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for n in numbers
    },
    weights={
        "domain": {"web": 0.5, "news": 0.25, "books": 0.2, mixing.OTHER_DOMAIN: 0.05},
        "lang": {"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
        "source": {"src0": 4.0},
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=1,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for null ids."""
    return (
        F.crc32(corpus.doc_id().cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit the quality model on two thirds of the labels, holding out the rest for evaluation."""
    return quality.fit_quality_model(docs, labels.filter(~in_fold(1, 3)))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with four-word shingle Jaccard similarity >= 0.85."""
    config = jaccard.SimilarityConfig(words=4, jaccard=0.85)
    return jaccard.find_near_duplicate_groups(read_documents(spark, data_dir), config)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings and return removal statistics for each document."""
    return repeats.remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def spot_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spot signatures and fingerprint of every document."""
    return spotsigs.compute_fingerprints(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, and flag those held out from training."""
    docs = read_documents(spark, data_dir)
    model = quality_model(docs, read_labels(spark, data_dir))
    return _predict_held_out(docs, in_fold(1, 3), model.score(corpus.text()))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that exact deduplication keeps."""
    return exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``TRAINING_RECIPE`` mixture, with one row per occurrence of a document."""
    return mixing.build_mixture(read_documents(spark, data_dir), TRAINING_RECIPE)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece, and check that its text round-trips."""
    model_file = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return pieces.encode_documents(read_documents(spark, data_dir), model_file)


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token ids, then read back each one's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read_documents(spark, data_dir), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    checksum = token_store.ids_crc32(F.col("token_ids")).alias("ids_crc32")
    return token_store.read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    prediction = language.fit_language_model(docs.filter(~held_out)).identify(
        corpus.text()
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four fifths of the documents.

    Toxic labels are the known positives. The other labels are only used to estimate the prior.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_labels(spark, data_dir).filter(~held_out & F.col("toxic").isin(0, 1))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.fit_toxicity_model(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return _predict_held_out(docs, held_out, model.score(corpus.text()))


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Tests for the pipeline stages that turn raw documents into token ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perdiem.llm import pieces, queries
from perdiem.workspace import truncate_lineage
from tests.llm.support import (
    make_documents,
    label_components,
    edge_case_rows,
    shingle_set,
    find_similar_pairs,
)
from tests.support import tuples


def test_each_stage_processes_output_of_previous_stage(
    spark, monkeypatch, sample_dir, sample, piece_model
):
    stage_inputs = []

    def record_inputs(stage):
        def run(spark, docs, sf_dir):
            assert docs.dtypes == queries.read_documents(spark, sf_dir).dtypes
            stage_inputs.append([doc_id for (doc_id,) in tuples(docs, "doc_id")])
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = corpus_pipeline.run(spark, sample_dir)
    raw_ids, filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = stage_inputs

    assert raw_ids == sample.index.tolist()
    pass_rates = (
        sample.assign(passed=sample.index.isin(filtered_ids))
        .groupby("quality")
        .passed.mean()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05

    lowercased = sample.text[filtered_ids].map(lambda text: text.encode().lower())
    assert exact_dedup_ids == lowercased.drop_duplicates(keep="last").index.tolist()

    pairs = find_similar_pairs(
        [shingle_set(text, 5) for text in sample.text[exact_dedup_ids]], "0.8"
    )
    representative_ids = {
        exact_dedup_ids[i] for i in label_components(len(exact_dedup_ids), pairs)
    }
    assert pairs and near_dedup_ids == sorted(representative_ids)

    assert set(mixed_ids) < set(near_dedup_ids) and len(set(mixed_ids)) < len(mixed_ids)
    assert tuples(pieces.decode_documents(encoded, piece_model)) == list(
        sample.text[mixed_ids].items()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    known_or_null = F.when(F.col("doc_id") % 2 == 0, "known")
    docs = truncate_lineage(
        make_documents(spark, edge_case_rows()).withColumns(
            {"lang": known_or_null, "source": known_or_null}
        )
    )
    result = stage(spark, docs, sample_dir)
    if name == "sentencepiece":
        assert tuples(result, "doc_id") == tuples(docs, "doc_id")
    else:
        assert set() < set(tuples(result)) <= set(tuples(docs))
    assert stage(spark, docs.limit(0), sample_dir).collect() == []

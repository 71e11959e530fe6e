"""Tests for the ORC token store: write/read round trips and data skipping."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from perdiem.llm import queries, token_store
from perdiem.llm.token_store import OrcLayout, read_tokens, write_tokens
from perdiem.llm.tokenizing import TextEncoder
from tests.llm.support import make_documents, in_order, edge_case_rows
from tests.support import get_executed_plan, tuples


def load_reference_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders(byte_tokenizer):
    return TextEncoder(Path(byte_tokenizer).read_bytes()), load_reference_encoder(
        byte_tokenizer
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text(st.sampled_from(" \n'stlé1.  ") | st.characters(codec="utf-8")))
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(reference_encode, texts)
    )


def test_sample_corpus_is_read_back_in_order(
    spark, at_scale, encoders, sample_dir, sample
):
    id_lists = [[*encoders[1](text), 0] for text in sample.text]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in id_lists]
    expected = zip(
        sample.index,
        accumulate(map(len, id_lists), initial=0),
        map(len, id_lists),
        checksums,
    )
    assert tuples(queries.stored_token_ids(spark, sample_dir)) == list(expected)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_documents_are_stored_with_contiguous_offsets(spark, tmp_path, name):
    tokenizer = queries.tokenizer_file(name)
    write_tokens(
        make_documents(spark, edge_case_rows()), str(tmp_path), tokenizer, end_id=7
    )
    stored = read_tokens(spark, str(tmp_path))
    reference_encode = load_reference_encoder(tokenizer)
    expected = in_order(
        (doc_id, [*reference_encode(text), 7]) for doc_id, text in edge_case_rows()
    )
    assert tuples(stored, "doc_id", "token_ids") == expected

    starts, sizes, doc_ids = zip(*tuples(stored, "start", "n_tokens", "doc_id"))
    assert list(starts) == list(accumulate(sizes, initial=0))[:-1]
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]


def test_heavily_duplicated_row_is_spread_across_shards(
    spark, at_scale, encoders, byte_tokenizer, tmp_path
):
    rows = [*((n, f"text {n}") for n in range(100)), *[(40, "the same again")] * 900]
    write_tokens(make_documents(spark, rows), str(tmp_path), byte_tokenizer, 0)
    assert max(orc.ORCFile(file).nrows for file in tmp_path.glob("tokens/part-*")) < 400

    stored = read_tokens(spark, str(tmp_path))
    expected = in_order((doc_id, [*encoders[1](text), 0]) for doc_id, text in rows)
    assert tuples(stored, "doc_id", "token_ids") == expected
    starts, sizes, doc_ids = zip(*tuples(stored, "start", "n_tokens", "doc_id"))
    assert list(starts) == list(accumulate(sizes, initial=0))[:-1] and list(
        doc_ids
    ) == sorted(doc_ids)


def test_point_lookup_uses_orc_indexes_to_skip_rows(
    spark, byte_tokenizer, tmp_path, sample
):
    docs = make_documents(spark, zip(range(0, 8_000, 2), [*sample.text] * 4)).coalesce(
        1
    )
    layout = OrcLayout(stripe_bytes=1 << 18, index_rows=1_000)
    write_tokens(docs, str(tmp_path), byte_tokenizer, 0, layout)
    files = [orc.ORCFile(file) for file in tmp_path.glob("tokens/part-*")]
    assert {file.row_index_stride for file in files} == {1_000}

    def count_scanned_rows(doc_id: int) -> int:
        lookup = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4_500) <= 1_000
    assert (
        count_scanned_rows(4_501) == 0
    ), "only a Bloom filter rules out an id between two stored ones"
    filtered = read_tokens(spark, str(tmp_path)).filter("doc_id = 4500")
    assert "EqualTo(doc_id,4500)" in get_executed_plan(filtered)


def test_single_file_stripes_are_read_by_multiple_tasks(
    spark, configure, tmp_path, sample
):
    configure(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.files.maxPartitionBytes": 1 << 20,
        }
    )
    docs = make_documents(spark, enumerate([*sample.text] * 3))
    tokenizer = queries.tokenizer_file(queries.BYTE_TOKENIZER)
    write_tokens(docs, str(tmp_path), tokenizer, 0, OrcLayout(stripe_bytes=1 << 18))
    (file,) = tmp_path.glob("tokens/part-*")
    partition_ids = (
        read_tokens(spark, str(tmp_path)).selectExpr("spark_partition_id()").distinct()
    )
    assert orc.ORCFile(file).nstripes >= partition_ids.count() > 1


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, byte_tokenizer, tmp_path
):
    write_tokens(make_documents(spark, []), str(tmp_path), byte_tokenizer, 0)
    stored = read_tokens(spark, str(tmp_path))
    assert stored.select(token_store.ids_crc32(stored.token_ids)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(
            make_documents(spark, [(1, "a")]), str(tmp_path), byte_tokenizer, 0
        )

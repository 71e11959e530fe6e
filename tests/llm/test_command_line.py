"""Tests for running a corpus query by name from the command line."""

from __future__ import annotations

import pytest

from perdiem.llm.__main__ import main
from tests.support import tuples


def test_query_writes_result_to_parquet(spark, sample_dir, sample, tmp_path):
    main(["spot_fingerprints", sample_dir, f"{tmp_path}/result"])
    assert tuples(spark.read.parquet(f"{tmp_path}/result"), "doc_id") == list(
        zip(sample.index)
    )


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "share 85% of" in " ".join(capsys.readouterr().out.split())

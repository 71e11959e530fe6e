"""Tests for retrying and resuming pipeline stages."""

from __future__ import annotations

import pytest

from perdiem.plans.chain import Stage, read_attempts, run_stages
from tests.support import make_dataframe, tuples


@pytest.fixture
def started() -> list[str]:
    return []


@pytest.fixture
def stages(spark, started):
    """Return a factory for three stages; keyword arguments set how many times each one fails."""

    def make_stages(**failure_counts: int) -> list[Stage]:
        def make_stage(name: str) -> Stage:
            def run():
                started.append(name)
                if started.count(name) <= failure_counts.get(name, 0):
                    raise OSError("failure made up for the test")
                return make_dataframe(
                    spark, "table_name string, row_count long", [("t", len(name))]
                )

            return Stage(name, run)

        return [make_stage("bronze"), make_stage("silver"), make_stage("gold")]

    return make_stages


def test_retry_reruns_only_failed_stage(spark, stages, started, tmp_path):
    report_df = run_stages(spark, stages(silver=1), str(tmp_path), {"silver": 1})
    assert started == ["bronze", "silver", "silver", "gold"]
    assert tuples(report_df) == [
        ("bronze", "t", 1, 6),
        ("gold", "t", 1, 4),
        ("silver", "t", 2, 6),
    ]
    attempts_df = read_attempts(spark, str(tmp_path)).filter("stage = 'silver'")
    assert tuples(attempts_df, "attempt", "outcome", "error") == [
        (1, "failed", "failure made up for the test"),
        (2, "succeeded", None),
    ]


def test_failed_stage_blocks_downstream_stages_until_resumed(
    spark, stages, started, tmp_path
):
    pipeline = stages(silver=2)
    with pytest.raises(OSError):
        run_stages(spark, pipeline, str(tmp_path), {"silver": 1, "gold": 5})
    assert started == ["bronze", "silver", "silver"]

    report_df = run_stages(spark, pipeline, str(tmp_path))
    assert started[3:] == ["silver", "gold"]
    assert tuples(report_df, "stage", "stage_attempts") == [
        ("bronze", 1),
        ("gold", 1),
        ("silver", 3),
    ]

    run_stages(spark, pipeline, str(tmp_path))
    assert len(started) == 5


def test_missing_output_reruns_stage_and_downstream_stages(
    spark, stages, started, tmp_path
):
    bronze, silver, gold = stages()
    run_stages(spark, [bronze, silver, gold], str(tmp_path))
    silver_without_output = Stage("silver", silver.run, still_stored=lambda: False)
    report_df = run_stages(spark, [bronze, silver_without_output, gold], str(tmp_path))
    assert started[3:] == ["silver", "gold"]
    assert tuples(report_df, "stage", "stage_attempts") == [
        ("bronze", 1),
        ("gold", 2),
        ("silver", 2),
    ]


def test_rejects_retries_for_unknown_stage(spark, stages, started, tmp_path):
    with pytest.raises(ValueError, match="sliver"):
        run_stages(spark, stages(), str(tmp_path), {"sliver": 1})
    assert started == []


def test_interrupted_stage_reruns_on_resume(spark, stages, started, tmp_path):
    def interrupt():
        raise KeyboardInterrupt

    bronze, silver, gold = stages()
    with pytest.raises(KeyboardInterrupt):
        run_stages(
            spark,
            [bronze, Stage("silver", interrupt), gold],
            str(tmp_path),
            {"silver": 3},
        )
    run_stages(spark, [bronze, silver, gold], str(tmp_path))
    assert started == ["bronze", "silver", "gold"]
    attempts_df = read_attempts(spark, str(tmp_path)).filter("stage = 'silver'")
    assert tuples(attempts_df, "attempt", "outcome") == [
        (1, "started"),
        (2, "succeeded"),
    ]

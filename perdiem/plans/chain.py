"""Orchestration of the Bronze, Silver and Gold stages, with retry and resume support.

Each stage fully overwrites its tables and reads only the previous stage's persisted output, so it
is always safe to rerun. A completed stage is skipped as long as its tables still exist.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.operators.dedup import max_row_per_key
from perdiem.plans.bronze import build_bronze
from perdiem.plans.gold import build_gold, register_gold_tables
from perdiem.plans.silver import build_silver
from perdiem.sources.catalog import DEFAULT_SCHEMA
from perdiem.sources.journal import Journal

log = logging.getLogger(__name__)

STARTED = "started"
FAILED = "failed"
SUCCEEDED = "succeeded"

ATTEMPT_SCHEMA = """
    stage string, attempt int, started_at timestamp, outcome string, error string,
    row_counts map<string, bigint>
"""


@dataclass(frozen=True)
class Stage:
    """A named job that returns the ``table_name`` and ``row_count`` of each table it writes."""

    name: str
    run: Callable[[], DataFrame]
    still_stored: Callable[[], bool] = lambda: True


def layer_stages(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    catalog: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> list[Stage]:
    """Return the Bronze, Silver and Gold stages. Each writes to ``<lake_dir>/<stage name>``."""
    bronze_dir = f"{lake_dir}/bronze"
    silver_dir = f"{lake_dir}/silver"

    def run_silver() -> DataFrame:
        report_df = build_silver(spark, bronze_dir, silver_dir)
        return report_df.withColumnRenamed("rows_after", "row_count")

    def run_gold() -> DataFrame:
        return build_gold(spark, silver_dir, catalog, schema, lake_dir)

    def try_register_gold_tables() -> bool:
        try:
            register_gold_tables(spark, lake_dir, catalog, schema)
        except FileNotFoundError:
            return False
        return True

    return [
        Stage("bronze", lambda: build_bronze(spark, source_dir, bronze_dir)),
        Stage("silver", run_silver),
        Stage("gold", run_gold, try_register_gold_tables),
    ]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    journal_dir: str,
    retries: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run the stages in order from the first incomplete one, and return all tables' row counts.

    ``retries`` maps stage names to the maximum number of retries in this call. Once a stage
    exhausts its retries, its error is re-raised and downstream stages do not run.
    """
    retries = retries or {}
    if unknown_stages := retries.keys() - {stage.name for stage in stages}:
        raise ValueError(
            f"There is no stage to retry named {', '.join(sorted(unknown_stages))}."
        )

    journal = Journal(spark, journal_dir)
    previous_entries = journal.entries()
    outcomes = {entry["stage"]: entry["outcome"] for entry in previous_entries}
    skipped_stages = takewhile(
        lambda s: outcomes.get(s.name) == SUCCEEDED and s.still_stored(), stages
    )
    completed = {stage.name for stage in skipped_stages}
    attempts = Counter(entry["stage"] for entry in previous_entries)

    for stage in stages:
        retries_left = retries.get(stage.name, 0)
        while stage.name not in completed:
            attempts[stage.name] += 1
            try:
                _run_attempt(stage, attempts[stage.name], journal, attempts.total())
                completed.add(stage.name)
            except Exception as error:
                if retries_left <= 0:
                    raise
                retries_left -= 1
                log.warning("Stage %s failed and starts again: %r", stage.name, error)

    row_counts_df = (
        read_attempts(spark, journal_dir)
        .filter(F.col("outcome") == SUCCEEDED)
        .select("*", F.explode("row_counts").alias("table_name", "row_count"))
        .select(
            "stage", "table_name", F.col("attempt").alias("stage_attempts"), "row_count"
        )
    )
    return max_row_per_key(row_counts_df, ["stage", "table_name"])


def _run_attempt(stage: Stage, attempt: int, journal: Journal, entry_no: int) -> None:
    entry = {
        "stage": stage.name,
        "attempt": attempt,
        "started_at": datetime.now(UTC).isoformat(),
    }
    journal.record(entry_no, {**entry, "outcome": STARTED})
    try:
        row_counts = dict(stage.run().select("table_name", "row_count").collect())
    except Exception as error:
        journal.record(entry_no, {**entry, "outcome": FAILED, "error": str(error)})
        raise
    journal.record(entry_no, {**entry, "outcome": SUCCEEDED, "row_counts": row_counts})
    log.info("Stage %s stored %s", stage.name, row_counts)


def read_attempts(spark: SparkSession, journal_dir: str) -> DataFrame:
    """Return all stage attempts for a run. Interrupted attempts keep the outcome ``started``."""
    return spark.read.schema(ATTEMPT_SCHEMA).json(journal_dir)


def build_all_layers(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str,
    catalog: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    retries: Mapping[str, int] | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the pipeline from source files to catalog. Pass a stopped run's ``run_id`` to resume."""
    run_id = run_id or datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    log.info("Run %s", run_id)
    stages = layer_stages(spark, source_dir, lake_dir, catalog, schema)
    return run_stages(spark, stages, f"{lake_dir}/runs/{run_id}", retries)

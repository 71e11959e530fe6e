"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perdiem import schema as c
from perdiem.plain_sql import load_statement
from perdiem.sources.line_archive import ARCHIVE_TABLE


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Sequence,
    value_type: str = "string",
) -> list:
    """Evaluate a column expression for each value, using Spark codegen as a real job would."""
    df = make_dataframe(
        spark, f"place int, value {value_type}", enumerate(values)
    ).repartition(1)
    results = df.select("place", expression(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def make_lineage(year: int) -> dict:
    """Return lineage column values for a row ingested in January of ``year``."""
    return {
        c.SOURCE_PATH: f"{year - 1}/{year - 1}_Dados.csv",
        c.SOURCE_YEAR: str(year - 1),
        c.INGESTED_AT: datetime(year, 1, 3, tzinfo=UTC),
    }


def make_bronze_table(entity: c.Entity, rows: Iterable[Mapping]) -> pa.Table:
    """Build a Bronze Arrow table with default lineage and nulls for other omitted columns."""
    str_fields = [
        (name, pa.string()) for name in (*entity.columns, c.SOURCE_PATH, c.SOURCE_YEAR)
    ]
    schema = pa.schema([*str_fields, (c.INGESTED_AT, pa.timestamp("us", "UTC"))])
    return pa.Table.from_pylist([{**make_lineage(2021), **row} for row in rows], schema)


def make_bronze_df(spark: SparkSession, entity: c.Entity, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_bronze_table(entity, rows))


def trip(trip_id: str | None, cost: str | None = "100,00", **columns) -> dict:
    """Build a raw trip record with a synthetic agency, traveller and masked CPF."""
    return {
        c.TRIP_ID: trip_id,
        c.AGENCY: "Órgão A",
        c.CPF: "***.000.001-00",
        c.NAME: "ANA EXEMPLO",
        c.START: "10/03/2020",
        c.END: "12/03/2020",
        c.ALLOWANCE_COST: cost,
        **columns,
    }


def payment(trip_id: str | None, amount: str | None, **columns) -> dict:
    return {c.TRIP_ID: trip_id, c.PAID: amount, **columns}


def make_archive_table(files: Mapping[str, list[str | None]]) -> pa.Table:
    """Build a line archive table, omitting lines given as None."""
    records = [
        {"file_path": path, "line_no": line_no, "line_bytes": line.encode("latin-1")}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    schema = pa.schema(
        {"file_path": pa.string(), "line_no": pa.int64(), "line_bytes": pa.binary()}
    )
    return pa.Table.from_pylist(records[::-1], schema)


def write_data_folder(
    folder: Path, rows: Mapping[c.Entity, list], files: Mapping[str, list[str | None]]
) -> str:
    for entity in c.ENTITIES:
        pq.write_table(
            make_bronze_table(entity, rows.get(entity, [])),
            folder / f"{entity.table}.parquet",
        )
    pq.write_table(make_archive_table(files), folder / f"{ARCHIVE_TABLE}.parquet")
    return str(folder)


def write_source_file(
    source_dir: Path, path: str, *lines: str, line_end: str = "\n"
) -> Path:
    """Write a Latin-1 file under the source directory and return its path."""
    file = source_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(line + line_end for line in lines).encode("latin-1"))
    return file


def get_data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {str(file): file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in (*(entity.table for entity in c.ENTITIES), ARCHIVE_TABLE):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


@cache
def sql_result(name: str, data_dir: str, *more_folders: Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with open_tables(data_dir) as connection:
        return connection.sql(load_statement(name, *more_folders)).to_arrow_table()


def sql_tuples(name: str, data_dir: str, *columns: str) -> list[tuple]:
    return list(zip(*sql_result(name, data_dir).select(columns).to_pydict().values()))


@contextmanager
def failing(
    owner: type, method: str, raises: type[Exception] = OSError
) -> Iterator[None]:
    """Inject a failure into a method and assert that it propagates out of the ``with`` block."""
    message = "failure made up for the test"
    with mock.patch.object(owner, method, side_effect=OSError(message)):
        with pytest.raises(raises, match=message):
            yield


def largest_partition_share(rows: DataFrame) -> float:
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def max_shuffle_write_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the maximum shuffle write record count across its stages."""
    return max(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured by a test")
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage for job_info in job_infos for stage in job_info.stageIds}
    # In a long session, Spark quickly evicts skipped stages from the status store.
    return [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted ascending, nulls first."""
    selected = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(rows: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual = rows.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            value = value.astimezone(UTC).replace(tzinfo=None)
        return value is not None, round(value, 5) if isinstance(value, float) else value

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda r: [normalize(r[n]) for n in exact_cols + float_cols],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name in actual.column_names:
            if name in float_cols and None not in (
                actual_row[name],
                expected_row[name],
            ):
                matches = math.isclose(
                    actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-7
                )
            else:
                matches = normalize(actual_row[name]) == normalize(expected_row[name])
            assert matches, f"{name} differs:\n{actual_row}\n{expected_row}"

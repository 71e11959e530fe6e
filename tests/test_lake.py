"""Tests that incremental loads and delivery rollbacks match a full rebuild of the lake."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import perdiem
from perdiem import schema as c
from perdiem.incremental import lake as lake_module
from perdiem.incremental.lake import Lake
from perdiem.incremental.queries import layers_withdraw_delivery
from perdiem.incremental.ranges import RANGE_ROWS_SETTING
from perdiem.operators.joins import BROADCAST_BYTES_SETTING
from perdiem.plans import dashboard, metrics
from perdiem.plans.chain import build_all_layers
from perdiem.plans.fact import with_change_type
from perdiem.plans.gold import FACT_TABLE, build_gold, register_gold_tables
from perdiem.plans.queries import gold_reopen_and_export
from perdiem.plans.silver import build_silver
from perdiem.sources.catalog import GoldSchema
from perdiem.sources.layer import Layer
from perdiem.workspace import truncate_lineage
from tests.support import (
    get_data_file_mtimes,
    write_source_file,
    failing,
    make_lineage,
    make_bronze_df,
    collect_stage_metrics,
    trip,
    tuples,
)

TRIP_HEADER = f"{c.TRIP_ID};{c.AGENCY};{c.START};{c.ALLOWANCE_COST}"
LEG_HEADER = f"{c.TRIP_ID};{c.SEQUENCE};{c.TO_CITY};{c.ALLOWANCES}"

# Synthetic source files, keyed by year and file type.
DELIVERIES = {
    2021: {
        "Viagem": [
            TRIP_HEADER,
            *(f"{n};A;01/02/2021;{n},00" for n in range(1, 8)),
            ";B;;5,00",
        ],
        "Trecho": [LEG_HEADER, "1;2;Beta;1,0", "2;1;Alfa;0,5", "81;1;Gama;2,0"],
    },
    2022: {
        "Viagem": [
            f"{TRIP_HEADER};Observação",
            *("1;A;01/02/2021;1,0;", "2;A;01/02/2021;2,00;outra", ";C;;6,00;"),
            *(f"{n};C;03/04/2022;{n},00;" for n in range(81, 89)),
        ],
        "Trecho": [LEG_HEADER, "1;1;Alfa;1,5", "2;1;Alfa;0,50"],
        "Pagamento": [f"{c.TRIP_ID};Valor", "1;1,00", "81;81,00"],
    },
    2023: {
        "Viagem": [f"{TRIP_HEADER};Observação", "81;C;03/04/2022;81,0;"],
        "Pagamento": [f"{c.TRIP_ID};Valor", "81;81,0"],
    },
}


def delivered(source_dir: Path, *years: int) -> str:
    for year in years:
        for file_type, lines in DELIVERIES[year].items():
            write_source_file(source_dir, f"{year}/{year}_{file_type}.csv", *lines)
    return str(source_dir)


def snapshot_tables(lake: Lake) -> dict:
    """Return each table's columns and rows, with source lineage but no load time or run number."""
    return {
        (layer, name): (columns, tuples(df, *columns))
        for layer, tables in lake.tables().items()
        for name, df in tables.items()
        for columns in [sorted(set(df.columns) - {c.INGESTED_AT, c.RUN_NO})]
    }


def snapshot_full_rebuild(spark, lake_dir: Path, *years: int) -> dict:
    build_all_layers(
        spark, delivered(lake_dir / "source", *years), str(lake_dir), schema="anew"
    )
    return snapshot_tables(Lake(spark, str(lake_dir), schema="anew"))


def test_retried_loads_and_rollbacks_match_full_rebuild(spark, configure, tmp_path):
    configure({RANGE_ROWS_SETTING: 6})
    lake = Lake(spark, f"{tmp_path}/lake", schema="followed")
    source_dir = tmp_path / "source"
    lake.apply_new_files(delivered(source_dir, 2021))
    prior_df = truncate_lineage(lake.gold.read(FACT_TABLE))

    with failing(lake_module, "publish_metrics"):
        lake.apply_new_files(delivered(source_dir, 2022, 2023))
    counts_df = lake.apply_new_files(str(source_dir))
    expected = snapshot_full_rebuild(spark, tmp_path / "all", 2021, 2022, 2023)
    assert snapshot_tables(lake) == expected
    assert tuples(counts_df) == sorted(
        (*table, len(rows)) for table, (_, rows) in expected.items()
    )

    diff_df = with_change_type(lake.gold.read(FACT_TABLE), prior_df).filter(
        F.col(c.TRIP_ID) < "4"
    )
    assert tuples(diff_df, c.TRIP_ID, "change") == [
        ("1", "revised"),
        ("2", "kept"),
        ("2", "new"),
        ("3", "kept"),
    ]

    with failing(Layer, "overwrite_touched"):
        lake.withdraw("2022")
    lake.withdraw("2022")
    assert snapshot_tables(lake) == snapshot_full_rebuild(
        spark, tmp_path / "rest", 2021, 2023
    )

    mtimes = get_data_file_mtimes(tmp_path / "lake")
    lake.withdraw("2022")
    lake.withdraw("1999")
    lake.apply_new_files(str(source_dir))
    assert (
        GoldSchema(spark, schema="followed").publish(FACT_TABLE, spark.range(2)).count()
        == 2
    )
    assert get_data_file_mtimes(tmp_path / "lake") == mtimes


def test_build_silver_does_not_shuffle_unique_records(spark, tmp_path):
    # Fill the trip reason with random data so shuffle compression cannot hide its size.
    rng = random.Random(0)
    trips = [trip(str(n), motivo=rng.randbytes(200).hex()) for n in range(2000)]
    bronze = Layer(spark, f"{tmp_path}/bronze")
    bronze.overwrite(c.TRIPS.table, make_bronze_df(spark, c.TRIPS, *trips, *trips[:20]))

    def build() -> None:
        report_df = build_silver(spark, bronze.folder, f"{tmp_path}/silver", [c.TRIPS])
        assert tuples(report_df) == [("viagem", 2020, 2000, 20)]

    assert sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, build)
    ) < 50 * len(trips)


def test_large_rollback_rewrites_retained_trips_once_without_shuffle(
    spark, configure, tmp_path
):
    configure({BROADCAST_BYTES_SETTING: 4096})
    retained_trips = [trip(f"{n:019d}", **make_lineage(2024)) for n in range(90, 2090)]
    withdrawn_trips = [
        trip(f"{n:019d}" if n else None, **make_lineage(2023)) for n in range(100)
    ]
    lake = Lake(spark, str(tmp_path), schema="whole")
    for entity in c.ENTITIES:
        rows = retained_trips + withdrawn_trips if entity is c.TRIPS else []
        lake.bronze.overwrite(entity.table, make_bronze_df(spark, entity, *rows))
    build_silver(spark, lake.bronze.folder, lake.silver.folder)
    build_gold(spark, lake.silver.folder, schema="whole", lake_dir=str(tmp_path))

    stages = collect_stage_metrics(spark, lambda: lake.withdraw("2022"))
    assert (
        max(stage.shuffleWriteRecords() for stage in stages) < len(retained_trips) / 5
    )
    assert (
        3 <= sum(stage.outputRecords() for stage in stages) / len(retained_trips) < 3.5
    )
    expected = [(row[c.TRIP_ID], "2023") for row in retained_trips]
    bronze_df, silver_df = (
        layer.read(c.TRIPS.table) for layer in (lake.bronze, lake.silver)
    )
    for df in (bronze_df, silver_df, lake.gold.read(FACT_TABLE)):
        assert tuples(df, c.TRIP_ID, c.SOURCE_YEAR) == expected


def test_separate_process_reads_gold_and_cleans_up_checkpoints(
    spark, odd_dir, tmp_path
):
    lake_dir = tmp_path / "lake"
    checkpoint_dir = tmp_path / "shared"
    build_all_layers(spark, delivered(tmp_path / "old", 2023), str(lake_dir))
    gold = register_gold_tables(spark, str(lake_dir), schema="reader")
    assert tuples(dashboard.kpis(gold)) == [(81.0, 1, 81.0)]
    build_all_layers(spark, delivered(tmp_path / "new", 2021), str(lake_dir))
    gold = register_gold_tables(spark, str(lake_dir), schema="reader")
    assert tuples(dashboard.kpis(gold)) == [(33.0, 8, 4.125)]

    conf = [
        "--conf",
        f"spark.checkpoint.dir={checkpoint_dir}",
        "--conf",
        "spark.master=local[2]",
    ]
    commands = [
        ["chart", "kpis", "--lake", str(lake_dir), "--output", "kpis", *conf],
        ["query", "bronze_ingest_trips", odd_dir, "--output", "trips"],
    ]
    subprocess.run(
        [
            sys.executable,
            "-c",
            f"from perdiem.cli import main; list(map(main, {commands}))",
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": str(Path(perdiem.__file__).parents[1])},
        check=True,
        capture_output=True,
        timeout=600,
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/kpis")) == [(33.0, 8, 4.125)]
    assert not [file for file in checkpoint_dir.rglob("*") if file.is_file()]


def test_register_gold_tables_raises_when_gold_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        register_gold_tables(spark, str(tmp_path), schema="nothing")


def test_reopen_does_not_drop_persistent_managed_table(spark, monkeypatch, tmp_path):
    lake_gold = Lake(spark, str(tmp_path), schema="lasting").gold
    lake_gold.publish(FACT_TABLE, spark.range(1))
    GoldSchema(spark, schema="lasting").publish(FACT_TABLE, spark.range(3))
    monkeypatch.setattr(GoldSchema, "ends_with_session", lambda _: False)
    with pytest.raises(ValueError, match="would lose its files"):
        lake_gold.reopen([FACT_TABLE])
    assert lake_gold.read(FACT_TABLE).count() == 3

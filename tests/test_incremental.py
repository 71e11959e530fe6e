"""Tests for incremental loads, including recovery from injected failures."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.incremental.bronze_history import BronzeHistory
from perdiem.incremental.merge import merge_load
from perdiem.incremental.ranges import RANGE_ROWS_SETTING
from perdiem.incremental.trip_versions import (
    CURRENT_TABLE,
    read_current_trips,
    upsert_trips,
    build_version_history,
)
from perdiem.incremental.yearly_refresh import read_yearly_spend, refresh_changed_years
from perdiem.plans.silver import build_silver, clean
from perdiem.sources.journal import Journal
from perdiem.sources.layer import Layer
from perdiem.sources.storage import Storage
from tests.support import (
    get_data_file_mtimes,
    write_source_file,
    failing,
    make_lineage,
    payment,
    make_bronze_df,
    trip,
    tuples,
)


@pytest.fixture
def target(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "target"))


def test_append_ingests_each_file_once_and_preserves_existing_rows(spark, tmp_path):
    source = tmp_path / "source"
    history = BronzeHistory(spark, f"{tmp_path}/bronze")
    write_source_file(source, "2019/2019_Pagamento.csv", "Valor", "1,00")
    write_source_file(source, "2019/mended_Pagamento.csv", "Valor;Valor", "3,00;3,00")
    history.append_new_files(str(source), [c.PAYMENTS])
    initial_mtimes = get_data_file_mtimes(tmp_path / "bronze")

    write_source_file(source, "2020/2020_Pagamento.csv", "Valor", "1,00")
    write_source_file(
        source, "2019/mended_Pagamento.csv", "Valor;Observação", "3,00;nova"
    )
    for _ in range(2):
        history.append_new_files(str(source), [c.PAYMENTS])

    assert tuples(
        history.read(c.PAYMENTS), c.RUN_NO, c.SOURCE_PATH, c.PAID, c.REMARK
    ) == [
        (1, "2019/2019_Pagamento.csv", "1,00", None),
        (2, "2019/mended_Pagamento.csv", "3,00", "nova"),
        (2, "2020/2020_Pagamento.csv", "1,00", None),
    ]
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path / "bronze").items()
    assert [len(run["rejected"]) for run in history.journal(c.PAYMENTS).entries()] == [
        1,
        0,
        0,
    ]

    report_df = build_silver(
        spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", [c.PAYMENTS]
    )
    assert tuples(report_df) == [("pagamento", 3, 2, 1)]


def test_append_retry_after_journal_failure_creates_no_duplicates(spark, tmp_path):
    source = tmp_path / "source"
    history = BronzeHistory(spark, f"{tmp_path}/bronze")
    write_source_file(source, "2019/2019_Pagamento.csv", "Valor", "1,00")
    with failing(Journal, "record"):
        history.append_new_files(str(source), [c.PAYMENTS])
    history.append_new_files(str(source), [c.PAYMENTS])
    assert tuples(history.read(c.PAYMENTS), c.RUN_NO, c.PAID) == [(1, "1,00")]


def test_append_skips_ingested_files_after_source_dir_moves(spark, tmp_path):
    history = BronzeHistory(spark, f"{tmp_path}/bronze")
    for source in (tmp_path / "old", tmp_path / "new"):
        write_source_file(source, "2019/2019_Pagamento.csv", "Valor", "1,00")
        history.append_new_files(str(source), [c.PAYMENTS])
    assert history.read(c.PAYMENTS).count() == 1


def test_merge_inserts_only_new_rows(spark, target):
    first_batch = [
        payment("1", "1.000,00", **make_lineage(2022)),
        payment(None, "?", **make_lineage(2022)),
    ]
    second_batch = [
        payment("1", "1000,00", **make_lineage(2020)),
        payment(None, None, **make_lineage(2024)),
        payment("2", "5,00", **make_lineage(2025)),
        payment("2", "5,00", **make_lineage(2024)),
    ]
    merge_load(make_bronze_df(spark, c.PAYMENTS, *first_batch), c.PAYMENTS, target)
    initial_mtimes = get_data_file_mtimes(target.folder)
    for _ in range(2):
        merge_load(make_bronze_df(spark, c.PAYMENTS, *second_batch), c.PAYMENTS, target)

    assert tuples(target.read(c.PAYMENTS.table), c.TRIP_ID, c.PAID, c.SOURCE_YEAR) == [
        (None, None, "2021"),
        ("1", 1000.0, "2021"),
        ("2", 5.0, "2023"),
    ]
    assert initial_mtimes.items() <= get_data_file_mtimes(target.folder).items()


def test_small_merge_reads_only_affected_range_partitions(spark, configure, target):
    configure({RANGE_ROWS_SETTING: 20})
    payments = [payment(f"{n**5:019d}", "1,00") for n in range(200)]
    full_load_df = clean(make_bronze_df(spark, c.PAYMENTS, *payments[:50]), c.PAYMENTS)
    target.overwrite(c.PAYMENTS.table, full_load_df)
    for batch in (payments[40:100], payments[100:]):
        merge_load(make_bronze_df(spark, c.PAYMENTS, *batch), c.PAYMENTS, target)
    partition_dirs = sorted(
        {
            Path(file).parent
            for file in get_data_file_mtimes(target.path(c.PAYMENTS.table))
        }
    )
    assert len(partition_dirs) >= 200 / 20

    unaffected_files = {
        file: file.read_bytes()
        for folder in partition_dirs[1:-1]
        for file in folder.glob("part-*")
    }
    for file in unaffected_files:
        file.write_bytes(b"made unreadable for the test")
    batch = [payments[0], payments[-1], payment(None, "2,00"), payment("z", "3,00")]
    merge_load(make_bronze_df(spark, c.PAYMENTS, *batch), c.PAYMENTS, target)
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert tuples(target.read(c.PAYMENTS.table), c.PAID) == [(1.0,)] * 200 + [
        (2.0,),
        (3.0,),
    ]


def test_upsert_keeps_latest_row_and_rewrites_only_affected_partition(
    spark, configure, target
):
    configure({RANGE_ROWS_SETTING: 10})
    upsert_id, *other_ids = (f"{n:019d}" for n in range(60))
    upsert_trips(
        make_bronze_df(
            spark, c.TRIPS, *(trip(n, "9,00") for n in other_ids), trip(None)
        ),
        target,
    )
    initial_mtimes = get_data_file_mtimes(target.path(CURRENT_TABLE))

    newer_batch = [
        trip(upsert_id, None, **make_lineage(2023)),
        trip(upsert_id, "5,00", **make_lineage(2022)),
    ]
    for batch in (newer_batch, [trip(upsert_id, "7,00", **make_lineage(2021))]):
        upsert_trips(make_bronze_df(spark, c.TRIPS, *batch), target)

    current_df = read_current_trips(target)
    assert tuples(current_df, c.TRIP_ID, c.ALLOWANCE_COST) == [
        (upsert_id, None),
        *((n, 9.0) for n in other_ids),
    ]
    assert (
        len(initial_mtimes) > 5
        and len(initial_mtimes.items() - get_data_file_mtimes(target.folder).items())
        == 1
    )


def test_upsert_recovers_from_failed_partition_swap_without_data_loss(spark, target):
    upsert_trips(
        make_bronze_df(spark, c.TRIPS, trip("1", "1,00"), trip("2", "2,00")), target
    )
    batch_df = make_bronze_df(spark, c.TRIPS, trip("2", "5,00", **make_lineage(2023)))
    with failing(Layer, "overwrite_touched"):
        upsert_trips(batch_df, target)
    (partition_dir,) = Path(target.path(CURRENT_TABLE)).glob("*=*")
    shutil.rmtree(partition_dir)
    with pytest.raises(RuntimeError, match="half replaced"):
        read_current_trips(target)

    upsert_trips(batch_df, target)
    current_df = read_current_trips(target)
    assert tuples(current_df, c.TRIP_ID, c.ALLOWANCE_COST) == [("1", 1.0), ("2", 5.0)]


def test_revision_recovers_from_failed_move_without_data_loss_or_duplicates(
    spark, target
):
    df = target.overwrite("numbers", spark.range(0, 40, numPartitions=4))
    with failing(Storage, "move"):
        target.revise("numbers", df.filter("id % 2 = 0").repartition(4))
    moved_file, *pending_files = map(
        Path, get_data_file_mtimes(f"{target.folder}/pending")
    )
    moved_file.rename(Path(target.path("numbers"), moved_file.name))
    with pytest.raises(RuntimeError, match="half replaced"):
        target.read("numbers")

    target.finish_revision("numbers")
    assert len(pending_files) == 3
    assert tuples(target.read("numbers")) == [(n,) for n in range(0, 40, 2)]


def test_history_versions_reverted_values_but_not_consecutive_duplicates(spark):
    costs = {2020: "1,00", 2021: "1,0", 2022: "2,00", 2023: "1,00"}
    rows = [trip("1", cost, **make_lineage(year)) for year, cost in costs.items()]
    history_df = build_version_history(
        make_bronze_df(spark, c.TRIPS, *rows, trip("1", "0,50", **make_lineage(2022)))
    )
    assert tuples(
        history_df.select("version", F.year("valid_from"), F.year("valid_to"), c.VALUE)
    ) == [
        (1, 2020, 2022, 1.0),
        (2, 2022, 2023, 2.0),
        (3, 2023, None, 1.0),
    ]


def make_trips_df(spark, *trips: tuple[str, int | None]):
    rows = (
        trip(trip_id, "10,00", **{c.START: f"01/06/{year}"}) for trip_id, year in trips
    )
    return make_bronze_df(spark, c.TRIPS, *rows)


def test_refresh_rewrites_only_years_with_new_trips(spark, target):
    refresh_changed_years(
        make_trips_df(spark, ("a", 2018), ("b", 2019), ("c", None)), target
    )
    mtimes_2018 = {
        entry
        for entry in get_data_file_mtimes(target.folder).items()
        if "=2018" in entry[0]
    }

    batch_df = make_trips_df(
        spark, ("a", 2018), ("late", 2019), ("d", 2020), ("e", None)
    )
    assert refresh_changed_years(batch_df, target) == {2019, 2020, None}
    assert refresh_changed_years(batch_df, target) == set()

    assert tuples(read_yearly_spend(target), c.YEAR, c.SPEND, c.TRIP_COUNT) == [
        (None, 20.0, 2),
        (2018, 10.0, 1),
        (2019, 20.0, 2),
        (2020, 10.0, 1),
    ]
    assert len(mtimes_2018) == 2
    current_mtimes = get_data_file_mtimes(target.folder).items()
    assert {entry for entry in current_mtimes if "=2018" in entry[0]} == mtimes_2018


@pytest.mark.parametrize("step", ["overwrite_touched", "append"])
def test_refresh_completes_on_retry_after_partial_failure(spark, target, step):
    batch_df = make_trips_df(spark, ("a", 2018), ("b", 2018))
    with failing(Layer, step):
        refresh_changed_years(batch_df, target)
    assert refresh_changed_years(batch_df, target) == {2018}
    assert tuples(read_yearly_spend(target), c.YEAR, c.SPEND) == [(2018, 20.0)]

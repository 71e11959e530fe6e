"""Tests for the streaming queries, each restarted from its checkpoint between input batches."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.incremental.bronze_history import BronzeHistory
from perdiem.sources.journal import Journal
from perdiem.sources.layer import Layer
from perdiem.sources.storage import Storage
from perdiem.streaming import monitors
from perdiem.streaming.layers import stream_bronze, stream_silver
from perdiem.streaming.runner import STATE_SETTINGS, StreamConfig, read_stream
from tests.support import (
    write_source_file,
    failing,
    make_dataframe,
    make_lineage,
    payment,
    make_bronze_df,
    trip,
    tuples,
)


@pytest.fixture
def target(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "target"))


@pytest.fixture
def progress(tmp_path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a Bronze table and reads the table as a stream."""
    bronze = Layer(spark, str(tmp_path / "bronze"))

    def append_and_read_stream(entity: c.Entity, *rows: dict):
        bronze.append(entity.table, make_bronze_df(spark, entity, *rows).coalesce(1))
        return read_stream(bronze, entity.table)

    return append_and_read_stream


def test_files_reach_silver_exactly_once_despite_a_crash(
    spark, tmp_path, target, progress
):
    source = tmp_path / "source"
    bronze = Layer(spark, str(tmp_path / "bronze"))

    def run_bronze_stream() -> None:
        stream_bronze(
            spark, str(source), bronze.folder, c.PAYMENTS, progress
        ).awaitTermination()

    write_source_file(source, "2020/2020_Pagamento.csv", "Valor", "1,00")
    write_source_file(source, "2020/2020_Viagem.csv", "Valor", "9,00")
    write_source_file(source, "2020/old/2020_Pagamento.csv", "Valor", "9,00")
    run_bronze_stream()

    late_file = write_source_file(
        source, "2011/2011_a b%20_Pagamento.csv", "Observação;Valor", "x;2,00", ";1,0"
    )
    os.utime(late_file, (1e9, 1e9))
    write_source_file(source, "2011/twice_Pagamento.csv", "Valor;VALOR", "9,00;9,00")
    with failing(Journal, "record", raises=StreamingQueryException):
        run_bronze_stream()
    run_bronze_stream()

    history = BronzeHistory(spark, bronze.folder)
    assert tuples(history.read(c.PAYMENTS), c.PAID, c.REMARK, c.SOURCE_PATH) == [
        ("1,0", None, "2011/2011_a b%20_Pagamento.csv"),
        ("1,00", None, "2020/2020_Pagamento.csv"),
        ("2,00", "x", "2011/2011_a b%20_Pagamento.csv"),
    ]
    (rejected,) = history.journal(c.PAYMENTS).entries()[-1]["rejected"]
    assert rejected["path"].endswith("2011/twice_Pagamento.csv")

    bronze_stream = read_stream(bronze, c.PAYMENTS.table)
    stream_silver(
        bronze_stream, c.PAYMENTS, target, StreamConfig(f"{tmp_path}/next")
    ).awaitTermination()
    assert tuples(target.read(c.PAYMENTS.table), c.PAID, c.REMARK) == [
        (1.0, None),
        (2.0, "x"),
    ]


def test_drops_late_duplicates_and_keeps_late_new_records(
    spark, arrive, target, progress
):
    batches = [
        [payment("1", "1.000,00", **make_lineage(2015)), payment(None, "?")],
        [payment("1", "1000,00", **make_lineage(2027)), payment(None, None)],
        [payment("2", "5,00", **make_lineage(2012))],
    ]
    for rows in batches:
        stream_silver(
            arrive(c.PAYMENTS, *rows), c.PAYMENTS, target, progress
        ).awaitTermination()
    silver_df = target.read(c.PAYMENTS.table)
    assert tuples(silver_df, c.TRIP_ID, c.PAID) == [
        (None, None),
        ("1", 1000.0),
        ("2", 5.0),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_detects_duplicates_after_bronze_schema_evolution(arrive, target, progress):
    initial_stream = arrive(c.PAYMENTS, payment("1", "1,00"))
    stream_silver(initial_stream, c.PAYMENTS, target, progress).awaitTermination()

    remarks = F.explode(F.array(F.lit(None), F.lit(""), F.lit("nova")))
    evolved_stream = arrive(c.PAYMENTS, payment("1", "1,00")).withColumn(
        c.REMARK, remarks
    )
    stream_silver(evolved_stream, c.PAYMENTS, target, progress).awaitTermination()
    assert tuples(target.read(c.PAYMENTS.table), c.REMARK) == [
        (None,),
        ("",),
        ("nova",),
    ]


def test_monthly_spend_handles_late_and_duplicate_trips(arrive, target, progress):
    def process_batch(*rows: dict) -> list[tuple]:
        monitors.stream_monthly_spend(
            arrive(c.TRIPS, *rows), target, progress
        ).awaitTermination()
        return tuples(
            target.read(monitors.MONTHLY_SPEND_TABLE), c.MONTH, c.SPEND, c.TRIP_COUNT
        )

    assert process_batch(trip("1", "10,00")) == [(3, 10.0, 1)]
    with failing(Storage, "files", raises=StreamingQueryException):
        process_batch(
            trip("1", "10,0"), trip("2", "5,00"), trip("3", "1,00", **{c.START: "?"})
        )
    assert tuples(target.read(monitors.MONTHLY_SPEND_TABLE), c.SPEND) == [(10.0,)]
    assert process_batch() == [(None, 1.0, 1), (3, 15.0, 2)]


def test_fully_paid_trip_is_removed_from_open_balances(arrive, target, progress):
    def process_batch(trips: list[dict], payments: list[dict]) -> list[tuple]:
        streams = arrive(c.TRIPS, *trips), arrive(c.PAYMENTS, *payments)
        monitors.stream_balances(*streams, target, progress).awaitTermination()
        return tuples(monitors.read_open_balances(target))

    trips = [trip("1", "0,30"), trip("3", "7,00"), trip(None)]
    payments = [
        payment("1", "0,10"),
        payment("2", "?"),
        payment("3", "7,00"),
        payment(None, "1"),
    ]
    assert process_batch(trips, payments) == [("1", 0.3, 0.1), ("2", None, 0.0)]

    payments = [payment("1", "0,1"), payment("1", "0,20"), payment("3", "-2,00")]
    assert process_batch([trip("2", None), trip("1", "0,3")], payments) == [
        ("3", 7.0, 5.0)
    ]


def test_balances_use_bounded_partitions_and_survive_failed_compaction(spark, target):
    schema = f"{c.TRIP_ID} string, declared_total double, paid_total double"
    expected = {}
    for batch_id in range(20):
        rows = [(f"{batch_id:02d}", 1.0, None), ("running", 0.0, batch_id + 1.0)]
        rows += [(f"{batch_id - 5:02d}", 1.0, 1.0)] * (
            batch_id % 3 == 2 and batch_id >= 5
        )
        updates_df = make_dataframe(spark, schema, rows)
        if batch_id == 16:
            with failing(Storage, "write_line"):
                monitors.store_balances(target, updates_df, batch_id)
            assert tuples(monitors.read_open_balances(target)) == sorted(
                expected.values()
            )
            monitors.store_balances(target, updates_df, batch_id)
        monitors.store_balances(target, updates_df, batch_id)
        latest = expected | {row[0]: row for row in rows}
        expected = {trip_id: row for trip_id, row in latest.items() if row[1] != row[2]}

    balances = monitors.read_open_balances(target)
    assert tuples(balances) == sorted(expected.values())
    assert len({file.split("/")[-2] for file in balances.inputFiles()}) == 4
    assert len(target.partitions(monitors.BALANCES_TABLE, "slot")) == 16


def test_alerts_only_on_new_outlier_trips_with_a_baseline(
    spark, arrive, target, progress
):
    typical_trips = [trip(str(n), f"{100 + n % 3},00") for n in range(40)]
    zero_variance_trips = [
        trip(str(n), "0,10", **{c.AGENCY: "Iguais"}) for n in range(5)
    ]
    history = make_bronze_df(
        spark, c.TRIPS, *typical_trips, *zero_variance_trips, trip("known", "200,00")
    )

    unscored_trips = [
        trip("x", "900,00", **{c.AGENCY: agency}) for agency in ("Iguais", "Novo", None)
    ]
    batches = [
        [
            trip("dear", "900,00"),
            trip("known", "200,0"),
            trip("usual", "101,00"),
            *unscored_trips,
        ],
        [trip("dear", "900,0"), trip("cheap", "1,00")],
    ]
    for rows in batches:
        trips_stream = arrive(c.TRIPS, *rows)
        monitors.stream_outlier_alerts(
            trips_stream, history, target, progress
        ).awaitTermination()
    assert tuples(target.read(monitors.ALERTS_TABLE), c.TRIP_ID) == [
        ("cheap",),
        ("dear",),
    ]


def test_alerts_reuse_initial_baseline_after_restart(
    spark, at_scale, arrive, target, progress
):
    history = make_bronze_df(
        spark, c.TRIPS, *(trip(str(n), f"{100 + n % 3},00") for n in range(40))
    )
    for trip_id, baseline_df in (("first", history), ("second", history.limit(0))):
        trips_stream = arrive(c.TRIPS, trip(trip_id, "900,00"))
        monitors.stream_outlier_alerts(
            trips_stream, baseline_df, target, progress
        ).awaitTermination()
    assert tuples(target.read(monitors.ALERTS_TABLE), c.TRIP_ID) == [
        ("first",),
        ("second",),
    ]

    with pytest.raises(ValueError, match="threshold 3.0"):
        monitors.stream_outlier_alerts(
            trips_stream, history, target, progress, threshold=2.0
        )

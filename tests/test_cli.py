"""The commands, from delivered files to results. The files are made up for the tests."""

from __future__ import annotations

import pytest

from perdiem import schema as c
from perdiem.cli import QUERIES, main
from perdiem.incremental.trip_versions import HISTORY_TABLE, read_current_trips
from perdiem.plans import metrics
from perdiem.sources.catalog import GoldSchema
from perdiem.sources.layer import Layer
from perdiem.streaming import monitors
from tests.support import write_source_file, tuples

TRIP_HEADER = (
    "Identificador do processo de viagem;Nome do órgão superior;Período - Data de início;"
    "Período - Data de fim;Valor diárias"
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    trip_line = "1;A;10/03/2020;12/03/2020;1.000,00"
    write_source_file(
        source_dir,
        "2020/2020_Viagem.csv",
        TRIP_HEADER,
        trip_line,
        trip_line,
        "2;A;01/04/2020;;50,00",
    )
    write_source_file(
        source_dir,
        "2020/2020_Pagamento.csv",
        f"{c.TRIP_ID};Valor",
        "1;1000,00",
        "1;1.000,00",
    )
    return source_dir


@pytest.fixture(scope="module")
def bronze(spark, source, tmp_path_factory):
    bronze_dir = tmp_path_factory.mktemp("bronze")
    main(["append", str(source), str(bronze_dir)])
    return bronze_dir


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_pipeline_builds_charts_and_verify_detects_stale_metric(
    spark, run, source, tmp_path
):
    schema_args = ("--schema", "from_cli")
    run(
        "all",
        source,
        tmp_path,
        *schema_args,
        "--retries",
        "silver=1",
        "--export",
        tmp_path / "export",
    )
    assert len(list((tmp_path / "export").iterdir())) == len(metrics.METRICS)

    run("chart", "kpis", *schema_args, "--output", tmp_path / "kpis")
    assert tuples(spark.read.parquet(f"{tmp_path}/kpis")) == [(1050.0, 2, 525.0)]

    gold = GoldSchema(spark, schema="from_cli")
    gold.publish(
        metrics.YEARLY_TREND.table, gold.read(metrics.AGENCY_RANKING.table).limit(0)
    )
    with pytest.raises(SystemExit, match=": gold_evolucao_anual$"):
        run("verify", *schema_args)


def test_reports_and_quality_gate_run_on_silver(spark, run, bronze, tmp_path):
    run("silver", bronze, tmp_path / "silver")
    run(
        "query",
        "trip_cost_reconciliation",
        tmp_path / "silver",
        "--output",
        tmp_path / "report",
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert tuples(report_df, c.TRIP_ID, "status") == [
        ("1", "match"),
        ("2", "no_payment"),
    ]

    run("gate", tmp_path / "silver", tmp_path / "gate", "--output", tmp_path / "sizes")
    row_counts_df = spark.read.parquet(f"{tmp_path}/sizes")
    assert tuples(row_counts_df) == [("viagem_aprovada", 1), ("viagem_quarentena", 1)]


def test_only_model_queries_accept_year_option(spark, run, bronze, tmp_path):
    run(
        "query",
        "agency_spend_forecast",
        bronze,
        "--year",
        2021,
        "--output",
        tmp_path / "forecast",
    )
    forecasts = tuples(
        spark.read.parquet(f"{tmp_path}/forecast"), c.MONTH, "forecast_spend"
    )
    assert {month: spend for month, spend in forecasts if spend} == pytest.approx(
        {3: 1000, 4: 50}
    )
    with pytest.raises(SystemExit, match="takes no --year"):
        run("query", "route_flows", bronze, "--year", 2021)


def test_incremental_commands_update_target_tables(spark, run, bronze, tmp_path):
    target = Layer(spark, str(tmp_path))
    run("merge", c.PAYMENTS.table, bronze, tmp_path)
    for command in ("upsert", "refresh", "history", "store"):
        run(command, bronze, tmp_path)

    assert tuples(target.read(c.PAYMENTS.table), c.PAID) == [(1000.0,)]
    assert tuples(read_current_trips(target), c.TRIP_ID) == [("1",), ("2",)]
    assert tuples(target.read(metrics.SPEND_BY_AGENCY_YEAR.table), c.SPEND) == [
        (1050.0,)
    ]
    assert tuples(target.read(HISTORY_TABLE), "version") == [(1,), (1,)]
    run(
        "read-store",
        tmp_path,
        "--source-year",
        2020,
        "--agency",
        "A",
        "--output",
        tmp_path / "a",
    )
    assert spark.read.parquet(f"{tmp_path}/a").count() == 3


def test_applies_and_withdraws_delivery(spark, run, source, tmp_path):
    for command, arg, expected_trips in (("apply", source, 2), ("withdraw", 2020, 0)):
        run(command, arg, tmp_path / "lake", "--output", tmp_path / command)
        row_counts = tuples(spark.read.parquet(f"{tmp_path}/{command}"))
        assert (
            len(row_counts) == 21
            and ("gold", "gold_fato_viagem", expected_trips) in row_counts
        )


def test_gold_requires_persistent_destination(run, tmp_path):
    with pytest.raises(SystemExit, match="Name a --lake"):
        run("gold", tmp_path)


def test_streams_stop_after_processing_available_data(
    spark, run, source, bronze, tmp_path
):
    target = Layer(spark, f"{tmp_path}/target")
    payments_table = c.PAYMENTS.table
    run(
        "stream-bronze", payments_table, source, tmp_path / "bronze", tmp_path / "first"
    )
    run(
        "stream-silver",
        payments_table,
        tmp_path / "bronze",
        target.folder,
        tmp_path / "second",
    )
    run("stream-spend", bronze, target.folder, tmp_path / "third")
    assert tuples(target.read(payments_table), c.PAID) == [(1000.0,)]
    assert tuples(target.read(monitors.MONTHLY_SPEND_TABLE), c.SPEND) == [
        (50.0,),
        (1000.0,),
    ]

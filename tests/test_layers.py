"""Tests for Silver, the fact table, Gold tables, metric exports and the partitioned trip store."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.audit.routes import leg_number
from perdiem.plans import dashboard, metrics, queries
from perdiem.plans.export import export_metrics
from perdiem.plans.fact import trip_fact
from perdiem.plans.gold import FACT_TABLE, build_gold
from perdiem.plans.silver import build_silver, clean
from perdiem.plans.trip_store import read_trip_store, write_trip_store
from perdiem.sources.catalog import GoldSchema
from perdiem.sources.layer import FORMAT_SETTING, Layer
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_lineage,
    payment,
    make_bronze_df,
    trip,
    tuples,
)


def test_clean_deduplicates_parsed_records_keeping_first_delivery(spark):
    bronze_df = make_bronze_df(
        spark,
        c.PAYMENTS,
        payment("1", "1.000,00", **make_lineage(2022)),
        payment("1", "1000,0", **make_lineage(2020)),
        payment("1 ", "1000,00"),
        payment(None, "R$ 5"),
        payment(None, None),
    )
    assert tuples(clean(bronze_df, c.PAYMENTS), c.TRIP_ID, c.PAID, c.SOURCE_YEAR) == [
        (None, None, "2020"),
        ("1", 1000.0, "2019"),
        ("1 ", 1000.0, "2020"),
    ]


def test_clean_includes_extra_columns_in_dedup_key_and_null_fills_missing_columns(
    spark,
):
    bronze_df = make_bronze_df(spark, c.PAYMENTS, payment("1", "1,00")).drop(c.PAID)
    bronze_df = bronze_df.withColumn(c.REMARK, F.explode(F.lit(["a", "a", "b"])))
    assert tuples(clean(bronze_df, c.PAYMENTS), c.PAID, c.REMARK) == [
        (None, "a"),
        (None, "b"),
    ]


def test_layer_writes_date_with_mistyped_century(spark, tmp_path):
    trips_df = clean(
        make_bronze_df(spark, c.TRIPS, trip("1", **{c.START: "10/03/0202"})), c.TRIPS
    )
    stored_df = Layer(spark, str(tmp_path)).overwrite(c.TRIPS.table, trips_df)
    assert tuples(stored_df.select(F.year(c.START))) == [(202,)]


def test_layer_file_format_is_configurable(spark, configure, tmp_path):
    configure({FORMAT_SETTING: "orc"})
    bronze_df = make_bronze_df(
        spark, c.PAYMENTS, payment("1", "1,00"), payment("1", "1,0")
    )
    Layer(spark, f"{tmp_path}/bronze").overwrite(c.PAYMENTS.table, bronze_df)
    report_df = build_silver(
        spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", [c.PAYMENTS]
    )
    assert tuples(report_df) == [("pagamento", 2, 1, 1)]
    assert list(tmp_path.glob("silver/pagamento.orc/part-*.orc"))


def test_table_schema_evolves_and_loads_without_reading_data_files(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    for column in ("a", "b"):
        spark.range(1).toDF(column).write.parquet(layer.path("table"), mode="append")
    assert sorted(layer.read("table").columns) == ["a", "b"]

    layer.append("table", spark.range(1).toDF("c"))
    for file in tmp_path.rglob("part-*"):
        file.write_bytes(b"made unreadable for the test")
    assert sorted(layer.read("table").columns) == ["a", "b", "c"]


def test_main_leg_uses_lexicographic_order_unless_numeric_order_is_given(spark):
    trips_df = clean(
        make_bronze_df(spark, c.TRIPS, trip("1"), trip("2"), trip(None)), c.TRIPS
    )
    legs = [
        ("1", "2", "Beta"),
        ("1", "10", "Gama"),
        ("1", "10", "Alfa"),
        (None, "1", "Delta"),
    ]
    columns = (c.TRIP_ID, c.SEQUENCE, c.TO_CITY)
    leg_rows = [{**dict(zip(columns, leg)), c.ALLOWANCES: "0,5"} for leg in legs]
    legs_df = clean(make_bronze_df(spark, c.LEGS, *leg_rows), c.LEGS)

    output_columns = (c.TRIP_ID, c.MAIN_CITY, c.LEG_ALLOWANCES)
    default_order_rows = tuples(trip_fact(trips_df, legs_df), *output_columns)
    assert default_order_rows == [
        (None, None, None),
        ("1", "Alfa", 1.5),
        ("2", None, None),
    ]
    assert ("1", "Beta", 1.5) in tuples(
        trip_fact(trips_df, legs_df, leg_number()), *output_columns
    )


@pytest.fixture(scope="module")
def gold(spark, odd_dir, tmp_path_factory) -> GoldSchema:
    """Build the Gold tables, overwriting an existing fact table that has different columns."""
    silver_dir = str(tmp_path_factory.mktemp("silver"))
    gold = GoldSchema(spark, None, "odd_gold")
    gold.publish(FACT_TABLE, spark.range(3))
    build_silver(spark, odd_dir, silver_dir, [c.TRIPS, c.LEGS])
    build_gold(spark, silver_dir, "spark_catalog", gold.schema)
    return gold


@pytest.mark.parametrize(
    ("query", "column", "falling"),
    [
        (queries.gold_yearly_trend, c.YEAR, False),
        (queries.gold_agency_ranking, c.SPEND, True),
        (queries.gold_spend_per_traveler, metrics.PER_CAPITA, True),
        (queries.gold_zscore_outliers, "z_score", True),
    ],
)
def test_metrics_are_sorted(spark, odd_dir, query, column, falling):
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert len(values) > 3
    assert values == sorted(values, key=lambda v: (v is not None, v), reverse=falling)


def test_top_outliers_breaks_rounded_cost_ties_by_trip_id(spark):
    schema = f"{c.TRIP_ID} string, {c.AGENCY} string, {c.NAME} string, {c.YEAR} int, "
    schema += f"{c.VALUE} double, z_score double"
    rows = [
        ("b", "X", None, 2020, 900.002, 5.00002),
        ("a", "X", None, 2020, 900.001, 5.00001),
        ("c", "Y", None, 2020, 1.0, -9.0),
        ("d", "Y", None, 2020, 70.0, 4.0),
    ]
    gold = GoldSchema(spark, schema="tied_outliers")
    gold.publish(metrics.OUTLIERS.table, make_dataframe(spark, schema, rows))
    outliers_df = dashboard.top_outliers(gold, size=3)
    assert tuples(outliers_df, "position", "trip_id") == [(1, "a"), (2, "b"), (3, "d")]


def test_export_overwrites_metric_files_and_preserves_unrelated_files(gold, tmp_path):
    out_dir = tmp_path / "new" / "export"
    export_metrics(gold, str(out_dir), metrics.METRICS[:2])
    (out_dir / "notes.txt").write_text("kept")
    report = tuples(export_metrics(gold, str(out_dir)))

    assert {file.name for file in out_dir.iterdir()} == {
        "notes.txt",
        *(row[1] for row in report),
    }
    assert [row[0] for row in report] == sorted(
        metric.table for metric in metrics.METRICS
    )
    for table, file_name, row_count, column_names in report:
        exported = pq.ParquetFile(out_dir / file_name).read()
        assert_same_rows(gold.read(table), exported)
        assert (row_count, column_names) == (
            exported.num_rows,
            sorted(exported.column_names),
        )


def test_export_includes_empty_metrics(spark, empty_dir):
    counts = dict(
        tuples(queries.gold_export_files(spark, empty_dir), "table_name", "row_count")
    )
    assert counts.pop(metrics.AVERAGE_TRIP_COST.table) == 1
    assert list(counts.values()) == [0] * 11


def test_trip_store_round_trips_rows_and_prunes_partitions(spark, tmp_path):
    agencies = [None, "", "Órgão", "órgão", "Órgão ", "a/b=c%20:*", "007", "x" * 400]
    rows = [
        trip("1", **{c.AGENCY: agency, c.SOURCE_YEAR: year})
        for agency in agencies
        for year in ("2020", "2020", "0201", "")
    ]
    bronze_df = make_bronze_df(spark, c.TRIPS, *rows)
    store = Layer(spark, str(tmp_path))
    write_trip_store(
        make_bronze_df(spark, c.TRIPS, trip("replaced", **make_lineage(2012))), store
    )
    write_trip_store(bronze_df, store)
    assert tuples(read_trip_store(store)) == tuples(bronze_df)

    blank_keys_df = read_trip_store(store, years=[""], agencies=[None, ""])
    assert tuples(blank_keys_df, c.SOURCE_YEAR, c.AGENCY) == [("", None), ("", "")]

    assert read_trip_store(store, years=["1999"]).columns == bronze_df.columns
    assert read_trip_store(store, agencies=[]).isEmpty()

    for file in tmp_path.rglob("part-*"):
        if "2020" not in file.parent.parent.name:
            file.write_bytes(b"made unreadable for the test")
    single_year_df = read_trip_store(store, years=["2020"])
    assert tuples(single_year_df) == tuples(
        bronze_df.filter(F.col(c.SOURCE_YEAR) == "2020")
    )
    assert (
        tuples(read_trip_store(store, ["2020"], ["Órgão "]), c.AGENCY)
        == [("Órgão ",)] * 2
    )


@pytest.mark.parametrize(
    ("column", "value"), [(c.SOURCE_YEAR, "2020"), (c.AGENCY, "Órgão")]
)
def test_where_filter_on_trip_store_skips_non_matching_files(
    spark, tmp_path, column, value
):
    rows = [
        trip("1", **{c.AGENCY: agency, c.SOURCE_YEAR: year})
        for agency in (None, "Órgão", "órgão")
        for year in ("2020", "2021", "")
    ]
    bronze_df = make_bronze_df(spark, c.TRIPS, *rows)
    store = Layer(spark, f"{tmp_path}/store [1]")
    write_trip_store(bronze_df, store)
    for file in tmp_path.rglob("part-*"):
        if pq.read_table(file, columns=[column], partitioning=None)[
            column
        ].to_pylist() != [value]:
            file.write_bytes(b"made unreadable for the test")
    predicate = f"{column} = '{value}'"
    assert tuples(read_trip_store(store).filter(predicate)) == tuples(
        bronze_df.filter(predicate)
    )

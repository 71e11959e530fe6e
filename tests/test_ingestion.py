"""From delivered files to Bronze. All files, the damaged ones too, are made up for the tests."""

from __future__ import annotations

import io

import pytest

from perdiem import schema as c
from perdiem.audit.files import get_file_statuses, map_headers_to_columns
from perdiem.incremental.bronze_history import BronzeHistory
from perdiem.plans.bronze import IngestionResult, build_bronze, ingest
from perdiem.plans.silver import business_columns
from perdiem.sources.first_lines import first_line, read_first_lines
from perdiem.sources.layer import Layer
from perdiem.sources.line_archive import restore_files
from perdiem.sources.storage import Storage
from perdiem.streaming.layers import stream_bronze
from perdiem.streaming.runner import StreamConfig
from tests.odd_data import FILES
from tests.support import make_archive_table, write_source_file, failing, tuples

BYTE_ORDER_MARK = "\xef\xbb\xbf"


@pytest.fixture
def source(tmp_path):
    return tmp_path / "entregas [2020]"


@pytest.fixture
def load_payments(spark, source, tmp_path):
    def load() -> IngestionResult:
        return ingest(spark, str(source), str(tmp_path / "bronze"), [c.PAYMENTS])[0]

    return load


def test_maps_fields_using_each_files_header(source, load_payments):
    write_source_file(
        source, "2011/2011_Pagamento.csv", "Tipo de pagamento;Valor", "DIÁRIAS;1,00"
    )
    variant_header = "VALOR ;Observação;tipo de Pagamento"
    write_source_file(source, "2012/2012_Pagamento.csv", variant_header, "2,00;x;OUTRO")
    write_source_file(
        source, "mais/extra_Pagamento.csv", "Valor", "3,00", line_end="\r\n"
    )
    columns = (c.PAID, c.PAYMENT_TYPE, c.REMARK, c.SOURCE_PATH, c.SOURCE_YEAR)
    assert tuples(load_payments().rows, *columns) == [
        ("1,00", "DIÁRIAS", None, "2011/2011_Pagamento.csv", "2011"),
        ("2,00", "OUTRO", "x", "2012/2012_Pagamento.csv", "2012"),
        ("3,00", None, None, "mais/extra_Pagamento.csv", ""),
    ]


def test_preserves_raw_text(source, load_payments):
    long_text = "ç" * 30_000
    lines = [
        '" a;\\"b\\" "; 007 ',
        '"";',
        "",
        "short",
        "x;y;surplus",
        f'"{long_text}";null',
    ]
    write_source_file(source, "2011/2011_Pagamento.csv", "A;B", *lines)
    assert tuples(load_payments().rows, "a", "b") == [
        (None, None),
        (' a;"b" ', " 007 "),
        ("short", None),
        ("x", "y"),
        (long_text, "null"),
    ]


def test_rejects_and_reports_files_with_invalid_headers(source, load_payments, caplog):
    write_source_file(source, "2011/2011_Pagamento.csv", "Valor", "1,00")
    write_source_file(source, "2011/twice_Pagamento.csv", "Valor;Nome; VALOR", "1;2;3")
    write_source_file(source, "2011/unnamed_Pagamento.csv", "Valor;?", "1;2")
    write_source_file(source, "2011/empty_Pagamento.csv")
    result = load_payments()

    reasons = {
        path.rpartition("/")[2]: reason for path, reason in result.rejected.items()
    }
    assert reasons.keys() == {
        f"{name}_Pagamento.csv" for name in ("twice", "unnamed", "empty")
    }
    assert "'Valor' as 'valor', ' VALOR' as 'valor'" in reasons["twice_Pagamento.csv"]
    assert all(reason in caplog.text for reason in reasons.values())
    assert tuples(result.rows.drop(*c.LINEAGE_COLUMNS)) == [("1,00",)]


@pytest.mark.parametrize("way", ["batch", "append", "stream"])
def test_each_ingestion_mode_matches_file_audit(spark, source, tmp_path, way):
    bronze_dir = f"{tmp_path}/bronze"
    config = StreamConfig(f"{tmp_path}/progress")
    deliveries = [
        {
            "2011/_Pagamento.csv": ["Valor", "1,00"],
            "2011/_twice_Pagamento.csv": ["Valor;VALOR", "1;2"],
            "2011/_ano=2011_Pagamento.csv": ["Valor", "8,00"],
            "_old/2011_Pagamento.csv": ["Valor", "2,00"],
            "2012/old_Pagamento.csv/part-1.bak": ["Valor", "9,00"],
            "2012/old_Pagamento.csv/deep_Pagamento.csv": ["Valor", "9,00"],
            "2013/2013_Pagamento.csv": ["Valor;Nota", '3,00;"a\rb"', "4,00;c\rd"],
            "2014/2014_Pagamento.csv": [f"{BYTE_ORDER_MARK}Marca;Valor", "x;5,00"],
        },
        {"2015/.late_Pagamento.csv": ["Valor", "6,00", "7,00"]},
    ]
    for files in deliveries:
        restore_files(spark.createDataFrame(make_archive_table(files)), str(source))
        if way == "batch":
            ingest(spark, str(source), bronze_dir, [c.PAYMENTS])
        elif way == "append":
            BronzeHistory(spark, bronze_dir).append_new_files(str(source), [c.PAYMENTS])
        else:
            stream_bronze(
                spark, str(source), bronze_dir, c.PAYMENTS, config
            ).awaitTermination()

    archive_df = spark.createDataFrame(
        make_archive_table({**deliveries[0], **deliveries[1]})
    )
    audit_counts = tuples(
        get_file_statuses(archive_df).where("status = 'loaded'"),
        "file_path",
        "row_count",
    )
    bronze_df = Layer(spark, bronze_dir).read(c.PAYMENTS.table)
    assert (
        len(audit_counts) == 6
        and tuples(bronze_df.groupBy(c.SOURCE_PATH).count()) == audit_counts
    )
    assert set(business_columns(bronze_df)) == {
        *map_headers_to_columns(archive_df).toPandas()["column_name"]
    }
    assert tuples(bronze_df.dropna(subset="nota"), "nota") == [("a\rb",), ("c\rd",)]


def test_strips_only_trailing_carriage_return(source, load_payments):
    lines = ["a;b", '"c";"d"', "short", "e;", "", '"f\r";g\rh', "i;j;surplus"]
    write_source_file(
        source, "2011/2011_Pagamento.csv", '"A";"B"', *lines, line_end="\r\n"
    )
    expected = [
        ("a", "b"),
        ("c", "d"),
        ("e", None),
        ("f\r", "g\rh"),
        ("i", "j"),
        ("short", None),
    ]
    assert tuples(load_payments().rows, "a", "b") == expected


def test_writes_rejected_file_report_to_bronze_dir(
    spark, source, tmp_path, load_payments
):
    write_source_file(source, "2011/empty_Pagamento.csv")
    (reason,) = load_payments().rejected.values()
    report_df = spark.read.json(f"{tmp_path}/bronze/rejected")
    assert tuples(report_df) == [("2011/empty_Pagamento.csv", reason)]


def test_header_read_size_is_independent_of_file_size():
    class ReadTracker(io.BytesIO):
        def close(self) -> None:
            self.bytes_read = self.tell()

    files = [
        ReadTracker(b"Valor\n" + b"1,00\n" * num_lines)
        for num_lines in (100_000, 5_000_000)
    ]
    assert [first_line(file) for file in files] == [b"Valor"] * 2
    assert files[0].bytes_read == files[1].bytes_read < 200_000


def test_executors_and_hadoop_read_the_same_first_lines(
    spark, configure, monkeypatch, tmp_path
):
    source = tmp_path / "source"
    lines = [
        f"{BYTE_ORDER_MARK}Órgão;Valor\r",
        "",
        "x" * 100_000,
        *map(str, range(450)),
    ]
    for index, line in enumerate(lines):
        write_source_file(source, f"{index:03d} a+%20?#.csv.gz", line, "more")
    expected = [line.encode("latin-1") for line in lines]

    configure({"fs.viewfs.mounttable.store.link./in": source.as_uri()})
    viewfs_files = Storage(spark, "viewfs://store/in").files(
        "viewfs://store/in", "00[0-2]*"
    )
    assert read_first_lines(spark, viewfs_files) == expected[:3]

    monkeypatch.delattr(Storage, "first_line")
    assert (
        read_first_lines(spark, Storage(spark, str(source)).files(str(source), "*"))
        == expected
    )


def test_prefixes_source_columns_that_collide_with_lineage_columns(
    source, load_payments
):
    write_source_file(
        source,
        "2011/2011_Pagamento.csv",
        "Valor;Source path;Source year",
        "1,00;other;1999",
    )
    assert load_payments().rows.drop(c.INGESTED_AT).first().asDict() == {
        c.PAID: "1,00",
        "delivered__source_path": "other",
        "delivered__source_year": "1999",
        c.SOURCE_PATH: "2011/2011_Pagamento.csv",
        c.SOURCE_YEAR: "2011",
    }


def test_rerun_overwrites_data_and_schema(spark, source, tmp_path):
    def run() -> list[tuple]:
        return tuples(
            build_bronze(spark, str(source), str(tmp_path / "bronze"), [c.PAYMENTS])
        )

    write_source_file(source, "2011/2011_Pagamento.csv", "Antigo", "a", "b")
    assert run() == [("pagamento", 2, ["2011"], ["antigo", *sorted(c.LINEAGE_COLUMNS)])]
    write_source_file(source, "2011/2011_Pagamento.csv", "Valor", "1,00")
    assert run() == [("pagamento", 1, ["2011"], [*sorted(c.LINEAGE_COLUMNS), "valor"])]


def test_missing_source_dir_does_not_truncate_bronze(
    spark, source, tmp_path, load_payments
):
    write_source_file(source, "2011/2011_Pagamento.csv", "Valor", "1,00")
    bronze_df = load_payments().rows
    with pytest.raises(FileNotFoundError):
        build_bronze(spark, str(tmp_path / "nowhere"), str(tmp_path / "bronze"))
    assert bronze_df.count() == 1


def test_archived_files_are_restored_byte_for_byte(spark, source):
    non_newline_chars = "".join(chr(code) for code in range(256) if chr(code) != "\n")
    files = {**FILES, "2020/bytes.bin": [non_newline_chars]}
    restore_files(spark.createDataFrame(make_archive_table(files)), str(source))
    restored = {
        str(file.relative_to(source)): file.read_bytes()
        for file in source.rglob("[!.]*")
        if file.is_file()
    }
    assert restored == {
        path: "".join(f"{line or ''}\n" for line in lines).encode("latin-1")
        for path, lines in files.items()
    }


def test_large_file_is_restored_in_parts_and_ingested_as_one_file(
    spark, source, load_payments
):
    path = "2020/2020_Pagamento.csv"
    amounts = [f"{n},00" for n in range(10, 35)]
    archive_df = spark.createDataFrame(make_archive_table({path: ["Valor", *amounts]}))
    with failing(Storage, "write_line"):
        restore_files(archive_df, str(source), lines_per_part=10)
    assert not (source / path).exists()

    restore_files(archive_df, str(source), lines_per_part=10)
    assert len(list((source / path).glob("part-*"))) == 3
    assert tuples(load_payments().rows, c.PAID, c.SOURCE_PATH, c.SOURCE_YEAR) == [
        (amount, path, "2020") for amount in amounts
    ]


def test_restore_prevents_path_traversal_and_overwrites(spark, source, tmp_path):
    archive_df = spark.createDataFrame(
        make_archive_table({"../outside.csv": ["a"], "2020/a.csv": ["new"]})
    )
    existing_file = write_source_file(source, "2020/a.csv", "old")
    with pytest.raises(FileExistsError):
        restore_files(archive_df, str(source))
    assert existing_file.read_text() == "old\n"
    assert not (tmp_path / "outside.csv").exists()

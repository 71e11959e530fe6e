"""Build tables for spending audits from travel-expense source files."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from perdiem.audit.quality import (
    PASSED_TABLE,
    QUARANTINE_TABLE,
    validate_and_store_trips,
)
from perdiem.incremental.bronze_history import BronzeHistory
from perdiem.incremental.lake import Lake
from perdiem.incremental.merge import merge_load
from perdiem.incremental.trip_versions import write_version_history, upsert_trips
from perdiem.incremental.yearly_refresh import (
    in_years,
    read_yearly_spend,
    refresh_changed_years,
)
from perdiem.operators.frames import count_table_rows
from perdiem.plans import dashboard
from perdiem.plans.bronze import build_bronze
from perdiem.plans.chain import build_all_layers
from perdiem.plans.control import check_control_totals
from perdiem.plans.export import export_metrics
from perdiem.plans.fact import with_measures
from perdiem.plans.gold import build_gold, register_gold_tables
from perdiem.plans.silver import build_silver
from perdiem.plans.trip_store import read_trip_store, write_trip_store
from perdiem.reports import QUERY_MODULES, get_query_description, discover_queries
from perdiem.schema import ENTITIES, PAYMENTS, TRIPS
from perdiem.session import build_session
from perdiem.sources.catalog import DEFAULT_SCHEMA, GoldSchema
from perdiem.sources.layer import Layer
from perdiem.streaming import layers, monitors
from perdiem.streaming.runner import StreamConfig, read_stream

Job = Callable[[SparkSession, Namespace], DataFrame | None]

QUERIES = discover_queries(*QUERY_MODULES)
CHARTS = discover_queries(dashboard)
TABLES = {entity.table: entity for entity in ENTITIES}


def _run_bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the Bronze tables from all source files."""
    return build_bronze(spark, args.source, args.bronze)


def _run_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the Silver tables with typed, deduplicated Bronze rows."""
    return build_silver(spark, args.bronze, args.silver)


def _run_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the trip fact table and its twelve metrics to the catalog."""
    if not args.lake and GoldSchema(spark, args.catalog).ends_with_session():
        raise SystemExit(
            "This catalog ends with the process. Name a --lake to keep the tables in."
        )
    return build_gold(spark, args.silver, args.catalog, args.schema, args.lake)


def _get_gold_schema(spark: SparkSession, args: Namespace) -> GoldSchema:
    if args.lake:
        return register_gold_tables(spark, args.lake, args.catalog, args.schema)
    return GoldSchema(spark, args.catalog, args.schema)


def _run_pipeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Bronze, Silver and Gold in order; an interrupted run can be resumed."""
    retries = {stage: int(count) for stage, count in args.retries}
    report = build_all_layers(
        spark, args.source, args.lake, args.catalog, args.schema, retries, args.run_id
    )
    if args.export:
        export_metrics(GoldSchema(spark, args.catalog, args.schema), args.export)
    return report


def _apply_new_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new files into Bronze, Silver and Gold."""
    return Lake(spark, args.lake, args.catalog, args.schema).apply_new_files(
        args.source
    )


def _withdraw_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove one year's delivery from Bronze, Silver and Gold."""
    return Lake(spark, args.lake, args.catalog, args.schema).withdraw(args.delivery)


def _export_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each published metric as one Parquet file."""
    return export_metrics(_get_gold_schema(spark, args), args.target)


def _verify_metrics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the published metrics with the fact table and fail on any mismatch."""
    totals = check_control_totals(_get_gold_schema(spark, args))
    mismatched = [row.table_name for row in totals.collect() if not row.agrees]
    if mismatched:
        raise SystemExit(
            f"These tables do not add up to the fact: {', '.join(mismatched)}"
        )
    return totals


def _run_quality_gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the data quality rules, writing valid and quarantined trips to separate tables."""
    trips = with_measures(Layer(spark, args.silver).read(TRIPS.table))
    passed, quarantined = validate_and_store_trips(trips, Layer(spark, args.target))
    return count_table_rows({PASSED_TABLE: passed, QUARANTINE_TABLE: quarantined})


def _store(spark: SparkSession, args: Namespace) -> None:
    """Store the raw trips partitioned by source year and agency."""
    write_trip_store(
        Layer(spark, args.bronze).read(TRIPS.table), Layer(spark, args.target)
    )


def _read_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read raw trips from the trip store, pruning partitions by source year or agency."""
    return read_trip_store(Layer(spark, args.store), args.source_year, args.agency)


def _write_history(spark: SparkSession, args: Namespace) -> None:
    """Write each trip's version history with validity periods."""
    write_version_history(
        Layer(spark, args.bronze).read(TRIPS.table), Layer(spark, args.target)
    )


def _run_chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard query against the published metrics."""
    return CHARTS[args.chart](_get_gold_schema(spark, args))


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the listed queries on a Bronze or Silver folder."""
    query = QUERIES[args.query]
    if args.year is None:
        return query(spark, args.data)
    if "year" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.query} covers all years and takes no --year.")
    return query(spark, args.data, year=args.year)


def _append_bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append files that have not been loaded yet to the Bronze history."""
    history = BronzeHistory(spark, args.bronze)
    history.append_new_files(args.source)
    return history.loaded_files()


def _merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch into a Silver table, inserting only new records."""
    batch = Layer(spark, args.load).read(args.table)
    merge_load(batch, TABLES[args.table], Layer(spark, args.silver))


def _upsert_trips(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of trips, keeping one current row per trip."""
    upsert_trips(Layer(spark, args.load).read(TRIPS.table), Layer(spark, args.target))


def _refresh_yearly_spend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute spend by agency for the years changed by a batch of trips."""
    target = Layer(spark, args.target)
    changed_years = refresh_changed_years(
        Layer(spark, args.load).read(TRIPS.table), target
    )
    return read_yearly_spend(target).filter(in_years(changed_years))


def _build_progress(args: Namespace) -> StreamConfig:
    return StreamConfig(args.progress, args.every)


def _stream_bronze(spark: SparkSession, args: Namespace) -> None:
    """Append one table's files to the Bronze history as they land."""
    entity = TABLES[args.table]
    config = _build_progress(args)
    layers.stream_bronze(
        spark, args.source, args.bronze, entity, config
    ).awaitTermination()


def _stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Stream new records from a Bronze table into its Silver table."""
    raw = read_stream(Layer(spark, args.bronze), args.table)
    silver = Layer(spark, args.silver)
    layers.stream_silver(
        raw, TABLES[args.table], silver, _build_progress(args)
    ).awaitTermination()


def _stream_spend(spark: SparkSession, args: Namespace) -> None:
    """Update each agency's monthly spend as trips arrive."""
    trips = read_stream(Layer(spark, args.bronze), TRIPS.table)
    target = Layer(spark, args.target)
    monitors.stream_monthly_spend(
        trips, target, _build_progress(args)
    ).awaitTermination()


def _stream_balances(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the trip and payment streams and track trips with open balances."""
    bronze = Layer(spark, args.bronze)
    target = Layer(spark, args.target)
    trips = read_stream(bronze, TRIPS.table)
    payments = read_stream(bronze, PAYMENTS.table)
    monitors.stream_balances(
        trips, payments, target, _build_progress(args)
    ).awaitTermination()
    return monitors.read_open_balances(target)


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on incoming trips that are outliers against their agency's historical costs."""
    trips = read_stream(Layer(spark, args.bronze), TRIPS.table)
    target = Layer(spark, args.target)
    history = Layer(spark, args.history).read(TRIPS.table)
    monitors.stream_outlier_alerts(
        trips, history, target, _build_progress(args)
    ).awaitTermination()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


_KEY_VALUE_OPTIONS = {"type": _parse_key_value, "action": "append", "default": []}
_ARGUMENTS = {
    "source": {"help": "folder with the delivered files, one subfolder per year"},
    "lake": {
        "help": "folder of the Bronze, Silver and Gold layers and the run journal"
    },
    "delivery": {"help": "the source year of the delivery"},
    "store": {"help": "folder that 'store' wrote to"},
    "bronze": {"help": "folder of the Bronze tables"},
    "silver": {"help": "folder of the Silver tables"},
    "data": {"help": "folder of Bronze or Silver tables"},
    "load": {"help": "Bronze folder with the new rows"},
    "history": {"help": "Bronze folder with the trips that set the norms"},
    "target": {"help": "folder to write to"},
    "progress": {"help": "folder in which the stream saves its progress"},
    "table": {"choices": TABLES},
    "chart": {"choices": CHARTS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "a name shown by 'list'"},
    "--lake": {
        "help": "lake that holds the Gold files (default: the catalog manages them)"
    },
    "--source-year": {
        "action": "append",
        "help": "a source year to read (default: all)",
    },
    "--agency": {"action": "append", "help": "an agency to read (default: all)"},
    "--catalog": {"help": "catalog of the Gold tables (default: the current one)"},
    "--schema": {
        "default": DEFAULT_SCHEMA,
        "help": "their schema (default: %(default)s)",
    },
    "--retries": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "STAGE=N",
        "help": "further attempts allowed to a stage",
    },
    "--run-id": {"help": "name of the run; that of a stopped run resumes it"},
    "--export": {"metavar": "FOLDER", "help": "also export the metrics to this folder"},
    "--year": {
        "type": int,
        "help": "the first year that a model judges, or the one to forecast",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '5 minutes'",
    },
    "--conf": {**_KEY_VALUE_OPTIONS, "metavar": "KEY=VALUE", "help": "a Spark setting"},
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result as Parquet to this new folder",
    },
    "--show": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "rows to print otherwise",
    },
}

_CATALOG_ARGS = ("--catalog", "--schema")
_STREAM_ARGS = ("progress", "--every")
_OUTPUT_ARGS = ("--output", "--show")
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {
    "all": (
        _run_pipeline,
        (
            "source",
            "lake",
            *_CATALOG_ARGS,
            "--retries",
            "--run-id",
            "--export",
            *_OUTPUT_ARGS,
        ),
    ),
    "apply": (_apply_new_files, ("source", "lake", *_CATALOG_ARGS, *_OUTPUT_ARGS)),
    "withdraw": (
        _withdraw_delivery,
        ("delivery", "lake", *_CATALOG_ARGS, *_OUTPUT_ARGS),
    ),
    "bronze": (_run_bronze, ("source", "bronze", *_OUTPUT_ARGS)),
    "silver": (_run_silver, ("bronze", "silver", *_OUTPUT_ARGS)),
    "gold": (_run_gold, ("silver", "--lake", *_CATALOG_ARGS, *_OUTPUT_ARGS)),
    "export": (_export_metrics, ("target", "--lake", *_CATALOG_ARGS, *_OUTPUT_ARGS)),
    "verify": (_verify_metrics, ("--lake", *_CATALOG_ARGS, *_OUTPUT_ARGS)),
    "gate": (_run_quality_gate, ("silver", "target", *_OUTPUT_ARGS)),
    "store": (_store, ("bronze", "target")),
    "read-store": (_read_store, ("store", "--source-year", "--agency", *_OUTPUT_ARGS)),
    "history": (_write_history, ("bronze", "target")),
    "chart": (_run_chart, ("chart", "--lake", *_CATALOG_ARGS, *_OUTPUT_ARGS)),
    "query": (_run_query, ("query", "data", "--year", *_OUTPUT_ARGS)),
    "append": (_append_bronze, ("source", "bronze", *_OUTPUT_ARGS)),
    "merge": (_merge_silver, ("table", "load", "silver")),
    "upsert": (_upsert_trips, ("load", "target")),
    "refresh": (_refresh_yearly_spend, ("load", "target", *_OUTPUT_ARGS)),
    "stream-bronze": (_stream_bronze, ("table", "source", "bronze", *_STREAM_ARGS)),
    "stream-silver": (_stream_silver, ("table", "bronze", "silver", *_STREAM_ARGS)),
    "stream-spend": (_stream_spend, ("bronze", "target", *_STREAM_ARGS)),
    "stream-balances": (
        _stream_balances,
        ("bronze", "target", *_STREAM_ARGS, *_OUTPUT_ARGS),
    ),
    "stream-alerts": (_stream_alerts, ("bronze", "history", "target", *_STREAM_ARGS)),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="perdiem", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries and what each is for.")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        width = max(map(len, QUERIES))
        for name, query in QUERIES.items():
            print(f"{name:{width}}  {get_query_description(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.job(build_session(dict(args.conf)), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)

"""Streaming spend totals, balances and outlier alerts over raw trips and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perdiem import schema as c
from perdiem.functions.money import zero_if_null, round_cents
from perdiem.operators.dedup import RECORD_KEY, max_row_per_key
from perdiem.operators.frames import union_all
from perdiem.operators.zscore import filter_by_z_score, compute_group_stats
from perdiem.plans.fact import with_measures
from perdiem.plans.metrics import OUTLIER_COLUMNS, Z_THRESHOLD, spend_by
from perdiem.sources.journal import Journal
from perdiem.sources.layer import Layer
from perdiem.streaming.layers import deduplicate_stream, to_keyed_records
from perdiem.streaming.runner import StreamConfig, append_stream
from perdiem.workspace import truncate_lineage

MONTHLY_SPEND_TABLE = "gasto_mensal"
BALANCES_TABLE = "saldo_viagem"
ALERTS_TABLE = "alerta_outlier"

_GROUP_STATS_TABLE = "norms"
_KNOWN_OUTLIERS_TABLE = "known_outliers"
_BATCH_ID = "batch_id"
_SLOT = "slot"
_LAST_BATCH_FILE = "_last_batch.json"
_BATCHES_PER_COMPACTION = 8


def _keyed_trips(raw_trips: DataFrame, *columns: str) -> DataFrame:
    return with_measures(to_keyed_records(raw_trips, c.TRIPS)).select(
        RECORD_KEY, *columns
    )


def stream_monthly_spend(
    raw_trips: DataFrame, target: Layer, config: StreamConfig
) -> StreamingQuery:
    """Maintain monthly spend per agency from deduplicated trips.

    Late trips count toward the month they occurred in. The table has only one row per agency and
    month, so every batch atomically overwrites it in full.
    """
    trips = deduplicate_stream(
        _keyed_trips(raw_trips, c.AGENCY, c.YEAR, c.MONTH, c.VALUE)
    )
    totals = spend_by(trips, c.AGENCY, c.YEAR, c.MONTH)

    def write_totals(batch_df: DataFrame, _batch_id: int) -> None:
        target.overwrite_at_once(MONTHLY_SPEND_TABLE, batch_df)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_totals)
    return config.start(target.spark, writer)


def stream_balances(
    raw_trips: DataFrame, raw_payments: DataFrame, target: Layer, config: StreamConfig
) -> StreamingQuery:
    """Maintain declared and paid totals per trip ID, regardless of arrival order.

    The streams are unioned rather than joined, so the aggregation state is two running totals per
    ID, regardless of its row count.
    """
    payments = to_keyed_records(raw_payments, c.PAYMENTS)
    streams = [
        _keyed_trips(raw_trips, c.TRIP_ID, c.VALUE).withColumnRenamed(
            c.VALUE, "declared_total"
        ),
        payments.select(
            RECORD_KEY, c.TRIP_ID, zero_if_null(c.PAID).alias("paid_total")
        ),
    ]
    entries = deduplicate_stream(union_all(streams).dropna(subset=c.TRIP_ID))
    balances = entries.groupBy(c.TRIP_ID).agg(
        *(
            round_cents(F.sum(column)).alias(column)
            for column in ("declared_total", "paid_total")
        )
    )
    writer = balances.writeStream.outputMode("update").foreachBatch(
        partial(store_balances, target)
    )
    return config.start(target.spark, writer)


def store_balances(target: Layer, changed: DataFrame, batch_id: int) -> None:
    """Write a batch's changed balances, compacting to all open balances every eighth batch.

    Batches rotate through sixteen partitions, so none overwrites data that it or a reader still
    needs. A batch is committed once its ID is recorded, and replaying it is idempotent.
    """
    df = changed.withColumn(_BATCH_ID, F.lit(batch_id).cast("long"))
    if batch_id and batch_id % _BATCHES_PER_COMPACTION == 0:
        df = _filter_open_balances(
            _read_balances_up_to(target, batch_id - 1).unionByName(df)
        )
    target.overwrite_partition(BALANCES_TABLE, df, _SLOT, _slot_for_batch(batch_id))
    target.storage.write_line(
        f"{target.path(BALANCES_TABLE)}/{_LAST_BATCH_FILE}", str(batch_id)
    )


def read_open_balances(target: Layer) -> DataFrame:
    """Return the latest balance of each trip whose totals differ or that has only one total."""
    batch_id = int(
        target.storage.first_line(f"{target.path(BALANCES_TABLE)}/{_LAST_BATCH_FILE}")
    )
    return _filter_open_balances(_read_balances_up_to(target, batch_id)).drop(_BATCH_ID)


def _slot_for_batch(batch_id: int) -> int:
    return batch_id % (2 * _BATCHES_PER_COMPACTION)


def _read_balances_up_to(target: Layer, batch_id: int) -> DataFrame:
    batch_ids = range(batch_id - batch_id % _BATCHES_PER_COMPACTION, batch_id + 1)
    return target.read_partitions(
        BALANCES_TABLE, _SLOT, map(_slot_for_batch, batch_ids)
    )


def _filter_open_balances(balances: DataFrame) -> DataFrame:
    latest_balances = max_row_per_key(balances, [c.TRIP_ID], first=[_BATCH_ID])
    return latest_balances.filter(
        ~F.col("declared_total").eqNullSafe(F.col("paid_total"))
    )


def stream_outlier_alerts(
    raw_trips: DataFrame,
    raw_history: DataFrame,
    target: Layer,
    config: StreamConfig,
    threshold: float = Z_THRESHOLD,
) -> StreamingQuery:
    """Append one alert per new trip whose cost is a z-score outlier against its agency's history.

    Trips are scored before deduplication, so state holds only the few outliers, and these only
    need to be checked for duplicates against the historical outliers.
    """
    stats, known_outliers = _get_or_create_baseline(
        raw_history, f"{config.checkpoint_dir}/baseline", threshold
    )
    trips = _keyed_trips(raw_trips, *OUTLIER_COLUMNS)
    outliers = filter_by_z_score(
        trips, stats, c.AGENCY, c.VALUE, threshold, key_census=raw_history
    )
    alerts = (
        deduplicate_stream(outliers)
        .join(known_outliers, RECORD_KEY, "left_anti")
        .drop(RECORD_KEY)
    )
    return append_stream(alerts, target, ALERTS_TABLE, config)


def _get_or_create_baseline(
    raw_history: DataFrame, baseline_dir: str, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the historical per-agency statistics and outlier keys, persisted on the first run.

    Reusing them on restart avoids reprocessing the history and scores replayed batches identically.
    """
    spark = raw_history.sparkSession
    layer = Layer(spark, baseline_dir)
    journal = Journal(spark, baseline_dir)
    settings = {"threshold": threshold}
    saved_settings = journal.entries()
    if not saved_settings:
        history = truncate_lineage(
            _keyed_trips(raw_history, c.AGENCY, c.VALUE).distinct()
        )
        stats = layer.overwrite(
            _GROUP_STATS_TABLE, compute_group_stats(history, c.AGENCY, c.VALUE)
        )
        outliers = filter_by_z_score(history, stats, c.AGENCY, c.VALUE, threshold)
        layer.overwrite(_KNOWN_OUTLIERS_TABLE, outliers.select(RECORD_KEY))
        journal.record(1, settings)
    elif saved_settings != [settings]:
        raise ValueError(
            f"This stream began with the threshold {saved_settings[0]['threshold']}."
        )
    return layer.read(_GROUP_STATS_TABLE), layer.read(_KNOWN_OUTLIERS_TABLE)

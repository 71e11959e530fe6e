"""Helpers for reading streams and starting streaming queries."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from perdiem.sources.layer import Layer, get_table_format

# Defaults applied unless set on the session: RocksDB state store with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"5 minutes"``, the query processes available data and stops.
    """

    checkpoint_dir: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint_dir
        )
        # A query copies the session config on start, so the defaults can be unset afterwards.
        with _start_lock:
            unset_keys = [
                key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    spark.conf.set(key, STATE_SETTINGS[key])
                return writer.start()
            finally:
                for key in unset_keys:
                    spark.conf.unset(key)


def read_stream(
    layer: Layer,
    table: str,
    schema: StructType | None = None,
    bytes_per_batch: int = 2**38,
) -> DataFrame:
    """Read an append-only table as a stream, using its current schema by default.

    A backlog is processed in batches of ``bytes_per_batch``, so a failure replays only one batch.
    """
    reader = layer.spark.readStream.format(get_table_format(layer.spark))
    reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.schema(schema or layer.read(table).schema).load(layer.path(table))


def append_stream(
    df: DataFrame, layer: Layer, table: str, config: StreamConfig
) -> StreamingQuery:
    """Append a stream to a table. The sink's commit log exposes each batch exactly once."""
    layer.widen(table, df.schema)
    writer = df.writeStream.format(get_table_format(layer.spark)).option(
        "path", layer.path(table)
    )
    return config.start(layer.spark, writer)

"""Streaming ingestion into the Bronze and Silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perdiem.incremental.bronze_history import BronzeHistory
from perdiem.operators.dedup import (
    RECORD_KEY,
    deduplicate_within_batches,
    with_record_key,
)
from perdiem.plans.silver import business_columns, cast_columns
from perdiem.schema import RUN_NO, Entity
from perdiem.sources.deliveries import (
    filter_source_paths,
    source_file_glob,
    list_hidden_files,
    relative_path,
)
from perdiem.sources.layer import Layer
from perdiem.sources.storage import Storage, literal_path
from perdiem.streaming.runner import StreamConfig, append_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    entity: Entity,
    config: StreamConfig,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Ingest an entity's new files into its Bronze history, with one run per micro-batch.

    The stream only discovers paths and reads no content. Each batch's files are then scanned in
    parallel using their own headers, and a replayed batch overwrites its own run. The stream must
    be the only writer of the entity's table, and its checkpoint must be kept as long as the table.

    Spark's file source ignores names starting with '_' or '.'. A heartbeat row forces a batch on
    every trigger, which checks for such hidden files that no earlier run has processed.
    """
    history = BronzeHistory(spark, bronze_dir)
    storage = Storage(spark, source_dir)
    history.create_if_missing(entity)

    def find_new_hidden_files(run_no: int) -> list[str]:
        hidden_paths = list_hidden_files(storage, source_dir, entity)
        processed_paths = set()
        for run in history.journal(entity).entries() if hidden_paths else []:
            if run[RUN_NO] < run_no:
                processed_paths.update(
                    run["loaded"], (file["path"] for file in run["rejected"])
                )
        return [
            path
            for path in hidden_paths
            if relative_path(path, entity) not in processed_paths
        ]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_paths = [path for (path,) in batch_df.collect() if path]
        run_no = batch_id + 1
        if paths := filter_source_paths(
            storage, source_dir, entity, batch_paths
        ) + find_new_hidden_files(run_no):
            history.load(entity, paths, run_no)

    heartbeat = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    new_paths = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        # The default maxFileAge would skip late-arriving files with an old modification time.
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .option("recursiveFileLookup", True)
        .load(f"{literal_path(source_dir)}/{source_file_glob(entity)}")
        .select("path")
        .union(heartbeat.load().select(F.lit("")))
    )
    return config.start(spark, new_paths.writeStream.foreachBatch(load_batch))


def to_keyed_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast raw columns and add the compact record key used for stateful deduplication."""
    typed_df = cast_columns(raw_df, entity)
    extra_columns = [
        name for name in business_columns(typed_df) if name not in entity.columns
    ]
    return with_record_key(typed_df, list(entity.columns), optional=extra_columns)


def deduplicate_stream(keyed_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each record key, no matter how late its duplicates arrive."""
    return deduplicate_within_batches(keyed_df).dropDuplicates([RECORD_KEY])


def stream_silver(
    raw_df: DataFrame, entity: Entity, silver: Layer, config: StreamConfig
) -> StreamingQuery:
    """Cast and deduplicate a raw stream, then append it to the entity's Silver table."""
    records = deduplicate_stream(to_keyed_records(raw_df, entity)).drop(RECORD_KEY)
    return append_stream(records, silver, entity.table, config)

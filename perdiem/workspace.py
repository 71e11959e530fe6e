"""Shared storage for intermediate data that survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from perdiem.sources.storage import Storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    Local mode falls back to a temporary directory. On a cluster the setting is required, because
    a local temporary directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="perdiem-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


class ScratchDirectory:
    """A temporary directory under the checkpoint directory, deleted on release or application exit.

    When used as a context manager, it is released at the end of the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        checkpoint_dir = get_checkpoint_dir(spark)
        self.folder, self.release = Storage(spark, checkpoint_dir).scratch_folder(
            checkpoint_dir
        )

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def store(
        self, df: DataFrame, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Materialize ``df`` as a Parquet table and read it back.

        Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size
        statistics. A checkpoint keeps its plan's size estimate, which iterative joins multiply
        until query planning stalls.
        """
        path = f"{self.folder}/rows-{uuid.uuid4().hex}"
        df.write.options(**(options or {})).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new scratch directory that is deleted on application exit."""
    return f"{ScratchDirectory(spark).folder}/{label}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch directory kept until application exit, and read it back."""
    return ScratchDirectory(df.sparkSession).store(df)

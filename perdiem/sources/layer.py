"""Read and write path-based tables in a data lake layer."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from perdiem.sources.storage import Storage, for_each_file, literal_path

FORMAT_SETTING = "spark.perdiem.tableFormat"

# Internal partition column for tables partitioned by ID range. Not part of the record schema.
RANGE_COLUMN = "_ids_from"

_SCHEMA_FILE = "_schema.json"
_PENDING = "pending"


def get_table_format(spark: SparkSession) -> str:
    """Return the configured table format, defaulting to Parquet."""
    return spark.conf.get(FORMAT_SETTING, "parquet")


@dataclass(frozen=True)
class Layer:
    """A directory that stores each table as a file or subdirectory named ``<name>.<format>``.

    Every write saves the schema alongside the data, so reads need not open every file to infer it.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def storage(self) -> Storage:
        return Storage(self.spark, self.folder)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.{get_table_format(self.spark)}"

    def exists(self, table: str) -> bool:
        return self.storage.exists(self.path(table))

    def recorded_schema(self, table: str) -> StructType | None:
        """Return the table's saved schema, or None if it has none (e.g. written externally)."""
        if not self.storage.is_folder(self.path(table)):
            return None
        schema_json = self.storage.read_json(f"{self.path(table)}/{_SCHEMA_FILE}")
        return schema_json and StructType.fromJson(schema_json)

    def partitions(self, table: str, column: str) -> list[str]:
        """Return a partition column's values as sorted strings, taken from the directory names."""
        partition_dirs = self.storage.folders(self.path(table), f"{column}=*")
        return [partition_dir.rpartition("=")[2] for partition_dir in partition_dirs]

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table with ``schema``, falling back to its saved or merged schema."""
        if self._unfinished(table):
            raise RuntimeError(
                f"{self.path(table)} is half replaced. Repeat the job that stopped."
            )
        return self._load(table, schema).drop(RANGE_COLUMN)

    def read_partitions(
        self, table: str, column: str, values: Iterable[int | str]
    ) -> DataFrame:
        """Read the given partitions, omitting ``column``. No others are listed or scanned."""
        paths = [
            f"{literal_path(self.path(table))}/{column}={value}" for value in values
        ]
        return self.spark.read.load(
            paths, get_table_format(self.spark), self.recorded_schema(table)
        )

    def read_like(self, table: str, df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``df``'s schema if not yet written."""
        schema = self._schema(table)
        return self.read(table, schema) if schema else df.limit(0)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, then read it back."""
        self.overwrite_all(table, df, partition_by=())
        return self._load(table, df.schema)

    def overwrite_all(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite the entire table, including partitions that are absent from ``df``."""
        self._write_all(table, df, partition_by)
        if self._unfinished(table):
            self._note(table, None)

    def overwrite_at_once(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a small single-file table, so readers never find it missing."""
        data_file = f"{self.path(table)}/part-00000.{get_table_format(self.spark)}"
        self.storage.publish(
            self._writer(df.repartition(1), ()), data_file, self.folder
        )
        self._record(table, df.schema)

    def overwrite_partition(
        self, table: str, df: DataFrame, column: str, value: int | str
    ) -> None:
        """Overwrite the ``column=value`` partition with ``df``, without a shuffle."""
        self.widen(table, df.schema)
        self._writer(df, ()).save(
            f"{self.path(table)}/{column}={value}", mode="overwrite"
        )

    def overwrite_touched(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.widen(table, df.schema)
        writer = self._writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(table), mode="overwrite")

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self.widen(table, df.schema)
        self._writer(df, partition_by).save(self.path(table), mode="append")

    def widen(self, table: str, schema: StructType) -> None:
        """Evolve the table's saved schema by adding any new columns before a write."""
        current_schema = self._schema(table) or StructType()
        new_fields = [
            field for field in schema if field.name not in current_schema.names
        ]
        self._record(table, StructType([*current_schema, *new_fields]))

    def revise(
        self,
        table: str,
        df: DataFrame,
        column: str | None = None,
        values: Sequence[str] = (),
    ) -> None:
        """Overwrite a table with a DataFrame derived from it, without data loss on failure.

        The table is partitioned by ``column``, if given. With ``values``, only those partitions
        and the ones present in ``df`` are replaced. The data is staged before the table is
        modified, so :meth:`finish_revision` can recover from the staged copy after a failure.
        """
        if not self.exists(table):
            self.overwrite_all(table, df, [column] if column else [])
            return
        self.overwrite(f"{_PENDING}/{table}", df)
        self._note(table, {"column": column, "values": list(values)})
        self.finish_revision(table)

    def finish_revision(self, table: str) -> None:
        """Commit the table's pending or interrupted revision, if any."""
        if not (revision := self._unfinished(table)):
            return
        staging_table = f"{_PENDING}/{table}"
        column = revision["column"]
        schema = None if column else self.recorded_schema(staging_table)
        df = self.spark.read.load(
            self.path(staging_table), get_table_format(self.spark), schema
        )
        if revision["values"]:
            self.overwrite_touched(table, df, [column])
            written_values = {
                str(value) for (value,) in df.select(column).distinct().collect()
            }
            for value in set(revision["values"]) - written_values:
                self.overwrite_partition(table, df.drop(column).limit(0), column, value)
            self._note(table, None)
        elif column:
            self.overwrite_all(table, df, [column])
        else:
            self._move_in(table, df, revision)
        self.overwrite(staging_table, self.spark.range(0))

    def _move_in(self, table: str, df: DataFrame, revision: dict) -> None:
        """Truncate a table and move its staged files in, to avoid writing the data twice.

        The file list is saved in the revision before any move, so a retry does not truncate again.
        """
        source = self.path(f"{_PENDING}/{table}")
        target = self.path(table)
        if "files" not in revision:
            self._write_all(table, df.limit(0), ())
            paths = [
                *self.storage.files(target, "part-*"),
                *self.storage.files(source, "part-*"),
            ]
            revision = {
                **revision,
                "files": [path.rpartition("/")[2] for path in paths],
            }
            self._note(table, revision)

        def move_if_missing(name: str) -> None:
            if not self.storage.exists(f"{target}/{name}"):
                self.storage.move(f"{source}/{name}", f"{target}/{name}")

        for_each_file(move_if_missing, revision["files"])
        self.spark.catalog.refreshByPath(target)
        self._note(table, None)

    def _write_all(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        self._writer(df, partition_by).options(
            overwriteSchema=True, partitionOverwriteMode="static"
        ).save(self.path(table), mode="overwrite")
        self._record(table, df.schema)

    def _unfinished(self, table: str) -> dict | None:
        return self.storage.read_json(f"{self.folder}/{_PENDING}/{table}.json")

    def _note(self, table: str, revision: dict | None) -> None:
        self.storage.write_line(
            f"{self.folder}/{_PENDING}/{table}.json", json.dumps(revision)
        )

    def _record(self, table: str, schema: StructType) -> None:
        fields = StructType([field for field in schema if field.name != RANGE_COLUMN])
        self.storage.write_line(
            f"{self.path(table)}/{_SCHEMA_FILE}", fields.toNullable().json()
        )

    def _schema(self, table: str) -> StructType | None:
        if not self.exists(table):
            return None
        try:
            return self.recorded_schema(table) or self._load(table).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _load(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.format(get_table_format(self.spark))
        schema = schema or self.recorded_schema(table)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        return reader.load(self.path(table))

    def _writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        if not partition_by:
            return df.write.format(get_table_format(self.spark))
        # Rebalance so small partitions get a single file and large ones are split across tasks.
        balanced_df = df.hint("rebalance", *partition_by)
        return balanced_df.write.format(get_table_format(self.spark)).partitionBy(
            *partition_by
        )

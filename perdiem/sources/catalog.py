"""Publish and read Gold layer tables through the catalog."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perdiem.sources.layer import RANGE_COLUMN, Layer, get_table_format
from perdiem.workspace import new_scratch_path

DEFAULT_SCHEMA = "travel_spend"
TABLE_PREFIX = "gold_"


def _quote_identifier(*parts: str | None) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts if part)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class GoldSchema:
    """The schema containing the ``gold_<name>`` tables, in the current catalog by default.

    Without a ``layer``, they are managed tables. With one, they are external tables in its
    directory, which a later process can register with :meth:`reopen` even in an empty catalog.
    """

    spark: SparkSession
    catalog: str | None = None
    schema: str = DEFAULT_SCHEMA
    layer: Layer | None = None

    def table_name(self, table: str) -> str:
        return TABLE_PREFIX + table

    def full_name(self, table: str) -> str:
        return _quote_identifier(self.catalog, self.schema, self.table_name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the stored table."""
        if self.layer:
            self.layer.overwrite_all(self.table_name(table), df, partition_by=())
            self.reopen([table])
        else:
            self._create_if_missing()
            writer = df.write.format(get_table_format(self.spark)).option(
                "overwriteSchema", True
            )
            writer.saveAsTable(self.full_name(table), mode="overwrite")
        return self.read(table)

    def reopen(self, tables: Iterable[str]) -> None:
        """Register the layer's current files as catalog tables, without reading or moving rows."""
        self._create_if_missing()
        for table in tables:
            full_name = self.full_name(table)
            table_name = self.table_name(table)
            if not (table_schema := self.layer.recorded_schema(table_name)):
                raise FileNotFoundError(
                    f"There is no finished table {self.layer.path(table_name)}."
                )
            location = _quote_literal(
                self.layer.storage.full_path(self.layer.path(table_name))
            )
            table_ddl = f"({table_schema.toDDL()}) USING {get_table_format(self.spark)} LOCATION {location}"
            self._forget(full_name)
            if not self.layer.partitions(table_name, RANGE_COLUMN):
                self.spark.sql(f"CREATE TABLE {full_name} {table_ddl}")
                continue
            # Expose a range-partitioned table through a view that hides the partition column.
            base_table = _quote_identifier(
                self.catalog, self.schema, f"ranges_of_{table_name}"
            )
            self._forget(base_table)
            self.spark.sql(
                f"CREATE TABLE {base_table} {table_ddl} PARTITIONED BY ({RANGE_COLUMN} string)"
            )
            self.spark.catalog.recoverPartitions(base_table)
            self.spark.sql(
                f"CREATE VIEW {full_name} AS SELECT * EXCEPT ({RANGE_COLUMN}) FROM {base_table}"
            )

    def ends_with_session(self) -> bool:
        """Return whether the catalog is in-memory, so its metadata is lost on process exit."""
        is_builtin = (
            self.catalog or self.spark.catalog.currentCatalog()
        ) == "spark_catalog"
        return (
            is_builtin
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )

    def _forget(self, full_name: str) -> None:
        if not self.spark.catalog.tableExists(full_name):
            return
        table_type = self.spark.catalog.getTable(full_name).tableType
        if table_type == "MANAGED" and not self.ends_with_session():
            raise ValueError(
                f"{full_name} would lose its files. Choose another schema for the lake."
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {full_name}"
        )

    def _create_if_missing(self) -> None:
        schema_name = _quote_identifier(self.catalog, self.schema)
        if not self.spark.catalog.databaseExists(schema_name):
            # An in-memory catalog leaves orphaned managed files that would block later sessions.
            scratch_path = self.ends_with_session() and new_scratch_path(
                self.spark, "catalog"
            )
            location_clause = (
                f" LOCATION {_quote_literal(scratch_path)}" if scratch_path else ""
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema_name}{location_clause}"
            )

"""Insert-only merge of a raw load into a Silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from perdiem.incremental.ranges import RangePartitionedTable
from perdiem.operators.dedup import find_new_records
from perdiem.plans.silver import clean, cast_columns
from perdiem.schema import LINEAGE_COLUMNS, Entity
from perdiem.sources.layer import Layer
from perdiem.workspace import ScratchDirectory


def merge_load(raw_df: DataFrame, entity: Entity, silver: Layer) -> None:
    """Append records that are not yet in the table, leaving existing rows unchanged.

    Duplicates share a trip id, so only the range partitions affected by the load are read.
    """
    table = RangePartitionedTable(silver, entity.table)
    new_df = find_new_records(
        clean(raw_df, entity),
        table.near(cast_columns(raw_df, entity)),
        ignore=LINEAGE_COLUMNS,
    )
    with ScratchDirectory(silver.spark) as scratch:
        table.add(scratch.store(new_df))

"""Raw trips partitioned by source year and agency, allowing partition pruning on either.

These values do not round-trip through directory names: Spark reads '' back as null and '2011' as
a number, and file systems restrict length, case and accents. The values therefore stay in the
data files, and the table is partitioned by keys derived from them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.schema import AGENCY, SOURCE_YEAR, TRIP_ID
from perdiem.sources.layer import Layer, get_table_format
from perdiem.sources.storage import literal_path

STORE_TABLE = "viagem_por_ano_orgao"

_YEAR_PATTERN = "^[0-9]{0,4}"


def write_trip_store(raw_trips_df: DataFrame, layer: Layer) -> None:
    """Overwrite the store with the given rows, including duplicates and lineage columns."""
    partition_keys = _partition_keys()
    layer.overwrite_all(
        STORE_TABLE,
        raw_trips_df.withColumns(partition_keys),
        partition_by=list(partition_keys),
    )


def _partition_keys() -> dict[str, Column]:
    return {
        "year_key": F.concat(
            F.lit("y"), F.regexp_extract(SOURCE_YEAR, _YEAR_PATTERN, 0)
        ),
        "agency_key": F.coalesce(F.crc32(AGENCY), F.lit(-1)),
    }


def _year_partition_dir(year: str) -> str:
    return f"year_key=y{re.match(_YEAR_PATTERN, year)[0]}"


def _agency_partition_dir(agency: str | None) -> str:
    return f"agency_key={-1 if agency is None else zlib.crc32(agency.encode())}"


def _partition_glob(
    to_partition_dir: Callable[..., str], values: Sequence[str | None] | None
) -> str:
    return (
        "*" if values is None else "{" + ",".join(map(to_partition_dir, values)) + "}"
    )


def read_trip_store(
    layer: Layer,
    years: Sequence[str] | None = None,
    agencies: Sequence[str | None] | None = None,
) -> DataFrame:
    """Read all trips, or list and scan only the partitions of the given source years or agencies.

    Downstream filters on a single year or agency, including in SQL, also prune partitions.
    """
    pattern = f"{_partition_glob(_year_partition_dir, years)}/{_partition_glob(_agency_partition_dir, agencies)}"
    partition_dirs = list(
        map(literal_path, layer.storage.folders(layer.path(STORE_TABLE), pattern))
    )
    schema = layer.recorded_schema(STORE_TABLE)
    base_path = layer.path(STORE_TABLE)
    df = layer.spark.read.load(
        partition_dirs, get_table_format(layer.spark), schema, basePath=base_path
    )

    # Always true, but lets Catalyst infer partition filters from filters on the source columns.
    for name, key_expr in _partition_keys().items():
        df = df.filter(F.col(name).eqNullSafe(key_expr)).drop(name)

    # Different values can map to the same partition key, so also filter on the exact values.
    for column, values in ((F.col(SOURCE_YEAR), years), (F.col(AGENCY), agencies)):
        if values is not None:
            df = df.filter(
                column.isin(*values) | (column.isNull() & F.lit(None in values))
            )
    return df


def partition_sizes(trips_df: DataFrame) -> DataFrame:
    """Count rows and distinct trip IDs per source year and agency."""
    return trips_df.groupBy(SOURCE_YEAR, AGENCY).agg(
        F.count("*").alias("row_count"), F.count_distinct(TRIP_ID).alias("trip_ids")
    )

"""Tables range-partitioned by trip id, so the cost of a load scales with the partitions it affects.

Each partition is named after its lower bound. Oversized partitions are split, so partitions stay
small and their number grows with the table, regardless of the id distribution. All rows of a trip,
including duplicates, are in the same partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.functions.keys import binary_search_floor, literal_array
from perdiem.schema import TRIP_ID
from perdiem.sources.layer import RANGE_COLUMN, Layer
from perdiem.workspace import ScratchDirectory

RANGE_ROWS_SETTING = "spark.perdiem.rangeRows"
DEFAULT_RANGE_ROWS = 4_000_000

_MIN_RANGE_KEY = "x"
_KEY_PREFIX_BYTES = 48
_SAMPLES_PER_HALF_RANGE = 20


class RangePartitionedTable:
    """A writable table in a layer. An unpartitioned table is range-partitioned on its first write.

    Partitioning needs a full shuffle that only pays off in later loads, so with ``keep_whole``,
    :meth:`replace` leaves such a table unpartitioned. Opening a table completes any interrupted
    write. Concurrent writers are not supported.
    """

    def __init__(self, layer: Layer, table: str, keep_whole: bool = False):
        self._layer = layer
        self._table = table
        self._keep_whole = keep_whole
        self._most_rows = int(
            layer.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS))
        )
        layer.finish_revision(table)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the partitions covering the ids in ``df``, without listing or opening any others."""
        bounds = self._starts()
        if not bounds:
            return self._layer.read_like(self._table, df)
        return self._read(list(_count_rows_per_range(df, bounds)))

    def replace(self, ids_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the partitions covering ``ids_df`` (see :meth:`near`) with ``df``."""
        bounds = self._starts()
        affected_partitions = (
            list(_count_rows_per_range(ids_df, bounds)) if bounds else []
        )
        if self._keep_whole and not bounds:
            self._layer.revise(self._table, df)
        elif affected_partitions or not bounds:
            with ScratchDirectory(self._layer.spark) as scratch:
                df, bounds = scratch.store(df), bounds or [_MIN_RANGE_KEY]
                self._rewrite(affected_partitions, df, bounds, self._splits(df, bounds))

    def add(self, df: DataFrame) -> None:
        """Append an already materialized ``df``, rewriting only partitions that need splitting."""
        bounds = self._starts()
        if not bounds:
            combined_df = self.near(df).unionByName(df, allowMissingColumns=True)
            self._rewrite(
                [],
                combined_df,
                [_MIN_RANGE_KEY],
                self._splits(combined_df, [_MIN_RANGE_KEY]),
            )
        elif affected_partitions := list(_count_rows_per_range(df, bounds)):
            self._layer.append(self._table, _assign_ranges(df, bounds), [RANGE_COLUMN])
            if splits := self._splits(self._read(affected_partitions), bounds):
                self._rewrite(list(splits), self._read(list(splits)), bounds, splits)

    def _rewrite(
        self,
        old_partitions: Sequence[str],
        df: DataFrame,
        bounds: list[str],
        splits: Mapping[str, set[str]],
    ) -> None:
        new_bounds = sorted(set(bounds).union(*splits.values()))
        self._layer.revise(
            self._table, _assign_ranges(df, new_bounds), RANGE_COLUMN, old_partitions
        )

    def _splits(self, df: DataFrame, bounds: list[str]) -> dict[str, set[str]]:
        """Sample split points that divide each oversized partition into half-full partitions."""
        oversized = [
            bound
            for bound, row_count in _count_rows_per_range(df, bounds).items()
            if row_count > self._most_rows
        ]
        if not oversized:
            return {}
        sample_df = (
            _assign_ranges(df.select(TRIP_ID), bounds)
            .sample(min(1.0, 2 * _SAMPLES_PER_HALF_RANGE / self._most_rows), seed=0)
            .select(RANGE_COLUMN, _range_key())
        )
        sampled_keys = defaultdict(list)
        for bound, key in sorted(sample_df.collect()):
            sampled_keys[bound].append(key)
        step = max(1, min(_SAMPLES_PER_HALF_RANGE, self._most_rows // 2))
        splits = {
            bound: {*sampled_keys[bound][step::step]} - {*sampled_keys[bound][:1]}
            for bound in oversized
        }
        return {
            bound: split_points
            for bound, split_points in splits.items()
            if split_points
        }

    def _starts(self) -> list[str]:
        return self._layer.partitions(self._table, RANGE_COLUMN)

    def _read(self, partitions: Sequence[str]) -> DataFrame:
        return self._layer.read_partitions(self._table, RANGE_COLUMN, partitions)


def _range_key() -> Column:
    """Encode the trip id as an order-preserving, path-safe key. Nulls sort first."""
    prefix = F.substring(F.col(TRIP_ID).cast("binary"), 1, _KEY_PREFIX_BYTES)
    return F.concat_ws("", F.lit(_MIN_RANGE_KEY), F.hex(prefix))


def _assign_ranges(df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    bounds_array = literal_array(bounds)
    return df.withColumn(
        RANGE_COLUMN,
        bounds_array[binary_search_floor(bounds_array, len(bounds), _range_key())],
    )


def _count_rows_per_range(df: DataFrame, bounds: Sequence[str]) -> dict[str, int]:
    return dict(
        _assign_ranges(df.select(TRIP_ID), bounds)
        .groupBy(RANGE_COLUMN)
        .count()
        .collect()
    )

"""DataFrame helpers for combining, counting, ranking and repeating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES_PER_TASK = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``position``.

    Each task keeps only its local top rows, so the unpartitioned window sees at most ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows sorted by ``order_by``, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a large group shuffles few rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks."""
    return repeat_rows_with_index(df, count_col, per_task).drop(count_col)


def repeat_rows_with_index(
    df: DataFrame, count_col: str, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Like :func:`repeat_rows`, but replace the count with each copy's 0-based index."""
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(per_task))
    chunk_size = F.least(F.col(count_col) - F.col("_offset"), F.lit(per_task))
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn("_offset", F.explode(offsets))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_offset"
        )
        .withColumn(
            count_col,
            F.explode(F.sequence("_offset", F.col("_offset") + chunk_size - 1)),
        )
        .drop("_offset")
    )

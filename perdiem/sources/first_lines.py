"""Read the first line of many files in parallel, without scanning their full contents."""

from __future__ import annotations

import io
import sys
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from perdiem.sources.storage import Storage, for_each_file

_FILES_PER_TASK = 200

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[bytes]:
    """Return each file's bytes before its first line feed.

    Executors read the files with Arrow and return each distinct line once per task. For files
    that Arrow cannot access, the driver falls back to reading through Hadoop.
    """
    if not paths:
        return []
    num_partitions = -(-len(paths) // _FILES_PER_TASK)
    paths_rdd = spark.sparkContext.parallelize(list(enumerate(paths)), num_partitions)
    lines = {
        i: line
        for line, indices in paths_rdd.mapPartitions(_group_by_first_line).collect()
        for i in indices
    }
    if failed_indices := [i for i, line in lines.items() if line is None]:
        read_with_hadoop = Storage(spark, paths[0]).first_line
        lines.update(
            zip(
                failed_indices,
                for_each_file(lambda i: read_with_hadoop(paths[i]), failed_indices),
            )
        )
    return [lines[i] for i in range(len(paths))]


def first_line(file: BinaryIO) -> bytes:
    """Return an open file's first line, reading no further than the buffer with its line feed."""
    return io.BufferedReader(file).readline().removesuffix(b"\n")


def _group_by_first_line(
    files: Iterable[tuple[int, str]],
) -> Iterable[tuple[bytes | None, list[int]]]:
    indices_by_line = defaultdict(list)
    get_filesystem = cache(FileSystem.from_uri)
    for index, path in files:
        # Hadoop paths are not percent-encoded, so only the scheme and authority form a valid URI.
        scheme, host = urlsplit(path)[:2]
        fs_path = path.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
        try:
            filesystem, root = get_filesystem(
                f"{scheme.replace('s3a', 's3')}://{host}/"
            )
            with filesystem.open_input_stream(
                root.rstrip("/") + fs_path, compression=None
            ) as file:
                indices_by_line[first_line(file)].append(index)
        except (OSError, pa.ArrowException):
            indices_by_line[None].append(index)
    return indices_by_line.items()

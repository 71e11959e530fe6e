"""Read and restore the line archive, a table that stores source files as one row per line.

Columns: ``file_path`` (relative to the source directory), ``line_no`` (1-based), ``line_bytes``.
"""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perdiem.sources.deliveries import PART_PREFIX, PARTS_MARKER
from perdiem.sources.layer import Layer
from perdiem.sources.storage import Storage, for_each_file
from perdiem.workspace import new_scratch_path

log = logging.getLogger(__name__)

ARCHIVE_TABLE = "linhas_csv"
FILE_PATH = "file_path"
LINE_NO = "line_no"
LINE_BYTES = "line_bytes"
LINES_PER_PART = 250_000
MAX_PARTS = 50_000


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layer(spark, data_dir).read(ARCHIVE_TABLE)


def restore_source_dir(spark: SparkSession, data_dir: str) -> str:
    """Restore the archive in ``data_dir`` to a new source directory and return its path."""
    source_dir = new_scratch_path(spark, "source")
    restore_files(read_archive(spark, data_dir), source_dir)
    return source_dir


def restore_files(
    lines: DataFrame, source_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived files to ``source_dir`` byte for byte, failing if a file already exists.

    Tasks write to a hidden staging directory, and each file is published with a single rename.
    Files longer than ``lines_per_part`` are written in parallel as a directory with a marker file
    and part files that yield the same rows. The part size grows for very large archives to keep
    file listings manageable.
    """
    lines_per_part = max(lines_per_part, lines.count() // MAX_PARTS)
    part_col = F.floor((F.col(LINE_NO) - 1) / lines_per_part).alias("part")
    path_hash_col = F.sha2(FILE_PATH, 256)
    is_header = F.col(LINE_NO) == 1
    file_parts = lines.select(FILE_PATH, part_col).distinct()
    headers = file_parts.join(lines.filter(is_header), FILE_PATH, "left")
    content = lines.filter(~is_header).select("*", part_col).unionByName(headers)
    # The cast reinterprets the bytes without decoding, and the text writer outputs them unchanged.
    text_col = F.coalesce(F.col(LINE_BYTES).cast("string"), F.lit("")).alias("text")

    storage = Storage(lines.sparkSession, source_dir)
    with storage.staging_folder(source_dir) as staging_dir:
        (
            content.select(
                F.concat_ws("-", path_hash_col, "part").alias("piece"),
                LINE_NO,
                text_col,
            )
            .repartition("piece")
            .sortWithinPartitions("piece", LINE_NO)
            .drop(LINE_NO)
            .write.partitionBy("piece")
            .text(f"{staging_dir}/pieces")
        )
        parts = defaultdict(dict)
        for part_path in storage.files(staging_dir, "pieces/piece=*/part-*"):
            path_hash, part_no = (
                part_path.split("/")[-2].removeprefix("piece=").split("-", 1)
            )
            parts[path_hash][int(part_no)] = part_path

        def publish_file(path_and_hash: tuple[str, str]) -> None:
            path, path_hash = path_and_hash
            if {"", ".", ".."} & set(path.split("/")):
                log.warning(
                    "Not restoring %r: it is no plain path below the source folder.",
                    path,
                )
            else:
                staged_path = _assemble_parts(
                    storage, parts[path_hash], f"{staging_dir}/{path_hash}"
                )
                storage.move(staged_path, f"{source_dir}/{path}")

        for_each_file(
            publish_file, lines.groupBy(FILE_PATH).agg(path_hash_col).collect()
        )


def _assemble_parts(storage: Storage, parts: dict[int, str], parts_dir: str) -> str:
    """Return the only part's path, or move all parts to ``parts_dir``, mark it and return it."""
    if len(parts) == 1:
        return next(iter(parts.values()))
    for part_no, part_path in parts.items():
        storage.move(part_path, f"{parts_dir}/{PART_PREFIX}{part_no:05d}")
    storage.write_line(f"{parts_dir}/{PARTS_MARKER}", str(len(parts)))
    return parts_dir

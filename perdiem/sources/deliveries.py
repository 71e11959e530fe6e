"""List, validate and read delimited files in the source directory's immediate subdirectories.

Schemas drift over the years: columns are added, dropped, reordered and renamed. Spark's CSV
reader would apply one file's header to all files by position and silently misalign columns, so
each file's header is read first and files with the same columns are scanned together.

A file too large for one writer may also arrive as a directory of the same name whose ``part-*``
files each start with the header. Such a directory is read only if it has a ``_PARTS`` marker.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from perdiem.functions.delimited import ENCODING, SEPARATOR, split_header
from perdiem.functions.names import file_year, safe_name
from perdiem.operators.frames import union_all
from perdiem.schema import (
    INGESTED_AT,
    LINEAGE_COLUMNS,
    RUN_NO,
    SOURCE_PATH,
    SOURCE_YEAR,
    Entity,
)
from perdiem.sources.first_lines import read_first_lines
from perdiem.sources.storage import Storage, for_each_file, literal_path
from perdiem.workspace import ScratchDirectory

log = logging.getLogger(__name__)

PART_PREFIX = "part-"
PARTS_MARKER = "_PARTS"

# Spark's readers skip files whose names start with one of these prefixes.
HIDDEN_PREFIXES = ("_", ".")

# Prefix for source columns that collide with metadata columns. Sanitized names never contain "__".
DELIVERED_PREFIX = "delivered__"


@cache
def _parse_header(first_line: bytes) -> tuple[tuple[str, ...], tuple[str, ...]]:
    headers = tuple(split_header(first_line.decode(ENCODING).removesuffix("\r")))
    return headers, tuple(map(safe_name, headers))


@dataclass(frozen=True)
class SourceFile:
    """A source file's path and raw header (the bytes before the first line feed)."""

    path: str
    first_line: bytes

    @property
    def columns(self) -> tuple[str, ...]:
        _, names = _parse_header(self.first_line)
        return tuple(
            DELIVERED_PREFIX * (name in (*LINEAGE_COLUMNS, RUN_NO)) + name
            for name in names
        )

    @property
    def is_hidden(self) -> bool:
        return self.path.rpartition("/")[2].startswith(HIDDEN_PREFIXES)

    @property
    def has_crlf(self) -> bool:
        return self.first_line.endswith(b"\r")

    @cached_property
    def problem(self) -> str | None:
        """Return the file's rejection reason, or ``None`` if its header is valid."""
        headers, names = _parse_header(self.first_line)
        if not headers:
            return "it has no header"
        name_counts = Counter(names)
        invalid_columns = [
            f"{header!r} as {name!r}"
            for header, name in zip(headers, names)
            if not name or name_counts[name] > 1
        ]
        return (
            f"empty or repeated column names: {', '.join(invalid_columns)}"
            if invalid_columns
            else None
        )


def source_file_glob(entity: Entity) -> str:
    """Return the glob for an entity's files, relative to the source directory."""
    return f"*/*{entity.file_suffix}"


def list_files(spark: SparkSession, source_dir: str, entity: Entity) -> list[str]:
    """Return the full paths of all source files for ``entity``.

    A missing source directory raises an error, so that a mistyped path cannot empty the tables.
    """
    storage = Storage(spark, source_dir)
    pattern = source_file_glob(entity)
    if not storage.exists(source_dir):
        raise FileNotFoundError(f"There is no source folder {source_dir}.")
    markers = storage.files(source_dir, f"{pattern}/{PARTS_MARKER}")
    part_dirs = (marker.rpartition("/")[0] for marker in markers)
    listings = for_each_file(
        lambda part_dir: storage.files(part_dir, f"{PART_PREFIX}*"), part_dirs
    )
    return [
        *storage.files(source_dir, pattern),
        *(path for listing in listings for path in listing),
    ]


def list_hidden_files(storage: Storage, source_dir: str, entity: Entity) -> list[str]:
    """Return an entity's hidden files, which Spark's file listing skips."""
    patterns = [f"{prefix}*{entity.file_suffix}" for prefix in HIDDEN_PREFIXES]
    patterns += [entity.file_suffix] * entity.file_suffix.startswith(HIDDEN_PREFIXES)
    return storage.files(source_dir, "*/{" + ",".join(patterns) + "}")


def filter_source_paths(
    storage: Storage, source_dir: str, entity: Entity, paths: Sequence[str]
) -> list[str]:
    """Filter full ``paths`` to the non-hidden files that :func:`list_files` would return."""
    root = storage.full_path(source_dir)
    has_parts_marker = cache(
        lambda part_dir: storage.exists(f"{part_dir}/{PARTS_MARKER}")
    )

    def is_source_file(path: str) -> bool:
        match path.removeprefix(root).strip("/").split("/"):
            case [_, name]:
                return name.endswith(entity.file_suffix) and not name.startswith(
                    HIDDEN_PREFIXES
                )
            case [_, name, part] if name.endswith(entity.file_suffix):
                return part.startswith(PART_PREFIX) and has_parts_marker(
                    path.rpartition("/")[0]
                )
        return False

    return list(filter(is_source_file, paths))


def relative_path(path: str, entity: Entity) -> str:
    """Return a listed file's path relative to the source directory, stable across relocations."""
    depth = 2 if path.endswith(entity.file_suffix) else 3
    return "/".join(path.split("/")[-depth:])


def inspect_files(spark: SparkSession, paths: Sequence[str]) -> list[SourceFile]:
    """Read the header of each file and log any rejected files."""
    files = list(map(SourceFile, paths, read_first_lines(spark, paths)))
    for path, reason in get_rejection_reasons(files).items():
        log.warning("Rejected %s: %s", path, reason)
    return files


def get_rejection_reasons(files: Sequence[SourceFile]) -> dict[str, str]:
    """Map each rejected file's path to its rejection reason."""
    return {file.path: file.problem for file in files if file.problem}


def build_rejection_report(
    files: Sequence[SourceFile], entity: Entity
) -> list[dict[str, str]]:
    """List each rejected file's relative ``path`` and rejection reason (``problem``)."""
    return [
        {"path": relative_path(path, entity), "problem": reason}
        for path, reason in get_rejection_reasons(files).items()
    ]


def read_files(
    scratch: ScratchDirectory,
    files: Sequence[SourceFile],
    entity: Entity,
    ingested_at: datetime,
) -> DataFrame:
    """Read valid files as untrimmed strings with sanitized column names, and add lineage columns.

    Empty and missing fields become null, extra fields are dropped and blank lines are skipped.
    Hidden files, which Spark would skip, are read from copies in ``scratch``.
    """
    spark = scratch.spark
    scans = []
    files_by_layout = defaultdict(list)
    for file in files:
        if file.problem:
            continue
        if file.is_hidden:
            staged_path = f"{scratch.folder}/visible-{len(scans)}.csv"
            Storage(spark, file.path).copy(file.path, staged_path)
            original_path = F.lit(relative_path(file.path, entity))
            scans.append(
                _scan_csv(spark, [staged_path], file).withColumn(
                    SOURCE_PATH, original_path
                )
            )
        else:
            files_by_layout[file.columns, file.has_crlf].append(file)

    source_path = _relative_path_column(entity)
    for group in files_by_layout.values():
        group_df = _scan_csv(spark, [file.path for file in group], group[0])
        scans.append(group_df.withColumn(SOURCE_PATH, source_path))
    df = union_all(scans or [spark.range(0).select(F.lit("").alias(SOURCE_PATH))])

    source_columns = set(df.columns) - {SOURCE_PATH}
    return df.select(
        *(name for name in entity.columns if name in source_columns),
        *sorted(source_columns - set(entity.columns)),
        SOURCE_PATH,
        file_year(F.col(SOURCE_PATH)).alias(SOURCE_YEAR),
        F.lit(ingested_at).alias(INGESTED_AT),
    )


def _scan_csv(
    spark: SparkSession, paths: Sequence[str], reference_file: SourceFile
) -> DataFrame:
    """Read CSV files, splitting lines only on LF. A CR is kept as data unless part of a CRLF."""
    names = reference_file.columns
    df = spark.read.csv(
        [literal_path(path) for path in paths],
        StructType([StructField(name, StringType()) for name in names]),
        sep=SEPARATOR,
        lineSep="\n",
        encoding=ENCODING,
        header=True,
    )
    if not reference_file.has_crlf:
        return df

    def strip_trailing_cr(index: int, name: str) -> Column:
        is_last_field = F.coalesce(*names[index + 1 :], F.lit(None)).isNull()
        has_line_ending = F.col(name).endswith("\r") & is_last_field
        stripped = F.nullif(F.left(name, F.length(name) - 1), F.lit(""))
        return F.when(has_line_ending, stripped).otherwise(F.col(name)).alias(name)

    return df.select(
        *(strip_trailing_cr(*indexed_name) for indexed_name in enumerate(names))
    )


def _relative_path_column(entity: Entity) -> Column:
    uri = F.col("_metadata.file_path")
    part_dir = F.substring_index(F.substring_index(uri, "/", -3), "/", 2)
    encoded_path = F.when(
        uri.endswith(entity.file_suffix), F.substring_index(uri, "/", -2)
    )
    # Escape '+': it is literal in a URI path, but form decoding would turn it into a space.
    return F.url_decode(
        F.replace(encoded_path.otherwise(part_dir), F.lit("+"), F.lit("%2B"))
    )

"""File operations via the Hadoop FileSystem API, which work on any storage Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import Any, TypeVar

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrameWriter, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_REQUESTS = 16
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


def literal_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def for_each_file(
    operation: Callable[[Item], Result], files: Iterable[Item]
) -> list[Result]:
    """Run a short storage operation on each file, using a thread pool to hide request latency."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(operation, files))


class Storage:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark._jvm
        self._hadoop = jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._jvm = jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._conf)
        self._is_local = is_instance_of(
            spark.sparkContext._gateway, self._fs, _CHECKSUM_FS_CLASS
        )
        # Use the raw local file system so Hadoop does not write a hidden checksum for each file.
        if self._is_local:
            self._fs = self._fs.getRawFileSystem()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def full_path(self, path: str) -> str:
        """Return the fully qualified path (absolute, with scheme), as it appears in listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def files(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted full paths of files under ``directory`` that match a glob."""
        return self._matches(directory, pattern, files=True)

    def folders(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted full paths of subdirectories of ``directory`` that match a glob."""
        return self._matches(directory, pattern, files=False)

    def _matches(self, directory: str, pattern: str, files: bool) -> list[str]:
        matches = (
            self._fs.globStatus(self._path(f"{literal_path(directory)}/{pattern}"))
            or []
        )
        return sorted(
            match.getPath().toString() for match in matches if match.isFile() == files
        )

    def first_line(self, path: str) -> bytes:
        """Read a file's first line as bytes, excluding the line feed."""
        stream = self._fs.open(self._path(path))
        with closing(
            self._jvm.java.util.Scanner(stream, _BYTE_PRESERVING_ENCODING)
        ) as scanner:
            return (scanner.findWithinHorizon(r"[^\n]*", 0) or "").encode(
                _BYTE_PRESERVING_ENCODING
            )

    def read_json(self, path: str) -> Any:
        """Parse a file's first line as JSON, or return None if the file does not exist."""
        return json.loads(self.first_line(path)) if self.exists(path) else None

    def write_line(self, path: str, line: str) -> None:
        """Atomically write a single-line text file, so readers never see a partial write."""
        directory, _, name = path.rpartition("/")
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path))) as stream:
            stream.write(f"{line}\n".encode())
        self.replace(temp_path, path)

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path, which may be in another file system."""
        source_path = self._path(source)
        target_path = self._path(target)
        target_fs = target_path.getFileSystem(self._conf)
        self._hadoop.FileUtil.copy(
            self._fs, source_path, target_fs, target_path, False, self._conf
        )

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories. Fail if ``target`` exists."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}.")

    def replace(self, source: str, target: str) -> None:
        """Rename a file to ``target``, overwriting any existing version."""
        source_path = self._path(source)
        target_path = self._path(target)
        # On local disk only a plain rename is atomic; on other file systems it will not overwrite.
        if (
            self._is_local
            and not self.is_folder(target)
            and self._fs.rename(source_path, target_path)
        ):
            return
        # The enum values are NONE and OVERWRITE; slicing yields the Java array that rename expects.
        overwrite = getattr(self._hadoop, "Options$Rename").values()[1:]
        self._hadoop.FileUtil.rename(self._fs, source_path, target_path, overwrite)

    def publish(
        self, writer: DataFrameWriter, target: str, staging_parent: str
    ) -> None:
        """Write one partition to a staging directory, then replace ``target`` with its file."""
        with self.staging_folder(staging_parent) as staging_dir:
            writer.save(f"{staging_dir}/table")
            (part_path,) = self.files(staging_dir, "table/part-*")
            self._fs.mkdirs(self._path(target).getParent())
            self.replace(part_path, target)

    def scratch_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a scratch directory in ``parent`` that is deleted on application exit.

        Returns its path and a cleanup function that deletes it early.
        """
        scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        hadoop_path = self._path(scratch_dir)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

        return scratch_dir, cleanup

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory in ``parent`` and delete it when the context exits."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)

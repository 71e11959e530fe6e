"""A numbered log of a job's activity, stored alongside its tables."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from perdiem.sources.storage import Storage, for_each_file


class Journal:
    """A log with one small JSON file per entry, readable via ``spark.read.json(journal_dir)``."""

    def __init__(self, spark: SparkSession, journal_dir: str):
        self.folder = journal_dir
        self._storage = Storage(spark, journal_dir)

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries ordered by sequence number."""
        paths = self._storage.files(self.folder, "[0-9]*.json")
        return [
            json.loads(line) for line in for_each_file(self._storage.first_line, paths)
        ]

    def record(self, sequence_number: int, entry: dict[str, Any]) -> None:
        """Write an entry, overwriting any existing entry with the same sequence number."""
        self._storage.write_line(
            f"{self.folder}/{sequence_number:012d}.json", json.dumps(entry)
        )

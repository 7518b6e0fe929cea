"""Persist job state as numbered JSON files. The latest complete file is the current state."""

import json
import re
from functools import lru_cache, partial

from pyspark.sql import SparkSession

from tallymill.sources import files


class Journal:
    """An append-only log stored in a directory. Supports a single writer and multiple readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        # Entries are immutable, so the most recently read one is safe to cache.
        self._read = lru_cache(maxsize=1)(partial(files.read_small_file, spark))
        matches = (
            re.fullmatch(r"(\d+)\.json", name) for name in files.names(spark, path)
        )
        self._last_number = max(
            (int(match[1]) for match in matches if match), default=0
        )

    def _file(self, version: int) -> str:
        return f"{self._path}/{version:010d}.json"

    def latest(self) -> dict | None:
        """Return the latest entry, or None. Entries truncated by a crash count as uncommitted."""
        while files.exists(
            self._spark, self._file(next_version := self._last_number + 1)
        ):
            self._last_number = max(self._last_number, next_version)
        for version in range(self._last_number, 0, -1):
            try:
                return json.loads(self._read(self._file(version)))
            except json.JSONDecodeError:
                continue
        return None

    def append(self, entry: dict) -> None:
        """Append an entry, failing if another writer has appended since the last read."""
        version = self._last_number + 1
        files.write_small_file(self._spark, self._file(version), json.dumps(entry))
        self._last_number = version

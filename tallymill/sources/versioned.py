"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory is not atomic, so each change is written to a new directory and
committed by a journal entry that lists the table's active directories. A failed job leaves only an
unreferenced directory, and readers still see the previous version. Data is never deleted
automatically, since only whoever operates the table knows when an old version has no readers left;
see `spent_folders`.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources import files
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.journal import Journal
from tallymill.sources.parquet import write_partitioned_table
from tallymill.sources.scratch import scratch_scope

COMPACT_AFTER = 8


class _JournaledTable(ABC):
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._data = f"{path}/data"
        self._schema = StructType.fromDDL(schema)
        self._journal = Journal(spark, f"{path}/journal")

    @abstractmethod
    def _current_folders(self) -> Collection[str]:
        """Return the latest version's directories, relative to the data directory."""

    def live_folders(self) -> list[str]:
        """Return the active Parquet directories. All others under ``data`` are unreferenced."""
        return [f"{self._data}/{folder}" for folder in self._current_folders()]

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self._spark, [], self._schema.toDDL())
        reader = self._spark.read.schema(self._schema).option("basePath", self._data)
        paths = [f"{self._data}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(self._schema.names)

    @staticmethod
    def _new_folder() -> str:
        return f"write=w{uuid.uuid4().hex}"


class MergedTable(_JournaledTable):
    """A merge-on-read table for frequent small updates. Write cost scales with the update size.

    Changes are appended, and ``merge`` resolves them into current rows at read time, for example
    by summing counts or keeping the latest row per key. ``merge`` must accept its own output,
    because tiered compaction replaces every `COMPACT_AFTER` directories in the same tier with
    their merged rows.

    Compacted directories are range-partitioned into files by ``key``, and all directories are
    partitioned by ``partition_by``, which enables data skipping and partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._partition_by = partition_by
        self._order = [*partition_by, *key]

    def _state(self) -> dict:
        return self._journal.latest() or {"appends_by_folder": {}, "batch_id": -1}

    def _current_folders(self) -> Collection[str]:
        return self._state()["appends_by_folder"]

    def _write(self, df: DataFrame, in_ranges: bool = False) -> str:
        folder, df = self._new_folder(), self._conform(df)
        if self._order:
            sort = df.orderBy if in_ranges else df.sortWithinPartitions
            df = sort(self._order)
        df.write.partitionBy(*self._partition_by).parquet(f"{self._data}/{folder}")
        return folder

    def _write_merged(self, folders: Collection[str]) -> str:
        with scratch_scope():
            return self._write(self._merge(self._scan(folders)), in_ranges=True)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later commits."""
        state = self._state()
        stored_df = self._scan(state["appends_by_folder"])
        return stored_df if state.get("compact") else self._merge(stored_df)

    def read_unmerged(self) -> DataFrame:
        """Return stored rows, including superseded ones, so callers can filter before merging."""
        return self._scan(self._current_folders())

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append changes. Streaming jobs pass ``batch_id`` to skip already committed batches."""
        state = self._state()
        if batch_id is not None:
            if batch_id <= state["batch_id"]:
                return
            state["batch_id"] = batch_id
        folders = state["appends_by_folder"]
        n_appends = 1
        folders[self._write(df)] = n_appends
        while (
            len(same_tier := [name for name in folders if folders[name] == n_appends])
            >= COMPACT_AFTER
        ):
            n_appends = sum(folders.pop(name) for name in same_tier)
            folders[self._write_merged(same_tier)] = n_appends
        self._journal.append(state | {"compact": False})

    def compact(self) -> None:
        """Rewrite the current rows into a single directory, unless already compacted."""
        state = self._state()
        folders = state["appends_by_folder"]
        if folders and not state.get("compact"):
            compacted = {self._write_merged(folders): sum(folders.values())}
            self._journal.append(
                state | {"appends_by_folder": compacted, "compact": True}
            )


class PartitionedTable(_JournaledTable):
    """A copy-on-write table that is updated by replacing partitions and read without merging."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str, key: str
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by
        self._key = key

    def _folders_by_partition(self) -> dict[str, str]:
        return self._journal.latest() or {}

    def _current_folders(self) -> Collection[str]:
        return self._folders_by_partition().values()

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the partition column use partition pruning."""
        return self._scan(self._current_folders())

    def replace_partitions(self, partitions: Collection, df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``. Those with no rows in ``df`` become empty."""
        replaced = {str(value) for value in partitions}
        folders = {
            k: v for k, v in self._folders_by_partition().items() if k not in replaced
        }
        new_folder = self._new_folder()
        path = f"{self._data}/{new_folder}"
        write_partitioned_table(
            self._conform(df), path, self._partition_by, spread_by=self._key
        )
        for name in files.names(self._spark, path):
            column, _, value = name.partition("=")
            if column == self._partition_by:
                folders[unquote(value)] = f"{new_folder}/{name}"
        self._journal.append(folders)


def spent_folders(spark: SparkSession, table_dir: str) -> list[str]:
    """List the data directories that the table's latest version does not reference.

    They are safe to delete only when no job is writing the table or reading an older version.
    """
    latest_entry = Journal(spark, f"{table_dir}/journal").latest()
    if latest_entry is None:
        raise FileNotFoundError(f"No stored table at {table_dir}")
    active_folders = {
        folder.split("/")[0]
        for folder in latest_entry.get("appends_by_folder", latest_entry.values())
    }
    all_folders = files.names(spark, f"{table_dir}/data")
    return [
        f"{table_dir}/data/{name}" for name in all_folders if name not in active_folders
    ]

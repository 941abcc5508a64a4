"""Parquet tables with atomic multi-table commits, for incremental and streaming jobs.

Data directories are immutable. A small numbered manifest in ``commits/`` lists the directories
that make up each table, and changes become visible only when that manifest is written. A job that
fails before committing leaves the tables unchanged. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.functions.times import DAY
from lexwake.scaling.frames import create_empty_dataframe
from lexwake.scaling.joins import without
from lexwake.sources import filesystem

# Compact a partition into a single directory once it has this many.
MAX_FOLDERS_PER_PARTITION = 256

_PART = "part"
_UNNAMED = "none"


def utc_day_number(column: str) -> str:
    """Return SQL for a timestamp column's days since the Unix epoch, for ``Table.partition_by``."""
    return f"floor(unix_seconds({column}) / {DAY})"


def get_written_partitions(written_df: DataFrame) -> set[str]:
    """Parse partition names from the file paths of a DataFrame returned by a store write."""
    return {
        path.split("/")[-2].removeprefix(f"{_PART}=")
        for path in written_df.inputFiles()
    }


@dataclass(frozen=True)
class Table:
    """A table definition. ``partition_by`` is a SQL expression returning a date or short code."""

    name: str
    schema: str
    partition_by: str | None = None

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        return F.coalesce(
            F.expr(self.partition_by or "null").cast("string"), F.lit(_UNNAMED)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        if not self.partition_by:
            return [_UNNAMED]
        return [name for (name,) in df.select(self.partition()).distinct().collect()]

    def read(self, store: TableStore) -> DataFrame:
        """Read the full table from ``store``."""
        return store.read(self)


class TableStore:
    """A snapshot of the tables under a root directory when opened, plus this instance's writes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._state = {"number": 0, "batch_id": -1, "tables": {}}
        names = filesystem.list_names(spark, f"{self.root}/commits")
        latest = max((name for name in names if name.endswith(".json")), default=None)
        if latest:
            self._state = json.loads(
                filesystem.read_text(spark, f"{self.root}/commits/{latest}")
            )

    @property
    def n_commits(self) -> int:
        """The number of committed transactions."""
        return self._state["number"]

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self.n_commits == 0

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch_id <= self._state["batch_id"]

    def partitions(self, table: Table) -> list[str]:
        """Return the names of a table's non-empty partitions."""
        return list(self._folders(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table or of selected partitions, unaffected by later writes."""
        folders = self._folders(table)
        selected = folders if partitions is None else partitions
        paths = [
            f"{self.root}/{folder}"
            for name in selected
            for folder in folders.get(name, ())
        ]
        if not paths:
            return create_empty_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def unused_folders(self, table: Table) -> list[str]:
        """List directories that were replaced or never committed. The store never deletes them.

        They are safe to delete once no job is writing to the store or reading an older snapshot.
        """
        referenced = {
            folder for folders in self._folders(table).values() for folder in folders
        }
        written = (
            f"{table.name}/{write_dir}/{entry}"
            for write_dir in filesystem.list_names(
                self.spark, f"{self.root}/{table.name}"
            )
            for entry in filesystem.list_names(
                self.spark, f"{self.root}/{table.name}/{write_dir}"
            )
            if entry.startswith(f"{_PART}=")
        )
        return [
            f"{self.root}/{folder}" for folder in written if folder not in referenced
        ]

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Commit the block's changes on exit, or roll them back on failure."""
        previous_state = copy.deepcopy(self._state)
        try:
            yield
            self._state["number"] += 1
            if batch_id is not None:
                self._state["batch_id"] = batch_id
            path = f"{self.root}/commits/{self._state['number']:012d}.json"
            filesystem.publish_text(self.spark, path, json.dumps(self._state))
        except BaseException:
            self._state = previous_state
            raise

    def fragmented(self, table: Table, min_folders: int) -> list[str]:
        """Return the partitions with at least ``min_folders`` data directories."""
        return [
            name
            for name, dirs in self._folders(table).items()
            if len(dirs) >= min_folders
        ]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        if fragmented := self.fragmented(table, MAX_FOLDERS_PER_PARTITION):
            self.replace(table, self.read(table, fragmented), fragmented)
        return self.replace(table, df, [])

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite a table or selected partitions with ``df`` and return the written rows."""
        folder = f"{table.name}/{self._state['number'] + 1:012d}-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        output_df = self.conform(table, df).withColumn(_PART, table.partition())
        # Rebalance to write one file per small partition and split large ones across files.
        rebalanced_df = (
            output_df.hint("rebalance", _PART) if table.partition_by else output_df
        )
        rebalanced_df.write.partitionBy(_PART).parquet(path)

        folders = self._folders(table)
        for name in list(folders) if partitions is None else partitions:
            folders.pop(name, None)
        for entry in filesystem.list_names(self.spark, path):
            column, _, name = entry.partition("=")
            if column == _PART:
                folders.setdefault(name, []).append(f"{folder}/{entry}")
        return self.spark.read.schema(table.schema).parquet(path).drop(_PART)

    def upsert(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that have the same keys.

        The keys must determine the partition. Only affected partitions are read and rewritten.
        ``df`` is evaluated several times and should be cached or materialized.
        """
        df = self.conform(table, df)
        affected_partitions = table.partitions_of(df)
        unchanged_df = without(self.read(table, affected_partitions), df, keys)
        self.replace(table, unchanged_df.unionByName(df), affected_partitions)

    def add_counts(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Merge like :meth:`upsert`, but sum non-key columns and drop rows where all sums are 0."""
        df = self.conform(table, df)
        affected_partitions = table.partitions_of(df)
        count_columns = [name for name in df.columns if name not in keys]
        totals_df = (
            self.read(table, affected_partitions)
            .unionByName(df)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .filter(" OR ".join(f"{name} != 0" for name in count_columns))
        )
        self.replace(table, totals_df, affected_partitions)

    def conform(self, table: Table, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema and bind it to the store's SparkSession.

        A micro-batch has its own session, in which adaptive query execution may be disabled.
        """
        return create_empty_dataframe(self.spark, table.schema).unionByName(df)

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._state["tables"].setdefault(table.name, {})

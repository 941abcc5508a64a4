"""Keyed merge-on-read tables to which each batch appends only the changed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.sources.store import Table, TableStore

# Compact a partition after this many writes to drop superseded row versions.
CHANGES_PER_COMPACTION = 32


class Changelog:
    """A versioned table read as the latest row per key. The keys must determine the partition."""

    def __init__(
        self, name: str, schema: str, keys: Sequence[str], partition_by: str
    ) -> None:
        self.name, self.keys = name, list(keys)
        self.table = Table(
            name, f"{schema}, version long, stands boolean", partition_by
        )

    def read(
        self,
        store: TableStore,
        partitions: Collection[str] | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read current rows, optionally filtered by partition and by key columns in ``among``."""
        versions_df = store.read(self.table, partitions)
        if among is not None:
            versions_df = versions_df.join(among, among.columns, "left_semi")
        return self._latest(versions_df).drop("version", "stands")

    def write(
        self, store: TableStore, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the rows in ``removed``, then upsert ``df``. Call at most once per transaction."""
        if fragmented := store.fragmented(self.table, CHANGES_PER_COMPACTION):
            store.replace(
                self.table, self._latest(store.read(self.table, fragmented)), fragmented
            )
        changes_df = df.withColumn("stands", F.lit(True))
        if removed is not None:
            changes_df = changes_df.unionByName(
                removed.withColumn("stands", F.lit(False))
            )
        store.append(
            self.table, changes_df.withColumn("version", F.lit(store.n_commits))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        order_by = ["version", "stands"]
        values = [name for name in df.columns if name not in self.keys + order_by]
        latest_df = df.groupBy(*self.keys).agg(
            F.max(F.struct(*order_by, *values)).alias("latest")
        )
        return (
            latest_df.select(*self.keys, "latest.*")
            .filter("stands")
            .select(*df.columns)
        )

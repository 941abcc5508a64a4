"""Incremental merge of delivered files into a stored, deduplicated log.

A redelivered file supersedes its previous version, and reports found only in that version are
removed. A run rewrites only the date partitions affected by its deliveries, and never the reports
from the initial load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexwake.functions import fields
from lexwake.incremental.ledger import get_active_new_rows, ingest_new_deliveries
from lexwake.scaling.tasks import small_tasks
from lexwake.sources.log import LOG_COLUMNS, LOG_SCHEMA
from lexwake.sources.store import Table, TableStore

# The log is the union of INITIAL and MERGED. RECEIVED records every delivery containing a report,
# so the report can be attributed to another delivery when the first is superseded.
INITIAL = Table("initial", f"{LOG_SCHEMA}, date date", "date")
MERGED = Table("merged", f"{LOG_SCHEMA}, date date, delivery_id long", "date")
RECEIVED = Table("received", MERGED.schema, "date")


def _with_date(reports: DataFrame) -> DataFrame:
    return reports.withColumn("date", fields.day())


def _rebuild_merged_partitions(store: TableStore, partitions: list[str]) -> None:
    if partitions:
        received = store.read(RECEIVED, partitions)
        initial = store.read(INITIAL, partitions)
        with small_tasks(received, initial):
            store.replace(
                MERGED, get_active_new_rows(store, received, initial), partitions
            )


def start(store: TableStore, log: DataFrame) -> bool:
    """Deduplicate and store the initial log, or return False if one is already loaded.

    May be called after deliveries have been merged.
    """
    if store.partitions(INITIAL):
        return False
    with store.transaction(), small_tasks(log):
        store.append(INITIAL, _with_date(log.select(*LOG_COLUMNS).distinct()))
        _rebuild_merged_partitions(store, store.partitions(MERGED))
    return True


def merge(store: TableStore, deliveries: DataFrame) -> None:
    """Merge deliveries into the log in any order, skipping already ingested or superseded ones."""
    with store.transaction(), small_tasks(deliveries):
        _rebuild_merged_partitions(
            store, ingest_new_deliveries(store, deliveries, RECEIVED, _with_date)
        )


def read(store: TableStore) -> DataFrame:
    """Read the log with each report's lowest active ``delivery_id`` (null for initial reports)."""
    log = store.read(INITIAL).unionByName(store.read(MERGED), allowMissingColumns=True)
    return log.drop("date")

"""Distinct position counts per station and day, updated from new and late-arriving log files.

Distinct counts are not additive, so the underlying positions are also stored, partitioned by date.
A run recomputes only the partitions affected by its deliveries and never rereads the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.incremental.ledger import get_active_new_rows, ingest_new_deliveries
from lexwake.operators.vessels.reports import station_day_positions
from lexwake.scaling.tasks import small_tasks
from lexwake.sources.store import Table, TableStore

INITIAL = Table("initial", "station string, date date, tracked_position string", "date")
RECEIVED = Table("received", f"{INITIAL.schema}, delivery_id long", "date")
COUNTS = Table(
    "counts",
    "station string, date date, previous_count long, unique_tracked_pos long",
    "date",
)


def _count_by_station_day(positions: DataFrame) -> DataFrame:
    return positions.groupBy("station", "date").agg(
        F.count("*").alias("unique_tracked_pos")
    )


def _recompute_counts(store: TableStore, partitions: list[str]) -> None:
    if not partitions:
        return
    received = store.read(RECEIVED, partitions)
    initial = store.read(INITIAL, partitions)
    added_counts = _count_by_station_day(
        get_active_new_rows(store, received, initial, with_delivery_id=False)
    )
    updated_counts = (
        store.read(COUNTS, partitions)
        .filter(F.col("previous_count").isNotNull())
        .withColumn("unique_tracked_pos", F.col("previous_count"))
        .unionByName(added_counts, allowMissingColumns=True)
        .groupBy("station", "date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("previous_count", "unique_tracked_pos")
            )
        )
    )
    with small_tasks(received, initial):
        store.replace(COUNTS, updated_counts, partitions)


def start(store: TableStore, log: DataFrame) -> bool:
    """Store the counts of the initial log, or return False if one is already loaded.

    May be called after deliveries have been ingested.
    """
    if store.partitions(INITIAL):
        return False
    with store.transaction(), small_tasks(log):
        counts = _count_by_station_day(
            store.append(INITIAL, station_day_positions(log).distinct())
        )
        store.append(
            COUNTS, counts.withColumn("previous_count", F.col("unique_tracked_pos"))
        )
        _recompute_counts(store, store.partitions(RECEIVED))
    return True


def update(store: TableStore, deliveries: DataFrame) -> None:
    """Upsert the affected station-day counts; a redelivered file supersedes its prior version."""
    with store.transaction(), small_tasks(deliveries):
        affected_partitions = ingest_new_deliveries(
            store,
            deliveries,
            RECEIVED,
            lambda log: station_day_positions(log, "delivery_id"),
        )
        _recompute_counts(store, affected_partitions)


def read(store: TableStore) -> DataFrame:
    """Read the current counts and compare them with those of the initial log.

    Returns ``(station, date, previous_count, unique_tracked_pos, outcome)``.
    """
    outcome = (
        F.when(F.col("previous_count").isNull(), "inserted")
        .when(F.col("previous_count") != F.col("unique_tracked_pos"), "updated")
        .otherwise("unchanged")
    )
    return store.read(COUNTS).withColumn("outcome", outcome)

"""Ledger that tracks the active delivery of each log file across incremental runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.scaling.joins import anti_join_stored
from lexwake.scaling.scratch import materialize_and_measure
from lexwake.sources.deliveries import parse_deliveries
from lexwake.sources.store import Table, TableStore, get_written_partitions

LEDGER = Table(
    "standing_deliveries",
    "file_name string, delivered_at timestamp_ntz, delivery_id long, partitions array<string>",
)


def _latest_versions(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each file name's latest delivery, its ``is_taken`` flag and the stored partitions."""
    incoming = deliveries.drop("content").withColumn("is_taken", F.lit(False))
    return (
        ledger.withColumn("is_taken", F.lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.max(F.struct("delivered_at", "delivery_id", "is_taken")).alias("latest"),
            F.max("partitions").alias("partitions"),
        )
        .select("file_name", "latest.*", "partitions")
    )


def ingest_new_deliveries(
    store: TableStore,
    deliveries: DataFrame,
    received_table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Ingest the latest delivery of each file name, unless it is already in the ledger.

    ``transform`` maps the reports to rows of ``received_table``, which includes ``delivery_id``.
    Returns the partitions of that table in which rows were added or superseded.
    """
    is_new = ~F.col("is_taken")
    min_new_id_expr = F.min(F.when(is_new, F.col("delivery_id")))
    has_superseded_expr = F.bool_or(is_new & F.col("partitions").isNotNull())
    versions, (min_new_id, has_superseded) = materialize_and_measure(
        _latest_versions(store.read(LEDGER), deliveries),
        F.struct(min_new_id_expr, has_superseded_expr),
    )
    if min_new_id is None:
        return []

    new_versions = versions.filter(is_new)
    # When ids increase over time, this filter avoids reading the content of old deliveries.
    recent_deliveries = deliveries.filter(F.col("delivery_id") >= min_new_id)
    reports = parse_deliveries(
        recent_deliveries.join(new_versions, "delivery_id", "left_semi")
    )
    appended = store.append(received_table, transform(reports).distinct())
    delivery_partitions = appended.groupBy("delivery_id").agg(
        F.collect_set(received_table.partition()).alias("partitions")
    )
    new_entries = new_versions.drop("partitions").join(
        delivery_partitions, "delivery_id", "left"
    )
    store.replace(
        LEDGER, versions.filter(~is_new).unionByName(new_entries).drop("is_taken")
    )

    stale_partitions = (
        new_versions.select(F.explode("partitions")).distinct().collect()
        if has_superseded
        else []
    )
    return sorted(
        get_written_partitions(appended) | {name for (name,) in stale_partitions}
    )


def get_active_new_rows(
    store: TableStore,
    received: DataFrame,
    existing: DataFrame,
    with_delivery_id: bool = True,
) -> DataFrame:
    """Return the distinct rows of active deliveries in ``received`` that are not in ``existing``.

    If ``with_delivery_id`` is true, each row includes the lowest ``delivery_id`` that contains it.
    """
    active = received.join(store.read(LEDGER), "delivery_id", "left_semi")
    if with_delivery_id:
        deduped = active.groupBy(*existing.columns).agg(
            F.min("delivery_id").alias("delivery_id")
        )
    else:
        deduped = active.select(*existing.columns).distinct()
    return anti_join_stored(deduped, received.count(), existing, existing.columns)

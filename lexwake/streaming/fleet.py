"""Track the current state of each vessel from reports that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexwake.functions import fields
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.frames import cached
from lexwake.sources.store import Table, TableStore
from lexwake.streaming.changelog import Changelog
from lexwake.streaming.runner import start_incremental_query

_VESSEL_BUCKET = "pmod(hash(mmsi), 16)"

LATEST_POSITIONS = Changelog(
    "latest_positions",
    "mmsi string, first_time timestamp, last_time timestamp, longitude double, latitude double",
    ["mmsi"],
    _VESSEL_BUCKET,
)
VESSEL_STATUSES = Changelog(
    "vessel_statuses",
    "mmsi string, current struct<age long, status string>",
    ["mmsi"],
    _VESSEL_BUCKET,
)
STATUS_COUNTS = Table("status_counts", "status string, n_vessels long")


def _latest(*columns: str) -> Column:
    """Aggregate to the values at the latest timestamp, breaking ties by the smallest values."""
    return F.min(F.struct((-F.unix_micros("instant")).alias("age"), *columns))


def maintain_latest_positions(
    log: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each vessel's first and last fix time and last position in ``LATEST_POSITIONS``."""

    def upsert_positions(store: TableStore, updates_df: DataFrame) -> None:
        LATEST_POSITIONS.write(store, updates_df)

    positions = select_complete_reports(
        log,
        "mmsi",
        instant=fields.instant(),
        longitude=fields.longitude(),
        latitude=fields.latitude(),
    )
    vessels = (
        positions.groupBy("mmsi")
        .agg(
            F.min("instant").alias("first_time"),
            F.max("instant").alias("last_time"),
            _latest("longitude", "latitude").alias("latest"),
        )
        .select(
            "mmsi", "first_time", "last_time", "latest.longitude", "latest.latitude"
        )
    )
    return start_incremental_query(vessels, root, upsert_positions, interval)


def maintain_status_counts(
    log: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain vessel counts by latest reported status in ``STATUS_COUNTS``.

    ``VESSEL_STATUSES`` is the only state. It determines which count to decrement on an update.
    """

    def update_statuses(store: TableStore, reports: DataFrame) -> None:
        incoming = reports.groupBy("mmsi").agg(_latest("status").alias("current"))
        buckets = VESSEL_STATUSES.table.partitions_of(reports)
        existing = VESSEL_STATUSES.read(store, buckets, incoming.select("mmsi")).toDF(
            "mmsi", "former"
        )
        needs_update = F.col("former").isNull() | (F.col("current") < F.col("former"))
        with cached(
            existing.join(incoming, "mmsi", "right").filter(needs_update)
        ) as updates_df:
            deltas = updates_df.selectExpr(
                "stack(2, current.status, 1, former.status, -1)"
            )
            store.add_counts(
                STATUS_COUNTS, deltas.toDF("status", "n_vessels").dropna(), ["status"]
            )
            VESSEL_STATUSES.write(store, updates_df.drop("former"))

    reports = select_complete_reports(log, "mmsi", "status", instant=fields.instant())
    return start_incremental_query(reports, root, update_statuses, interval)

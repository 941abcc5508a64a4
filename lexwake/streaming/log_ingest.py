"""Streaming ingestion of delivered log files into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexwake.functions import fields
from lexwake.sources.deliveries import parse_deliveries
from lexwake.sources.log import LOG_COLUMNS, LOG_SCHEMA
from lexwake.sources.store import Table, TableStore
from lexwake.streaming.runner import start_incremental_query

REPORTS = Table("reports", f"{LOG_SCHEMA}, date date", "date")


def maintain_log(
    deliveries: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Append reports to ``REPORTS``, dropping duplicates regardless of how late they arrive.

    The streaming state holds a SHA-256 digest of each report, so deduplication needs no table scan.
    """

    def append_reports(store: TableStore, new_reports: DataFrame) -> None:
        store.append(REPORTS, new_reports)

    digest = F.unhex(F.sha2(F.to_json(F.array(*LOG_COLUMNS)), 256))
    reports = parse_deliveries(deliveries).withColumn("digest", digest)
    deduplicated_df = reports.dropDuplicates(["digest"])
    output_df = deduplicated_df.select(*LOG_COLUMNS, fields.day().alias("date"))
    return start_incremental_query(output_df, root, append_reports, interval)

"""Streaming metrics per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexwake.functions import fields
from lexwake.functions.fields import all_not_null
from lexwake.operators.vessels.reports import (
    station_day_positions,
    select_complete_reports,
)
from lexwake.operators.vessels.two_stations import (
    DEFAULT_STATIONS,
    Stations,
    extract_sightings,
)
from lexwake.sources.store import Table, TableStore, utc_day_number
from lexwake.streaming.runner import start_incremental_query

POSITION_COUNTS = Table(
    "counts",
    "station string, date date, unique_tracked_pos long",
    "trunc(date, 'month')",
)
DEVIATION_WINDOWS = Table(
    "windows",
    "station string, window_start timestamp, n_reports long, avg_deviation double",
    utc_day_number("window_start"),
)
ALERTS = Table("alerts", "mmsi string, date date", "trunc(date, 'month')")


def maintain_position_counts(
    log: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct position counts per station and day in ``POSITION_COUNTS``.

    Previously seen positions are held in streaming state; each batch looks up only its own keys.
    """

    def count_new_positions(store: TableStore, new_positions: DataFrame) -> None:
        deltas = new_positions.select(
            "station", "date", F.lit(1).alias("unique_tracked_pos")
        )
        store.add_counts(POSITION_COUNTS, deltas, ["station", "date"])

    return start_incremental_query(
        station_day_positions(log).dropDuplicates(), root, count_new_positions, interval
    )


def maintain_deviation_windows(
    log: DataFrame,
    root: str,
    interval: str | None = None,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain ``DEVIATION_WINDOWS``: heading-course deviation per station and sliding window."""

    def upsert_windows(store: TableStore, updates_df: DataFrame) -> None:
        store.upsert(DEVIATION_WINDOWS, updates_df, ["station", "window_start"])

    # Wrap in a struct so reports with a null deviation pass the null filter and are still counted.
    reading = F.struct(fields.linear_deviation().alias("deviation"))
    windows = (
        select_complete_reports(
            log, "station", instant=fields.instant(), reading=reading
        )
        .groupBy("station", F.window("instant", length, slide))
        .agg(
            F.count("*").alias("n_reports"),
            F.avg("reading.deviation").alias("avg_deviation"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    return start_incremental_query(windows, root, upsert_windows, interval)


def maintain_both_station_alerts(
    log: DataFrame,
    root: str,
    interval: str | None = None,
    stations: Stations = DEFAULT_STATIONS,
) -> StreamingQuery:
    """Append a vessel and date to ``ALERTS`` as soon as both stations have sighted it that day.

    Sightings are deduplicated per station before aggregation, so the count changes at most twice
    and reaches 2 exactly once.
    """

    def append_alerts(store: TableStore, alerts: DataFrame) -> None:
        store.append(ALERTS, alerts)

    seen_by_both_df = (
        extract_sightings(log, stations)
        .filter(all_not_null("mmsi", "date"))
        .dropDuplicates()
        .groupBy("mmsi", "date")
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )
    return start_incremental_query(seen_by_both_df, root, append_alerts, interval)

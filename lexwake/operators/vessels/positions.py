"""Counts of distinct tracked positions. Positions are compared as strings: 25.1 and 25.10 differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.operators.vessels.reports import (
    station_day_positions,
    select_complete_reports,
    vessel_positions,
)
from lexwake.scaling.ranking import rank_by_count, top_k_per_group


def positions_per_station_day(log: DataFrame) -> DataFrame:
    """``(station, date, unique_tracked_pos)``; two vessels at one point count once."""
    return (
        station_day_positions(log)
        .groupBy("station", "date")
        .agg(F.count_distinct("tracked_position").alias("unique_tracked_pos"))
    )


def _count_positions(reports: DataFrame, *keys: str) -> DataFrame:
    distinct_count = F.count_distinct("tracked_position").alias("no_tracked_positions")
    return reports.groupBy(*keys).agg(distinct_count)


def most_tracked_vessels(log: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` vessels as ``(mmsi, no_tracked_positions)``; lowest MMSI breaks ties."""
    counts = _count_positions(vessel_positions(log), "mmsi")
    return counts.orderBy(F.desc("no_tracked_positions"), "mmsi").limit(k)


def positions_per_vessel(log: DataFrame) -> DataFrame:
    """Return ``(mmsi, no_tracked_positions, rank)`` for all vessels; tied vessels share a rank."""
    return rank_by_count(
        _count_positions(vessel_positions(log), "mmsi"), "no_tracked_positions"
    )


def top_vessels_per_station_day(log: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(station, date, rank, mmsi, no_tracked_positions)``, top ``k`` per station-day."""
    reports = select_complete_reports(
        vessel_positions(log), "station", "mmsi", "tracked_position", date=fields.day()
    )
    counts = _count_positions(reports, "station", "date", "mmsi")
    top_vessels = top_k_per_group(
        counts, ["station", "date"], [F.desc("no_tracked_positions"), "mmsi"], k
    )
    return top_vessels.select("station", "date", "rank", "mmsi", "no_tracked_positions")

"""Vessels observed by both of two given stations on the same day.

A *sighting* is a report from either station with a non-null timestamp and speed, even if they
cannot be parsed. A vessel *qualifies* if both stations sighted it on the same day. Unparseable
timestamps are grouped under a null date, which is treated as a single day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.functions.fields import all_not_null
from lexwake.functions.numbers import parse_float32
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.joins import broadcast_if_small

Stations = tuple[str, str]

# The two neighbouring stations compared by default.
DEFAULT_STATIONS: Stations = ("8006", "10003")


def filter_by_stations(
    log: DataFrame, stations: Stations = DEFAULT_STATIONS
) -> DataFrame:
    """Return the reports received by either station."""
    return log.filter(F.col("station").isin(*stations))


def _is_sighting(stations: Stations) -> Column:
    return F.col("station").isin(*stations) & all_not_null(
        "timestamp", "speedoverground"
    )


def _seen_by_both(stations: Stations) -> Column:
    """Return an aggregate expression that is true if a group has reports from both stations.

    Assumes the group contains no reports from other stations.
    """
    is_first_station = F.col("station") == stations[0]
    return F.bool_or(is_first_station) & F.bool_or(~is_first_station)


def extract_sightings(
    log: DataFrame, stations: Stations = DEFAULT_STATIONS
) -> DataFrame:
    """Return ``(mmsi, date, station)`` for each sighting."""
    return log.filter(_is_sighting(stations)).select(
        "mmsi", fields.day().alias("date"), "station"
    )


def _count_stations(log: DataFrame, stations: Stations) -> DataFrame:
    n_stations = F.when(_seen_by_both(stations), 2).otherwise(1)
    return (
        extract_sightings(log, stations)
        .groupBy("mmsi", "date")
        .agg(n_stations.alias("n_stations"))
    )


def stations_per_vessel_day(
    log: DataFrame, stations: Stations = DEFAULT_STATIONS
) -> DataFrame:
    """Return ``(mmsi, date, n_stations)`` per vessel-day, sorted by descending station count."""
    # Secondary sort keys avoid skew by spreading rows with the same count across partitions.
    return _count_stations(log, stations).orderBy(F.desc("n_stations"), "mmsi", "date")


def qualifying_vessel_days(
    log: DataFrame, stations: Stations = DEFAULT_STATIONS
) -> DataFrame:
    """Return ``(mmsi, date)`` for each day on which both stations sighted a vessel."""
    station_counts = _count_stations(log.filter(all_not_null("mmsi")), stations)
    return station_counts.filter(F.col("n_stations") == 2).drop("n_stations")


def reports_of_qualifying_vessels(
    log: DataFrame, stations: Stations = DEFAULT_STATIONS
) -> DataFrame:
    """Return all reports of qualifying vessels, unchanged, across all stations and days."""
    vessels = broadcast_if_small(
        qualifying_vessel_days(log, stations).select("mmsi").distinct()
    )
    return log.join(vessels, "mmsi", "left_semi").select(*log.columns)


def avg_sog_at_both_stations(
    log: DataFrame, stations: Stations = DEFAULT_STATIONS
) -> DataFrame:
    """Return ``(mmsi, avg_sog)``, the mean speed over *all* reports of each qualifying vessel.

    Speeds are parsed as 32-bit floats with no range check. Speeds and sightings are aggregated in
    a single scan, which avoids joining or shuffling the full log.
    """
    is_sighting = _is_sighting(stations)
    speed = parse_float32(F.col("speedoverground"))
    return (
        log.filter(all_not_null("mmsi"))
        .groupBy(
            "mmsi", is_sighting.alias("sighted"), F.when(is_sighting, fields.day())
        )
        .agg(
            F.sum(speed).alias("total"),
            F.count(speed).alias("n_speeds"),
            _seen_by_both(stations).alias("by_both"),
        )
        .groupBy("mmsi")
        .agg(
            F.try_divide(F.sum("total"), F.sum("n_speeds")).alias("avg_sog"),
            F.bool_or(F.col("sighted") & F.col("by_both")).alias("qualifies"),
        )
        .filter("qualifies")
        .drop("qualifies")
    )


def same_day_sog(log: DataFrame, stations: Stations = DEFAULT_STATIONS) -> DataFrame:
    """Compute the mean speed at the two stations for each vessel-day observed by both.

    Returns ``(mmsi, date, n_reports, avg_sog)``. Unlike :func:`avg_sog_at_both_stations`, this only
    includes reports with a valid date and speed.
    """
    reports = filter_by_stations(log, stations)
    return (
        select_complete_reports(
            reports, "mmsi", "station", date=fields.day(), speed=fields.speed()
        )
        .groupBy("mmsi", "date")
        .agg(
            F.count("*").alias("n_reports"),
            F.avg("speed").alias("avg_sog"),
            _seen_by_both(stations).alias("by_both"),
        )
        .filter("by_both")
        .drop("by_both")
    )

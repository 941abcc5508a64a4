"""Receiving station metrics: overlap, redundancy, outages and handovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.functions.scores import jaccard
from lexwake.functions.times import HOUR, MINUTE, period_index, seconds_between
from lexwake.operators.vessels.reports import (
    deduplicate_by_instant,
    select_complete_reports,
)
from lexwake.scaling.joins import explode_pairs
from lexwake.scaling.sequences import with_recent_previous


def station_pair_overlap(log: DataFrame) -> DataFrame:
    """Compute the overlap in vessel-days between pairs of stations.

    Returns ``(station_a, station_b, n_vessel_days, n_vessels, jaccard_index)``. The log is first
    aggregated to each vessel's distinct daily station sets, so only those are exploded into pairs.
    """
    station_sets = (
        select_complete_reports(log, "mmsi", "station", date=fields.day())
        .distinct()
        .groupBy("mmsi", "date")
        .agg(F.sort_array(F.collect_list("station")).alias("stations"))
        .groupBy("mmsi", "stations")
        .agg(F.count("*").alias("n_days"))
    )
    pair_counts = (
        explode_pairs(station_sets, "stations", "station_a", "station_b")
        .groupBy("station_a", "station_b")
        .agg(
            F.sum("n_days").alias("n_vessel_days"),
            F.count_distinct("mmsi").alias("n_vessels"),
        )
    )
    # A station's self-pair counts all of its vessel-days, so the maximum is the station total.
    n_a, n_b = (
        F.max("n_vessel_days").over(Window.partitionBy(f"station_{side}"))
        for side in "ab"
    )
    pair_scores = pair_counts.withColumn(
        "jaccard_index", jaccard(F.col("n_vessel_days"), n_a, n_b)
    )
    return pair_scores.filter(F.col("station_a") != F.col("station_b"))


def station_redundancy(log: DataFrame) -> DataFrame:
    """Count each station's signals and how many of them no other station received.

    Returns ``(station, n_signals, n_sole, sole_share)``. A signal is keyed by vessel and parsed
    timestamp, regardless of the timestamp's original format.
    """
    return (
        select_complete_reports(log, "mmsi", "station", instant=fields.instant())
        .groupBy("instant", "mmsi")
        .agg(F.collect_set("station").alias("heard_by"))
        .select(
            F.explode("heard_by").alias("station"),
            (F.size("heard_by") == 1).alias("alone"),
        )
        .groupBy("station")
        .agg(F.count("*").alias("n_signals"), F.count_if("alone").alias("n_sole"))
        .withColumn("sole_share", F.col("n_sole") / F.col("n_signals"))
    )


def station_outages(log: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` in each station's reports.

    Returns ``(station, last_heard, next_heard, gap_seconds)``. An outage cannot fit within a time
    bucket of ``max_gap_seconds``, so only the first and last timestamp of each bucket are needed.
    By default that is at most 24 rows per station and day, regardless of report volume.
    """
    station_window = Window.partitionBy("station").orderBy("next_heard")
    gap = seconds_between(F.col("last_heard"), F.col("next_heard"))
    return (
        select_complete_reports(log, "station", instant=fields.instant())
        .groupBy("station", period_index(F.col("instant"), max_gap_seconds))
        .agg(F.min("instant").alias("next_heard"), F.max("instant").alias("period_end"))
        .select(
            "station",
            F.lag("period_end").over(station_window).alias("last_heard"),
            "next_heard",
        )
        .filter(gap > max_gap_seconds)
        .withColumn("gap_seconds", F.floor(gap))
    )


def station_handovers(log: DataFrame, max_gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Count station changes between consecutive signals from the same vessel.

    Returns ``(from_station, to_station, n_handovers, n_vessels)``.
    """
    signals = deduplicate_by_instant(log, station=F.col("station"))
    from_station = F.col("previous.station")
    to_station = F.col("current.station")
    return (
        with_recent_previous(signals, "mmsi", max_gap_seconds)
        .filter(from_station != to_station)
        .groupBy(from_station.alias("from_station"), to_station.alias("to_station"))
        .agg(
            F.count("*").alias("n_handovers"),
            F.count_distinct("mmsi").alias("n_vessels"),
        )
    )

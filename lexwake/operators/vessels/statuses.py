"""Navigational status metrics. Statuses are compared as strings, so "5" and "05" differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions.fields import STATUS, all_not_null
from lexwake.operators.vessels.reports import deduplicate_by_instant
from lexwake.scaling.sequences import sessionize


def top_statuses(log: DataFrame, k: int = 3) -> DataFrame:
    """Return ``(status, vessel_amount)`` for the top ``k`` statuses by report count."""
    return (
        log.filter(all_not_null("mmsi", "status"))
        .groupBy("status")
        .agg(F.count("*").alias("vessel_amount"))
        .orderBy(F.desc("vessel_amount"), "status")
        .limit(k)
    )


def status_counts(log: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Count reports and distinct vessels per status.

    Returns ``(status, meaning, n_reports, n_vessels)``. ``meaning`` is null for unknown statuses.
    """
    return (
        log.filter(all_not_null("mmsi", "status"))
        .groupBy("status")
        .agg(
            F.count("*").alias("n_reports"), F.count_distinct("mmsi").alias("n_vessels")
        )
        .join(status_codes, "status", "left")
        .select("status", "meaning", "n_reports", "n_vessels")
    )


def station_status_mix(log: DataFrame) -> DataFrame:
    """Return ``n_reports`` per station, with the fraction in each main status and in ``other``."""

    def fraction_where(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    status = F.col("status")
    return (
        log.filter(all_not_null("station", "mmsi", "status"))
        .groupBy("station")
        .agg(
            F.count("*").alias("n_reports"),
            *(
                fraction_where(status == code).alias(name)
                for name, code in STATUS.items()
            ),
            fraction_where(~status.isin(*STATUS.values())).alias("other"),
        )
    )


def status_spells(log: DataFrame) -> DataFrame:
    """Build each vessel's status history as validity intervals (SCD type 2).

    Returns ``(mmsi, valid_from, valid_to, status, n_instants)``. A status remains valid across
    reporting gaps until a different one is reported.
    """
    statuses = deduplicate_by_instant(log, status=F.col("status"))
    intervals = sessionize(
        statuses, "mmsi", continues=F.col("previous.status") == F.col("current.status")
    )
    return intervals.select(
        "mmsi",
        F.col("first.instant").alias("valid_from"),
        F.col("next_instant").alias("valid_to"),
        "first.status",
        F.col("n_events").alias("n_instants"),
    )

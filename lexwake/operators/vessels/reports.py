"""Parse, filter and deduplicate the reports in a raw log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.functions.fields import all_not_null
from lexwake.scaling.frames import select_once


def select_complete_reports(log: DataFrame, *names: str, **parsed: Column) -> DataFrame:
    """Select the named raw columns and parsed expressions, dropping rows where any is null."""
    parsed_cols = [expr.alias(name) for name, expr in parsed.items()]
    return select_once(log.filter(all_not_null(*names)), *names, *parsed_cols).filter(
        all_not_null(*parsed)
    )


def deduplicate_by_instant(log: DataFrame, **values: Column) -> DataFrame:
    """Return ``(mmsi, instant, *values)`` with one row per vessel and instant.

    Duplicate or corrupted signals can produce several reports for the same instant. Keeping the
    one with the smallest values makes the result independent of arrival order.
    """
    return (
        select_complete_reports(log, "mmsi", instant=fields.instant(), **values)
        # Group by instant first: this is a sort aggregate, and logs are already nearly time-ordered.
        .groupBy("instant", "mmsi")
        .agg(F.min(F.struct(*values)).alias("least"))
        .select("mmsi", "instant", "least.*")
    )


def extract_fixes(log: DataFrame) -> DataFrame:
    """Return one position fix per vessel and instant as ``(mmsi, instant, longitude, latitude)``."""
    return deduplicate_by_instant(
        log, longitude=fields.longitude(), latitude=fields.latitude()
    )


def extract_fixes_with_speed(log: DataFrame) -> DataFrame:
    """Return ``(mmsi, instant, speed, longitude, latitude)`` from reports that also have a speed."""
    return deduplicate_by_instant(
        log,
        speed=fields.speed(),
        longitude=fields.longitude(),
        latitude=fields.latitude(),
    )


def with_position_key(log: DataFrame) -> DataFrame:
    """Replace the two coordinate columns with a single string key, ``tracked_position``."""
    return log.withColumn("tracked_position", fields.position_text()).drop(
        "longitude", "latitude"
    )


def station_day_positions(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(station, date, tracked_position)`` per report with an MMSI, station and timestamp.

    Unparseable timestamps yield a null date, and missing coordinates still count as a position.
    """
    return with_position_key(
        log.filter(all_not_null("mmsi", "station", "timestamp"))
    ).select("station", fields.day().alias("date"), "tracked_position", *extra_cols)


def vessel_positions(log: DataFrame) -> DataFrame:
    """Keep reports with an MMSI and both coordinates, merging the latter into ``tracked_position``."""
    return with_position_key(log.filter(all_not_null("mmsi", "longitude", "latitude")))

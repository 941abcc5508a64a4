"""Deviation between a vessel's heading and its course over ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.functions.fields import all_not_null
from lexwake.functions.geo import angle_between
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.frames import select_once
from lexwake.scaling.ranking import exact_median

MEDIAN_BIN_DEGREES = 0.25


def heading_deviation_per_station(log: DataFrame) -> DataFrame:
    """Return ``(station, avg_deviation)`` using the linear difference of heading and course.

    Angles do not wrap around at 360 degrees, and "not available" sentinels are treated as values.
    See :func:`circular_deviation_per_station` for the angular difference.
    """
    avg_deviation = F.avg(fields.linear_deviation()).alias("avg_deviation")
    return log.filter(all_not_null("station")).groupBy("station").agg(avg_deviation)


def circular_deviation_per_station(log: DataFrame) -> DataFrame:
    """Return ``(station, n_reports, n_usable, avg_deviation)`` using angular difference (0-180)."""
    angle = angle_between(fields.heading(), fields.course()).alias("angle")
    return (
        select_once(log.filter(all_not_null("station")), "station", angle)
        .groupBy("station")
        .agg(
            F.count("*").alias("n_reports"),
            F.count("angle").alias("n_usable"),
            F.avg("angle").alias("avg_deviation"),
        )
    )


def vessel_median_deviation(log: DataFrame, min_knots: float = 2.0) -> DataFrame:
    """Return ``(mmsi, n_reports, median_deviation)`` over reports sent while under way.

    A large median deviation suggests a faulty compass.
    """
    angle = angle_between(fields.heading(), fields.course())
    reports = select_complete_reports(log, "mmsi", speed=fields.speed(), angle=angle)
    moving_reports = reports.filter(F.col("speed") >= min_knots)
    medians = exact_median(moving_reports, "mmsi", "angle", MEDIAN_BIN_DEGREES)
    return medians.toDF("mmsi", "n_reports", "median_deviation")

"""Traffic aggregates by grid cell, station and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.fields import all_not_null
from lexwake.scaling.frames import select_once


def traffic_density_grid(log: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Return ``(cell_x, cell_y, n_reports, n_vessels, avg_sog)`` for each non-empty grid cell."""
    cell_reports = select_once(
        log.filter(all_not_null("mmsi")),
        "mmsi",
        geo.cell_index(fields.longitude(), cells_per_degree).alias("cell_x"),
        geo.cell_index(fields.latitude(), cells_per_degree).alias("cell_y"),
        fields.speed().alias("speed"),
    ).filter(all_not_null("cell_x", "cell_y"))
    return cell_reports.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("n_reports"),
        F.count_distinct("mmsi").alias("n_vessels"),
        F.avg("speed").alias("avg_sog"),
    )


def _count_positions_by_level(reports: DataFrame) -> DataFrame:
    """Count distinct positions per station-day, per station, per day and overall.

    Returns ``(station, date, n_positions)``. Positions are nearly unique per report, so a cube
    would shuffle four copies of the log. Instead, the log is shuffled once by position, and each
    position is counted in every group it belongs to. The set of station-days collected per
    position is bounded by the size of the result.
    """
    null_station, null_date = (
        F.array(F.lit(None).cast(dtype)) for dtype in ("string", "date")
    )
    stations = F.array_distinct("seen.station")
    dates = F.array_distinct("seen.date")
    # arrays_zip pads the shorter array with nulls.
    subtotal_keys = [
        F.arrays_zip(*arrays).cast("array<struct<station string, date date>>")
        for arrays in (
            (stations, null_date),
            (null_station, dates),
            (null_station, null_date),
        )
    ]
    return (
        reports.filter(all_not_null("position"))
        # This aggregation sorts by its keys, and a leading hash compares much faster than a string.
        .groupBy(F.xxhash64("position"), "position")
        .agg(F.collect_set(F.struct("station", "date")).alias("seen"))
        .select(F.inline(F.concat("seen", *subtotal_keys)))
        .groupBy("station", "date")
        .agg(F.count("*").alias("n_positions"))
    )


def traffic_rollup(log: DataFrame) -> DataFrame:
    """Return ``(level, station, date, n_reports, n_vessels, n_positions)`` with exact subtotals."""
    position = F.concat("longitude", F.lit(","), "latitude").alias("position")
    reports_with_ids = log.filter(all_not_null("station", "mmsi"))
    reports = select_once(
        reports_with_ids, "station", "mmsi", fields.day().alias("date"), position
    ).filter(all_not_null("date"))
    vessel_counts = (
        reports.groupBy("station", "date", "mmsi")
        .count()
        .cube("station", "date")
        .agg(
            F.sum("count").alias("n_reports"),
            F.count_distinct("mmsi").alias("n_vessels"),
        )
    )
    level = (
        F.when(all_not_null("station", "date"), "station_day")
        .when(all_not_null("station"), "station")
        .when(all_not_null("date"), "day")
        .otherwise("total")
    )
    return (
        vessel_counts.withColumn("n_positions", F.lit(0))
        .unionByName(_count_positions_by_level(reports), allowMissingColumns=True)
        .groupBy(level.alias("level"), "station", "date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_reports", "n_vessels", "n_positions")
            )
        )
    )

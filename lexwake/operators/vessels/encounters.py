"""Detect vessels that were close to each other at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.times import MINUTE, period_index, utc_day
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.frames import select_once
from lexwake.scaling.joins import tiled_join
from lexwake.scaling.scratch import materialize

# Larger cubes replicate each position fewer times but produce more candidate pairs.
CUBE_SIDE_IN_RADII = 6

_AXES = ("x", "y", "z")


def _get_first_fix_per_minute(log: DataFrame) -> DataFrame:
    """Return each vessel's earliest fix in each clock minute as ``(mmsi, minute, place)``."""
    reports = select_complete_reports(
        log,
        "mmsi",
        instant=fields.instant(),
        longitude=fields.longitude(),
        latitude=fields.latitude(),
    )
    first_fix = F.min(F.struct("instant", "longitude", "latitude"))
    minute = period_index(F.col("instant"), MINUTE).alias("minute")
    return reports.groupBy(minute, "mmsi").agg(
        first_fix.dropFields("instant").alias("place")
    )


def _explode_to_grid_cubes(
    positions: DataFrame, side_km: float, buffer_km: float
) -> DataFrame:
    """Explode each position to one row per grid cube ``(x, y, z)`` within ``buffer_km`` of it."""
    axes = [
        axis.alias(name) for name, axis in zip(_AXES, geo.cartesian_km(F.col("place")))
    ]
    grid_positions = select_once(positions, *positions.columns, *axes)
    for name in _AXES:
        low, high = (
            F.floor((F.col(name) + offset) / side_km)
            for offset in (-buffer_km, buffer_km)
        )
        grid_positions = grid_positions.withColumn(
            name, F.explode(F.sequence(low, high)) if buffer_km else low
        )
    return grid_positions


def vessel_encounters(log: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Return ``(mmsi_a, mmsi_b, date, n_minutes, min_distance_km)`` per vessel pair and UTC day.

    Candidates are joined on minute and 3D grid cube. Unlike longitude/latitude cells, cubes have no
    discontinuity at the antimeridian and do not shrink at the poles. The tiled join handles skew
    from dense areas such as harbours.
    """
    positions = materialize(_get_first_fix_per_minute(log))
    side_km = CUBE_SIDE_IN_RADII * radius_km
    containing_cubes = _explode_to_grid_cubes(positions, side_km, 0)
    # A chord is never longer than its arc, so the radius suffices; add 1 mm for floating-point error.
    nearby_cubes = _explode_to_grid_cubes(positions, side_km, radius_km + 1e-6)
    pairs = tiled_join(
        containing_cubes.withColumnsRenamed({"mmsi": "mmsi_a", "place": "place_a"}),
        nearby_cubes.withColumnsRenamed({"mmsi": "mmsi_b", "place": "place_b"}),
        ["minute", *_AXES],
    )
    distances = select_once(
        pairs.filter(F.col("mmsi_a") < F.col("mmsi_b")),
        "mmsi_a",
        "mmsi_b",
        utc_day(F.timestamp_seconds(F.col("minute") * MINUTE)).alias("date"),
        geo.distance_km(F.col("place_a"), F.col("place_b")).alias("distance"),
    )
    return (
        distances.filter(F.col("distance") <= radius_km)
        .groupBy("mmsi_a", "mmsi_b", "date")
        .agg(
            F.count("*").alias("n_minutes"), F.min("distance").alias("min_distance_km")
        )
    )

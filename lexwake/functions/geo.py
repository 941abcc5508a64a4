"""Distances, angles and grid cells on a spherical Earth.

A *point* is a struct column with the fields ``longitude`` and ``latitude``, in degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KMH_PER_KNOT = 1.852


def point(longitude: Column, latitude: Column) -> Column:
    """Build a point struct from a longitude and a latitude."""
    return F.named_struct(F.lit("longitude"), longitude, F.lit("latitude"), latitude)


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    half_angle = F.asin(F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    # For antipodal points, rounding can push the sine slightly above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(half_angle, F.lit(math.pi / 2))


def bearing(start: Column, end: Column) -> Column:
    """Compute the initial great-circle bearing to ``end``, from -180 to 180 degrees."""
    dlon = F.radians(end["longitude"] - start["longitude"])
    start_lat = F.radians(start["latitude"])
    end_lat = F.radians(end["latitude"])
    northward = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(dlon)
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(end_lat), northward))


def angle_between(a: Column, b: Column) -> Column:
    """Return the smaller angle (0 to 180) between two compass directions in ``[0, 360)``."""
    difference = F.abs(a - b)
    return F.least(difference, 360 - difference)


def wrap_longitude(degrees: Column) -> Column:
    """Normalize a longitude or longitude difference to ``[-180, 180)``."""
    return F.pmod(degrees + 180, F.lit(360)) - 180


def offset_km(start: Column, end: Column) -> dict[str, Column]:
    """Return the ``east`` and ``north`` offsets of ``end`` from a nearby ``start``."""
    dlon = wrap_longitude(end["longitude"] - start["longitude"])
    return {
        "east": dlon * KM_PER_DEGREE * F.cos(F.radians(start["latitude"])),
        "north": (end["latitude"] - start["latitude"]) * KM_PER_DEGREE,
    }


def cross_track_km(place: Column, start: Column, end: Column) -> Column:
    """Return a point's distance from the line through two nearby points; null if they coincide."""
    offset = offset_km(start, place)
    track = offset_km(start, end)
    area = F.abs(offset["east"] * track["north"] - offset["north"] * track["east"])
    return F.try_divide(area, F.hypot(*track.values()))


def interpolate_point(start: Column, end: Column, fraction: Column) -> Column:
    """Interpolate linearly from ``start`` to a nearby ``end``, handling antimeridian crossings."""
    dlon = wrap_longitude(end["longitude"] - start["longitude"])
    dlat = end["latitude"] - start["latitude"]
    return point(
        wrap_longitude(start["longitude"] + fraction * dlon),
        start["latitude"] + fraction * dlat,
    )


def cartesian_km(place: Column) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``(x, y, z)``."""
    lon_rad = F.radians(place["longitude"])
    lat_rad = F.radians(place["latitude"])
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )


def cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid column or row index of a coordinate."""
    return F.floor(degrees * cells_per_degree).cast("int")


def cell_id(cell_x: Column, cell_y: Column) -> Column:
    """Pack cell indexes into a 64-bit id that sorts like ``(cell_x, cell_y)``."""
    return F.shiftleft(cell_x.cast("long"), 32) + cell_y


def point_to_cell_id(place: Column, cells_per_degree: int) -> Column:
    """Return the id of the grid cell containing a point."""
    return cell_id(
        cell_index(place["longitude"], cells_per_degree),
        cell_index(place["latitude"], cells_per_degree),
    )


def cell_indexes(cell: Column) -> tuple[Column, Column]:
    """Unpack a cell id into ``cell_x`` and ``cell_y`` columns."""
    cell_x = F.shiftright(cell + 2**31, 32)
    cell_y = cell - F.shiftleft(cell_x, 32)
    return cell_x.cast("int").alias("cell_x"), cell_y.cast("int").alias("cell_y")


def cell_centre(cell: Column, cells_per_degree: int) -> Column:
    """Return the centre point of a grid cell."""
    cell_x, cell_y = cell_indexes(cell)
    return point((cell_x + 0.5) / cells_per_degree, (cell_y + 0.5) / cells_per_degree)

"""Detect shipping lanes by grouping voyages with the same endpoints and route.

A *voyage* runs between two consecutive stops of a vessel. Each is resampled to a fixed number of
evenly spaced waypoints, which makes voyages comparable point by point regardless of speed. Voyages
are grouped by their start, end and midpoint cells, which avoids pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions import geo
from lexwake.functions.times import DAY, HOUR, period_index, seconds_between
from lexwake.operators.vessels.reports import extract_fixes_with_speed
from lexwake.operators.vessels.stops import pair_consecutive_stops, vessel_stops
from lexwake.operators.vessels.tracks import (
    MAX_GAP_SECONDS,
    MAX_SPEED_KMH,
    leg_km,
    leg_kmh,
)
from lexwake.scaling.joins import prepare_for_skew_join
from lexwake.scaling.scratch import materialize
from lexwake.scaling.sequences import SLICE_SECONDS, gap_seconds, with_previous

N_SEGMENTS = 20
UNASSIGNED = "unassigned"

_LANE_KEY = ["from_place", "to_place", "way"]
_MM_PER_KM = 1_000_000


def _position_fix(timestamp: Column, position: Column) -> Column:
    return F.struct(
        timestamp.alias("instant"),
        position["longitude"].alias("longitude"),
        position["latitude"].alias("latitude"),
    )


def extract_voyages(log: DataFrame) -> DataFrame:
    """Return ``(voyage, first, last, hours)`` for each pair of consecutive stops of a vessel.

    ``voyage`` is the key ``(mmsi, departure)``; ``first`` and ``last`` are its endpoint fixes.
    """
    origin = F.col("origin")
    destination = F.col("destination")
    return pair_consecutive_stops(vessel_stops(log)).select(
        F.struct("mmsi", origin["end_time"].alias("departure")).alias("voyage"),
        _position_fix(origin["end_time"], origin).alias("first"),
        _position_fix(destination["start_time"], destination).alias("last"),
        (seconds_between(origin["end_time"], destination["start_time"]) / HOUR).alias(
            "hours"
        ),
    )


def _drop_outlier_fixes(log: DataFrame) -> DataFrame:
    """Return ``(mmsi, fix)``, dropping fixes that have an impossibly fast leg and no valid one."""
    exceeds_max_speed = leg_kmh() > MAX_SPEED_KMH
    is_valid_leg = F.when(exceeds_max_speed, False).when(
        gap_seconds() <= MAX_GAP_SECONDS, True
    )
    return (
        with_previous(extract_fixes_with_speed(log).drop("speed"), "mmsi")
        .withColumn("is_sound", is_valid_leg)
        .withColumn("fix", F.explode(F.array_compact(F.array("previous", "current"))))
        .groupBy("mmsi", "fix")
        .agg(F.bool_or("is_sound").eqNullSafe(False).alias("is_stray"))
        .filter(~F.col("is_stray"))
    )


def _build_voyage_legs(log: DataFrame, voyages: DataFrame) -> DataFrame:
    """Return ``(voyage, previous, current, slice, mm)`` for each leg of a voyage.

    Distances are integer millimetres, so their sums are exact and independent of row order.
    """
    days = F.sequence(
        *(period_index(F.col(f"{end}.instant"), DAY) for end in ("first", "last"))
    )
    en_route_fixes = (
        _drop_outlier_fixes(log)
        .withColumn("day", period_index(F.col("fix.instant"), DAY))
        .join(
            voyages.select("*", "voyage.mmsi", F.explode(days).alias("day")),
            ["mmsi", "day"],
        )
        .filter("fix.instant > first.instant AND fix.instant < last.instant")
        .select("voyage", "fix.*")
    )
    endpoints = voyages.select("voyage", F.inline(F.array("first", "last")))
    legs = with_previous(
        materialize(en_route_fixes.union(endpoints)), "voyage"
    ).withColumns(
        {
            "slice": period_index(F.col("current.instant"), SLICE_SECONDS),
            "mm": F.ceil(leg_km() * _MM_PER_KM),
        }
    )
    return legs.filter(F.col("mm") > 0)


def build_voyage_routes(log: DataFrame, voyages: DataFrame) -> DataFrame:
    """Return ``(voyage, route)`` with evenly spaced waypoints, interpolating across reporting gaps.

    Cumulative distance is computed per time slice, so no task has to sort an entire long voyage.
    """
    legs = materialize(_build_voyage_legs(log, voyages))
    voyage_window = Window.partitionBy("voyage")
    slices = legs.groupBy("voyage", "slice").agg(F.sum("mm").alias("slice_mm"))
    slices = slices.withColumns(
        {
            "before": F.sum("slice_mm").over(voyage_window.orderBy("slice"))
            - F.col("slice_mm"),
            "total": F.sum("slice_mm").over(voyage_window),
        }
    )
    slice_window = Window.partitionBy("voyage", "slice").orderBy("current.instant")
    # Each leg emits the waypoints in (start, end]; the first leg also emits waypoint 0.
    first_index = F.expr(
        f"if(sailed = mm, 0, (sailed - mm) * {N_SEGMENTS} div total + 1)"
    )
    last_index = F.expr(f"sailed * {N_SEGMENTS} div total")
    fraction_from_end = (
        F.col("sailed") - F.col("mark") / N_SEGMENTS * F.col("total")
    ) / F.col("mm")
    return (
        legs.join(slices, ["voyage", "slice"])
        .withColumn("sailed", F.col("before") + F.sum("mm").over(slice_window))
        .filter(first_index <= last_index)
        .withColumn("mark", F.explode(F.sequence(first_index, last_index)))
        .withColumn(
            "waypoint",
            geo.interpolate_point(
                F.col("current"), F.col("previous"), fraction_from_end
            ),
        )
        .groupBy("voyage")
        .agg(
            F.sort_array(F.collect_list(F.struct("mark", "waypoint")))[
                "waypoint"
            ].alias("route")
        )
    )


def _find_peak_cells(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, cell, peak)``, mapping each cell to the busiest in its 3x3 neighbourhood.

    This merges a harbour or lane that straddles a cell boundary without chaining distant ones.
    """
    offsets = [
        geo.cell_id(F.lit(east), F.lit(north))
        for east in (-1, 0, 1)
        for north in (-1, 0, 1)
    ]
    return prepare_for_skew_join(
        visits.groupBy(*keys, F.col("cell").alias("peak"))
        .count()
        .withColumn("step", F.explode(F.array(*offsets)))
        .groupBy(*keys, (F.col("peak") + F.col("step")).alias("cell"))
        .agg(F.max(F.struct("count", "peak"))["peak"].alias("peak"))
    )


def _assign_lanes(routes: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add the lane key to each route and reverse inbound routes to match the lane's direction."""

    def waypoint_cell(index: int) -> Column:
        return geo.point_to_cell_id(F.col("route")[index], cells_per_degree)

    endpoint_peaks = _find_peak_cells(
        routes.select(
            F.explode(F.array(waypoint_cell(0), waypoint_cell(N_SEGMENTS))).alias(
                "cell"
            )
        ),
        [],
    )
    is_outbound = F.col("start") <= F.col("end")
    oriented = (
        routes.withColumns(
            {"start_cell": waypoint_cell(0), "end_cell": waypoint_cell(N_SEGMENTS)}
        )
        .join(endpoint_peaks.toDF("start_cell", "start"), "start_cell")
        .join(endpoint_peaks.toDF("end_cell", "end"), "end_cell")
        .select(
            "voyage",
            is_outbound.alias("outbound"),
            F.least("start", "end").alias("from_place"),
            F.greatest("start", "end").alias("to_place"),
            waypoint_cell(N_SEGMENTS // 2).alias("cell"),
            F.when(is_outbound, F.col("route"))
            .otherwise(F.reverse("route"))
            .alias("route"),
        )
    )
    endpoint_keys = _LANE_KEY[:2]
    return oriented.join(
        _find_peak_cells(oriented, endpoint_keys).withColumnRenamed("peak", "way"),
        [*endpoint_keys, "cell"],
    )


def _explode_waypoints(routes: DataFrame) -> DataFrame:
    return routes.select("*", F.posexplode("route").alias("mark", "waypoint"))


def _compute_centre_lines(routes: DataFrame, cells_per_degree: int) -> DataFrame:
    """Compute each lane's centre line as the approximate median of each waypoint.

    Longitudes are taken relative to the lane's midpoint to handle antimeridian crossings.
    """
    mid_longitude = geo.cell_centre(F.col("way"), cells_per_degree)["longitude"]
    relative_longitude = geo.wrap_longitude(F.col("waypoint.longitude") - mid_longitude)
    centre = geo.point(
        geo.wrap_longitude(
            F.percentile_approx(relative_longitude, 0.5) + mid_longitude
        ),
        F.percentile_approx("waypoint.latitude", 0.5),
    )
    sorted_centres = F.sort_array(F.collect_list(F.struct("mark", "centre")))
    return (
        _explode_waypoints(routes)
        .groupBy(*_LANE_KEY, "mark")
        .agg(centre.alias("centre"))
        .groupBy(*_LANE_KEY)
        .agg(sorted_centres["centre"].alias("centre_line"))
    )


def _compute_lane_geometry(routes: DataFrame, centre_lines: DataFrame) -> DataFrame:
    """Return the ``centre_line``, ``width_km`` and ``length_km`` of each lane."""
    line = F.col("centre_line")
    segment = F.least("mark", F.lit(N_SEGMENTS - 1))
    cross_track_km = geo.cross_track_km(
        F.col("waypoint"), line[segment], line[segment + 1]
    )
    length_km = F.aggregate(
        F.sequence(F.lit(1), F.lit(N_SEGMENTS)),
        F.lit(0.0),
        lambda acc, i: acc + geo.distance_km(line[i - 1], line[i]),
    )
    return (
        _explode_waypoints(routes.join(prepare_for_skew_join(centre_lines), _LANE_KEY))
        .groupBy(*_LANE_KEY)
        .agg(
            F.any_value(line).alias("centre_line"),
            (2 * F.percentile_approx(cross_track_km, 0.9)).alias("width_km"),
        )
        .withColumn("length_km", length_km)
    )


def shipping_lanes(
    log: DataFrame,
    min_voyages: int = 3,
    min_km: float = 5.0,
    cells_per_degree: int = 16,
) -> DataFrame:
    """Return one row per lane with its ``lane_id``, traffic, ``centre_line`` and dimensions.

    ``width_km`` is the width of the band around the centre line that contains 90% of waypoints.
    ``n_outbound`` is how many of the ``n_voyages`` travel in the direction of the centre line.

    Every voyage is counted once. The ``UNASSIGNED`` row has no geometry and covers voyages that end
    less than ``min_km`` from their start or follow a route with fewer than ``min_voyages`` voyages.
    """
    voyages = materialize(extract_voyages(log))
    eligible_voyages = voyages.filter(
        geo.distance_km(F.col("first"), F.col("last")) >= min_km
    )
    routes = materialize(build_voyage_routes(log, eligible_voyages))
    routes = materialize(_assign_lanes(routes, cells_per_degree))
    cell_labels = [F.concat_ws(",", *geo.cell_indexes(F.col(key))) for key in _LANE_KEY]
    lanes = routes.groupBy(*_LANE_KEY).count().filter(F.col("count") >= min_voyages)
    lanes = prepare_for_skew_join(
        lanes.withColumn("lane_id", F.format_string("%s to %s via %s", *cell_labels))
    )
    traffic = (
        voyages.join(routes.join(lanes, _LANE_KEY), "voyage", "left")
        .groupBy(F.coalesce("lane_id", F.lit(UNASSIGNED)).alias("lane_id"))
        .agg(
            F.count("*").alias("n_voyages"),
            F.count_if("outbound").alias("n_outbound"),
            F.count_distinct("voyage.mmsi").alias("n_vessels"),
            F.avg("hours").alias("avg_hours"),
        )
    )
    geometry = _compute_lane_geometry(
        routes, _compute_centre_lines(routes, cells_per_degree)
    ).join(lanes, _LANE_KEY)
    return traffic.join(geometry.drop(*_LANE_KEY, "count"), "lane_id", "left")

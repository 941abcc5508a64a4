"""Station coverage, and vessel reporting gaps that poor reception does not explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.times import MINUTE, period_index
from lexwake.operators.vessels.reports import extract_fixes, select_complete_reports
from lexwake.operators.vessels.tracks import (
    MAX_GAP_SECONDS,
    MAX_SPEED_KMH,
    leg_km,
    leg_kmh,
)
from lexwake.scaling.joins import prepare_for_skew_join
from lexwake.scaling.ranking import exact_median, exact_percentile
from lexwake.scaling.scratch import materialize
from lexwake.scaling.sequences import gap_seconds, with_previous

COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]

_SLOTS_PER_PAGE = 256


def station_coverage(log: DataFrame, percent: int = 95) -> DataFrame:
    """Return ``(station, sector, centre_longitude, centre_latitude, n_positions, reach_km)``.

    A station's centre is the exact median of its distinct positions. ``reach_km`` is the smallest
    radius from the centre that contains ``percent`` percent of the positions in a compass sector.
    """
    reports = select_complete_reports(
        log, "station", longitude=fields.longitude(), latitude=fields.latitude()
    )
    positions = materialize(reports.distinct())
    median_lon, median_lat = (
        exact_median(positions, "station", axis, 2**-8)
        .drop("n")
        .toDF("station", f"centre_{axis}")
        for axis in ("longitude", "latitude")
    )
    centres = materialize(median_lon.join(median_lat, "station"))
    centre = geo.point(F.col("centre_longitude"), F.col("centre_latitude"))
    position = F.struct("longitude", "latitude")
    sector_index = F.pmod(
        F.floor(geo.bearing(centre, position) / 45 + 0.5), F.lit(8)
    ).cast("int")
    distances = positions.join(centres, "station").select(
        "station",
        F.get(F.lit(COMPASS_POINTS), sector_index).alias("sector"),
        geo.distance_km(centre, position).alias("reach_km"),
    )
    sector_ranges = exact_percentile(
        distances, ["station", "sector"], "reach_km", 0.25, percent
    )
    return sector_ranges.join(centres, "station").select(
        "station",
        "sector",
        *centres.columns[1:],
        F.col("n").alias("n_positions"),
        "reach_km",
    )


def dark_periods(
    log: DataFrame,
    min_km: float = 1.0,
    slot_seconds: int = 10 * MINUTE,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Find reporting gaps during which a vessel moved.

    Returns ``(mmsi, last_seen, next_seen, distance_km, n_slots, n_covered, suspect)``. ``n_slots``
    counts the time slots inside the gap, and ``n_covered`` those in which another vessel reported
    from the cell where the gap began. A gap is ``suspect`` if more than half its slots are covered.
    """
    fixes = materialize(extract_fixes(log))
    slot = period_index(F.col("instant"), slot_seconds)
    cell = geo.point_to_cell_id(
        F.struct("longitude", "latitude"), cells_per_degree
    ).alias("cell")
    coverage = fixes.groupBy(cell, F.floor(slot / _SLOTS_PER_PAGE).alias("page"))
    coverage = prepare_for_skew_join(coverage.agg(F.collect_set(slot).alias("slots")))

    is_dark_period = (
        (gap_seconds() > MAX_GAP_SECONDS)
        & (leg_km() > min_km)
        & (leg_kmh() <= MAX_SPEED_KMH)
    )
    first_slot = period_index(F.col("last_seen"), slot_seconds) + 1
    last_slot = period_index(F.col("next_seen"), slot_seconds) - 1
    gap_pages = F.sequence(
        F.floor(first_slot / _SLOTS_PER_PAGE), F.floor(last_slot / _SLOTS_PER_PAGE)
    )
    n_covered = F.array_size(
        F.filter("slots", lambda x: x.between(first_slot, last_slot))
    )
    return (
        with_previous(fixes, "mmsi")
        .filter(is_dark_period)
        .select(
            "mmsi",
            F.col("previous.instant").alias("last_seen"),
            F.col("current.instant").alias("next_seen"),
            leg_km().alias("distance_km"),
            geo.point_to_cell_id(F.col("previous"), cells_per_degree).alias("cell"),
        )
        .withColumn("n_slots", F.greatest(last_slot - first_slot + 1, F.lit(0)))
        .withColumn("page", F.explode(gap_pages))
        .join(coverage, ["cell", "page"], "left")
        .groupBy("mmsi", "last_seen", "next_seen", "distance_km", "n_slots")
        .agg(F.coalesce(F.sum(n_covered), F.lit(0)).alias("n_covered"))
        .withColumn("suspect", 2 * F.col("n_covered") > F.col("n_slots"))
    )

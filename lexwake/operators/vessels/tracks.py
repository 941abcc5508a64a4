"""Vessel tracks built from time-ordered fixes. A *leg* connects two consecutive fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions.geo import distance_km
from lexwake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    seconds_between,
)
from lexwake.operators.vessels.reports import extract_fixes
from lexwake.scaling.sequences import (
    gap_seconds,
    sessionize,
    with_previous,
    with_recent_previous,
)

MAX_GAP_SECONDS = 30 * MINUTE
MAX_SPEED_KMH = 120.0


def leg_km() -> Column:
    """Return the distance in km from the ``previous`` fix to the ``current`` one."""
    return distance_km(F.col("previous"), F.col("current"))


def leg_kmh() -> Column:
    """Return the leg's implied speed in km/h."""
    return F.try_divide(leg_km(), gap_seconds() / HOUR)


def vessel_tracks(
    log: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Return ``(mmsi, start_time, end_time, n_fixes, distance_km)`` for each continuous track.

    A gap longer than ``max_gap_seconds`` or a leg faster than ``max_speed_kmh`` starts a new track.
    """
    is_plausible = (gap_seconds() <= max_gap_seconds) & (leg_kmh() <= max_speed_kmh)
    return sessionize(
        extract_fixes(log), "mmsi", continues=is_plausible, step=leg_km()
    ).select(
        "mmsi",
        F.col("first.instant").alias("start_time"),
        F.col("last.instant").alias("end_time"),
        F.col("n_events").alias("n_fixes"),
        F.col("total").alias("distance_km"),
    )


def position_jumps(
    log: DataFrame, min_distance_km: float = 1.0, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Find implausible legs that exceed both the speed and distance thresholds.

    Returns ``(mmsi, from_time, to_time, distance_km, speed_kmh)``.
    """
    legs = with_previous(extract_fixes(log), "mmsi").select(
        "mmsi",
        F.col("previous.instant").alias("from_time"),
        F.col("current.instant").alias("to_time"),
        leg_km().alias("distance_km"),
        leg_kmh().alias("speed_kmh"),
    )
    exceeds_max_speed = F.col("speed_kmh") > max_speed_kmh
    return legs.filter(exceeds_max_speed & (F.col("distance_km") > min_distance_km))


def resample_tracks(
    log: DataFrame,
    step_seconds: int = 10 * MINUTE,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Resample vessel positions at fixed UTC intervals.

    Returns ``(mmsi, mark_time, longitude, latitude, interpolated)``. Coordinates are linearly
    interpolated along each leg. Gaps longer than ``max_gap_seconds`` are not filled.
    """
    previous = F.col("previous")
    current = F.col("current")
    # A leg covers the sample times in (start, end]. A fix with no preceding leg produces a sample
    # only if it falls exactly on a sample time.
    fallback_start = F.timestamp_micros(F.unix_micros(current["instant"]) - 1)
    first_idx = (
        period_index(F.coalesce(previous["instant"], fallback_start), step_seconds) + 1
    )
    last_idx = period_index(current["instant"], step_seconds)
    sample_time = F.timestamp_micros(F.col("mark") * (step_seconds * MICROS_PER_SECOND))

    is_interpolated = sample_time != current["instant"]
    fraction = seconds_between(previous["instant"], sample_time) / gap_seconds()

    def interpolate_coordinate(name: str) -> Column:
        interpolated_value = (
            previous[name] + (current[name] - previous[name]) * fraction
        )
        return (
            F.when(is_interpolated, interpolated_value)
            .otherwise(current[name])
            .alias(name)
        )

    return (
        with_recent_previous(extract_fixes(log), "mmsi", max_gap_seconds)
        .withColumn(
            "mark",
            F.explode(F.when(first_idx <= last_idx, F.sequence(first_idx, last_idx))),
        )
        .select(
            "mmsi",
            sample_time.alias("mark_time"),
            interpolate_coordinate("longitude"),
            interpolate_coordinate("latitude"),
            is_interpolated.alias("interpolated"),
        )
    )

"""Douglas-Peucker simplification of each vessel's daily path."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions.times import DAY, period_index
from lexwake.operators.vessels.reports import extract_fixes
from lexwake.scaling.frames import union_all
from lexwake.scaling.joins import prepare_for_skew_join
from lexwake.scaling.scratch import materialize, materialize_and_measure

# Distances within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-12

# Maximum number of fixes in a section that is simplified in a single task.
MAX_SECTION_FIXES = 250_000

# A section is the part of a path between two fixes that are known to be retained.
_SECTION = ["mmsi", "section"]
_FIXES_TYPE = "array<struct<micros long, longitude double, latitude double>>"


def _simplify_sections(sections: Column, tolerance: float) -> Column:
    """Simplify arrays of fixes, vectorized across all sections in an Arrow batch."""

    def segment_distances(point_vec: np.ndarray, segment_vec: np.ndarray) -> np.ndarray:
        length_sq = segment_vec.real**2 + segment_vec.imag**2
        projection = (point_vec * segment_vec.conj()).real / np.where(
            length_sq > 0, length_sq, 1
        )
        return np.abs(point_vec - projection.clip(0, 1) * segment_vec)

    def simplify(batch: pa.Array) -> pa.Array:
        fixes = batch.flatten()
        points = (
            fixes.field("longitude").to_numpy()
            + 1j * fixes.field("latitude").to_numpy()
        )
        offsets = np.concatenate([[0], np.cumsum(batch.value_lengths().to_numpy())])
        first, last = offsets[:-1], offsets[1:] - 1
        keep_mask = np.zeros(len(points), dtype=bool)
        keep_mask[first] = keep_mask[last] = True

        while (has_interior := last - first > 1).any():
            first = first[has_interior]
            last = last[has_interior]
            sizes = last - first - 1
            group_starts = np.cumsum(sizes) - sizes
            interior_idx = np.arange(sizes.sum()) + np.repeat(
                first + 1 - group_starts, sizes
            )
            point_vec = points[interior_idx] - np.repeat(points[first], sizes)
            distances = segment_distances(
                point_vec, np.repeat(points[last] - points[first], sizes)
            )
            max_distances = np.maximum.reduceat(distances, group_starts)
            is_farthest = distances >= np.repeat(max_distances - TIE_TOLERANCE, sizes)
            candidate_idx = np.where(is_farthest, interior_idx, len(points))
            needs_split = max_distances > tolerance + TIE_TOLERANCE
            pivots = np.minimum.reduceat(candidate_idx, group_starts)[needs_split]
            keep_mask[pivots] = True
            first = np.append(first[needs_split], pivots)
            last = np.append(pivots, last[needs_split])

        n_kept_before = np.concatenate([[0], np.cumsum(keep_mask)]).astype(np.int32)
        return pa.ListArray.from_arrays(n_kept_before[offsets], fixes.filter(keep_mask))

    return F.arrow_udf(simplify, _FIXES_TYPE)(sections)


def _distance_to_segment(fix: Column, start: Column, end: Column) -> Column:
    """Return the planar distance from ``fix`` to the segment between ``start`` and ``end``."""
    axes = ("longitude", "latitude")
    seg_dx, seg_dy = (end[axis] - start[axis] for axis in axes)
    fix_dx, fix_dy = (fix[axis] - start[axis] for axis in axes)
    projection = F.try_divide(fix_dx * seg_dx + fix_dy * seg_dy, seg_dx**2 + seg_dy**2)
    fraction = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.hypot(fix_dx - fraction * seg_dx, fix_dy - fraction * seg_dy)


def _split_sections(
    points: DataFrame, endpoints: DataFrame, tolerance: float
) -> DataFrame:
    """Run one Douglas-Peucker iteration using joins, for sections too large for a single task."""

    def with_section_agg(df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.join(
            prepare_for_skew_join(df.groupBy(*_SECTION).agg(agg_expr)), _SECTION
        )

    fix = F.col("fix")
    micros = F.col("fix.micros")
    distance = F.col("offset")
    pivot = F.col("pivot")
    is_endpoint = (fix == F.col("start")) | (fix == F.col("end"))
    with_distance = points.join(endpoints, _SECTION).withColumn(
        "offset",
        F.when(~is_endpoint, _distance_to_segment(fix, F.col("start"), F.col("end"))),
    )
    max_dist = F.col("widest")
    is_candidate = (max_dist > tolerance + TIE_TOLERANCE) & (
        distance >= max_dist - TIE_TOLERANCE
    )
    with_max = with_section_agg(with_distance, F.max(distance).alias("widest"))
    section_ids = F.array_compact(
        F.array(
            F.when(F.coalesce(micros <= pivot, is_endpoint), F.col("section")),
            F.when(micros >= pivot, pivot),
        )
    )
    return with_section_agg(
        with_max, F.min(F.when(is_candidate, micros)).alias("pivot")
    ).select("mmsi", F.explode(section_ids).alias("section"), "fix")


def _split_long_sections(
    points: DataFrame, tolerance: float, max_fixes: int
) -> DataFrame:
    """Split sections until none exceeds the size limit. A pivot fix belongs to both subsections."""
    short_sections = []
    while True:
        points = materialize(points)
        sections = points.groupBy(*_SECTION).agg(
            F.min("fix").alias("start"),
            F.max("fix").alias("end"),
            F.count("*").alias("size"),
        )
        long_sections, n_long_sections = materialize_and_measure(
            sections.filter(F.col("size") > max(max_fixes, 2)), F.count("*")
        )
        if n_long_sections == 0:
            return union_all([*short_sections, points])
        short_sections.append(points.join(long_sections, _SECTION, "left_anti"))
        points = _split_sections(points, long_sections, tolerance)


def simplify_tracks(
    log: DataFrame,
    tolerance_degrees: float = 0.002,
    max_section_fixes: int = MAX_SECTION_FIXES,
) -> DataFrame:
    """Return ``(mmsi, fix_time, longitude, latitude)`` for each simplified path, per UTC day.

    Between two retained fixes, the fix farthest from their segment is also retained if its distance
    exceeds the tolerance. Ties are broken by earliest timestamp. Paths with more than
    ``max_section_fixes`` fixes are first split at these pivots using distributed joins, which does
    not change the result.
    """
    instant = F.col("instant")
    day_start = F.timestamp_seconds(period_index(instant, DAY) * DAY)
    points = extract_fixes(log).select(
        "mmsi",
        F.unix_micros(day_start).alias("section"),
        F.struct(F.unix_micros(instant).alias("micros"), "longitude", "latitude").alias(
            "fix"
        ),
    )
    return (
        _split_long_sections(points, tolerance_degrees, max_section_fixes)
        .groupBy(*_SECTION)
        .agg(F.sort_array(F.collect_list("fix")).alias("fixes"))
        .select("mmsi", F.inline(_simplify_sections(F.col("fixes"), tolerance_degrees)))
        .select(
            "mmsi",
            F.timestamp_micros("micros").alias("fix_time"),
            "longitude",
            "latitude",
        )
        .distinct()
    )

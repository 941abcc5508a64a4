"""Separation of vessels that report under the same MMSI at the same time.

A shared MMSI appears to jump between locations. Its reports are aggregated into *detections*,
detections are linked into *tracklets*, and tracklets into tracks. Both linking stages join unlinked
ends to starts that are nearby in space and time, and keep the mutual best matches. Short-range
passes run first, leaving few ends for the long-range ones. No step collects all reports of an MMSI.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.times import DAY, HOUR, MINUTE, period_index
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.operators.vessels.tracks import MAX_GAP_SECONDS, MAX_SPEED_KMH
from lexwake.scaling.frames import select_once, union_all
from lexwake.scaling.graphs import find_roots_by_block
from lexwake.scaling.joins import broadcast_if_small, tiled_join
from lexwake.scaling.scratch import materialize

# Reports with the same MMSI, minute and cell of this grid form one detection.
DETECTION_CELLS_PER_DEGREE = 256

# Extra distance allowed beyond what a vessel could cover at its speed.
DISTANCE_TOLERANCE_KM = 1.0

# Maximum deviation of an on-course link: a fixed distance plus a fraction of the link's length.
OFF_COURSE_KM = 0.1
OFF_COURSE_SHARE = 0.4

# A tracklet with fewer detections may be an outlier, and is not linked across a reporting gap.
MIN_CONFIRMED_DETECTIONS = 3


class LinkingPass(NamedTuple):
    """Limits for one linking pass. With ``on_course``, links must also match speed and course."""

    seconds: int
    km: float
    on_course: bool = False


DETECTION_PASSES = (
    LinkingPass(2 * MINUTE, km=4, on_course=True),
    LinkingPass(10 * MINUTE, km=20, on_course=True),
    LinkingPass(MAX_GAP_SECONDS, km=15),
)
# During a reporting gap, a vessel is assumed to hold its course, linger in the area or stay in port.
TRACKLET_PASSES = (
    LinkingPass(MAX_GAP_SECONDS, km=10),
    LinkingPass(6 * HOUR, km=200, on_course=True),
    LinkingPass(2 * HOUR, km=15),
    LinkingPass(3 * DAY, km=6),
)

_AXES = ("x", "y", "z")
_DETECTION_KEY = ["mmsi", "minute", "cell"]
_PERIOD_SECONDS = 15 * MINUTE
# Costs are quantized in steps finer than the rounding error of a coordinate.
_COST_STEPS_PER_KM = 1e14
_NODE_LIMIT = 10**18


def _extract_positions(log: DataFrame) -> DataFrame:
    """Select reports with a time and position, adding ``_DETECTION_KEY`` and any speed and course."""
    positions = select_complete_reports(
        log,
        "mmsi",
        instant=fields.instant(),
        longitude=fields.longitude(),
        latitude=fields.latitude(),
        motion=F.struct(
            (fields.speed() * geo.KMH_PER_KNOT).alias("kmh"),
            F.radians(fields.course()).alias("course"),
        ),
    )
    cell = geo.point_to_cell_id(
        F.struct("longitude", "latitude"), DETECTION_CELLS_PER_DEGREE
    )
    minute = period_index(F.col("instant"), MINUTE)
    return positions.withColumns({"minute": minute, "cell": cell})


def _build_detections(positions: DataFrame) -> DataFrame:
    """Aggregate positions into one ``state`` per ``_DETECTION_KEY``.

    A state holds the time, position, velocity and ``top_kmh``, a loose upper bound on the speed.
    Positions at (0, 0) are dropped because faulty receivers report that value.
    """
    kmh = F.col("motion.kmh")
    course = F.col("motion.course")
    state = F.struct(
        F.avg(F.unix_seconds("instant")).alias("seconds"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
        F.avg(kmh * F.sin(course)).alias("east"),
        F.avg(kmh * F.cos(course)).alias("north"),
        F.least(1.5 * F.max(kmh) + 10, F.lit(MAX_SPEED_KMH)).alias("top_kmh"),
    )
    valid_positions = positions.filter(
        (F.col("longitude") != 0) | (F.col("latitude") != 0)
    )
    return valid_positions.groupBy(*_DETECTION_KEY).agg(state.alias("state"))


def _hours_between(earlier: Column, later: Column) -> Column:
    return (later["seconds"] - earlier["seconds"]) / HOUR


def _is_reachable(earlier: Column, later: Column) -> Column:
    max_speed_kmh = F.greatest(earlier["top_kmh"], later["top_kmh"])
    max_distance_km = (
        DISTANCE_TOLERANCE_KM + F.abs(_hours_between(earlier, later)) * max_speed_kmh
    )
    return geo.distance_km(earlier, later) <= max_distance_km


def _km_off_course(earlier: Column, later: Column) -> Column:
    """Return the larger dead-reckoning error of the two states, or null if neither has a velocity."""
    displacement = geo.offset_km(earlier, later)
    hours = _hours_between(earlier, later)
    residuals = (
        (km - state[axis] * hours for axis, km in displacement.items())
        for state in (earlier, later)
    )
    return F.greatest(*(F.hypot(*residual) for residual in residuals))


def _find_ids_with_jumps(detections: DataFrame, min_jumps: int) -> DataFrame:
    """Return the MMSIs with at least ``min_jumps`` position jumps.

    A jump is a detection that is unreachable from the previous one in the same hour.
    """
    # This runs on every detection in the log, so prune the unused velocity fields.
    state_fields = ["seconds", "longitude", "latitude", "top_kmh"]
    states = detections.select("mmsi", *(f"state.{name}" for name in state_fields))
    current = F.struct(*state_fields)
    hour_window = Window.partitionBy("mmsi", F.floor(F.col("seconds") / HOUR)).orderBy(
        *state_fields
    )
    previous = F.struct(
        *(F.lag(name).over(hour_window).alias(name) for name in state_fields)
    )
    states = states.withColumn("before", previous)
    jump_counts = (
        states.filter(~_is_reachable(F.col("before"), current)).groupBy("mmsi").count()
    )
    return broadcast_if_small(
        jump_counts.filter(F.col("count") >= min_jumps).select("mmsi")
    )


def _search_radius_km(end: Column, link_pass: LinkingPass, overlap: int) -> Column:
    """Return the maximum distance from ``end`` at which a start can still be linked to it."""
    if not link_pass.on_course:
        return F.lit(link_pass.km)
    travel_km = (
        F.hypot(end["east"], end["north"]) * max(link_pass.seconds, overlap) / HOUR
    )
    # Even at a pole, a planar offset is more than 0.7 times the true distance.
    return F.least(
        (travel_km + OFF_COURSE_KM) / (0.7 - OFF_COURSE_SHARE), F.lit(link_pass.km)
    )


def _find_mutual_best_links(
    ends: DataFrame, starts: DataFrame, link_pass: LinkingPass, overlap: int
) -> DataFrame:
    """Return ``(parent, node)`` where the parent's end and the node's start are mutual best matches.

    A node may start up to ``overlap`` seconds before its parent ends, but must itself end later.
    """
    end, start = F.col("end"), F.col("first")
    ends = ends.select(
        "mmsi", F.col("node").alias("parent"), F.col("last").alias("end")
    )
    radius = _search_radius_km(end, link_pass, overlap)
    coord_pairs = zip(*map(geo.cartesian_km, (end, start)))
    axes = [
        (
            end["seconds"],
            start["seconds"],
            overlap,
            link_pass.seconds,
            overlap + link_pass.seconds,
        )
    ]
    axes += [(a, b, radius, radius, 2 * link_pass.km) for a, b in coord_pairs]
    bin_cols = ["period", *_AXES]
    for name, (end_coord, start_coord, lookback, lookahead, max_span) in zip(
        bin_cols, axes
    ):
        bin_size = 2 * max_span
        search_bins = F.sequence(
            F.floor((end_coord - lookback) / bin_size),
            F.floor((end_coord + lookahead) / bin_size),
        )
        ends = ends.withColumn(name, F.explode(search_bins))
        starts = starts.withColumn(name, F.floor(start_coord / bin_size))

    in_time_range = (start["seconds"] - end["seconds"]).between(
        -overlap, link_pass.seconds
    )
    candidates = tiled_join(starts, ends, ["mmsi", *bin_cols]).filter(
        in_time_range & (F.col("last") > end)
    )
    candidates = select_once(
        candidates.filter(_is_reachable(end, start)),
        "parent",
        "node",
        F.abs(_hours_between(end, start)).alias("hours"),
        geo.distance_km(end, start).alias("km"),
        _km_off_course(end, start).alias("km_off"),
    ).filter(F.col("km") <= link_pass.km)
    deviation_km = F.coalesce("km_off", "km")
    if link_pass.on_course:
        candidates = candidates.filter(
            deviation_km <= OFF_COURSE_KM + OFF_COURSE_SHARE * F.col("km")
        )
    # Penalize time gaps at 100 m per minute, so a detection is not skipped for a slightly better fit.
    cost = (
        ((deviation_km + 6 * F.col("hours")) * _COST_STEPS_PER_KM)
        .cast("long")
        .cast("decimal(19)")
    )
    links = select_once(
        candidates, "parent", "node", (cost * _NODE_LIMIT).alias("cost")
    )
    endpoint_links = links.select(
        "*", F.posexplode(F.array("parent", "node")).alias("side", "own")
    )
    # Pack cost and id into one number: a numeric min is hash-aggregated, but a struct forces a sort.
    is_parent = F.col("side") == 0
    rank_key = F.col("cost") + F.when(is_parent, F.col("node")).otherwise(
        F.col("parent")
    )
    best_match_id = (F.min(rank_key) % _NODE_LIMIT).cast("long").alias("best")
    parent = F.when(is_parent, F.col("own")).otherwise(F.col("best")).alias("parent")
    node = F.when(is_parent, F.col("best")).otherwise(F.col("own")).alias("node")
    best_matches = endpoint_links.groupBy("side", "own").agg(best_match_id)
    return best_matches.groupBy(parent, node).count().filter("count = 2").drop("count")


def _filter_unlinked_endpoints(
    segments: DataFrame, links: DataFrame
) -> list[DataFrame]:
    """Return the ends and starts not in ``links``, using a bitmap to avoid shuffling ``segments``."""
    word_index = F.shiftright("node", 6)
    bit_mask = F.expr("shiftleft(1L, int(node & 63))")
    linked_nodes = links.select(
        F.posexplode(F.array("parent", "node")).alias("side", "node")
    )
    bitmap = linked_nodes.groupBy("side", word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    bitmap = broadcast_if_small(bitmap)
    return [
        segments.withColumn("word", word_index)
        .join(bitmap.filter(F.col("side") == side), "word", "left")
        .filter(F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) == 0)
        .select(*segments.columns)
        for side in range(2)
    ]


def _find_chain_roots(
    segments: DataFrame, passes: Sequence[LinkingPass], overlap: int = 0
) -> DataFrame:
    """Link segments into chains and return ``(node, root)``, where ``root`` is the chain's head.

    ``segments`` is a materialized DataFrame of ``(mmsi, node, first, last)``.
    """
    link_dfs = []
    for link_pass in passes:
        ends, starts = (
            _filter_unlinked_endpoints(segments, union_all(link_dfs))
            if link_dfs
            else (segments, segments)
        )
        link_dfs.append(
            materialize(_find_mutual_best_links(ends, starts, link_pass, overlap))
        )
    return materialize(
        find_roots_by_block(segments.select("node"), union_all(link_dfs))
    )


def _build_tracks(
    detections: DataFrame, min_detections: int
) -> tuple[DataFrame, DataFrame]:
    """Link materialized ``detections`` into tracks, keeping those with at least ``min_detections``.

    Returns the ``_DETECTION_KEY`` and ``track`` of each detection on those tracks, and the tracks
    themselves as ``(mmsi, track, first)``.
    """
    segments = detections.select("mmsi", "node", "state", "state").toDF(
        "mmsi", "node", "first", "last"
    )
    assignments = _find_chain_roots(segments, DETECTION_PASSES).toDF("node", "piece")
    tracklets = detections.join(assignments, "node").groupBy(
        "mmsi", F.col("piece").alias("node")
    )
    tracklets = tracklets.agg(
        F.min("state").alias("first"),
        F.max("state").alias("last"),
        F.count("*").alias("n_blips"),
    )
    tracklets = materialize(
        tracklets.filter(F.col("n_blips") >= MIN_CONFIRMED_DETECTIONS)
    )
    chains = _find_chain_roots(tracklets, TRACKLET_PASSES, MAX_GAP_SECONDS).toDF(
        "piece", "track"
    )
    tracks = materialize(
        chains.join(tracklets.withColumnRenamed("node", "piece"), "piece")
        .groupBy("mmsi", "track")
        .agg(F.min("first").alias("first"), F.sum("n_blips").alias("n_blips"))
        .filter(F.col("n_blips") >= min_detections)
        .drop("n_blips")
    )
    assignments = assignments.join(
        broadcast_if_small(chains.join(tracks, "track", "left_semi")), "piece"
    )
    return (
        materialize(
            detections.join(assignments, "node").select(*_DETECTION_KEY, "track")
        ),
        tracks,
    )


def _assign_vessel_numbers(
    tracked_detections: DataFrame, tracks: DataFrame, min_overlap_seconds: int
) -> DataFrame:
    """Return ``(mmsi, track, vessel_no)`` per vessel, for MMSIs whose tracks overlap in time."""
    shared_ids = (
        tracked_detections.groupBy(
            "mmsi", F.floor(F.col("minute") * MINUTE / _PERIOD_SECONDS)
        )
        .agg((F.min("track") != F.max("track")).alias("has_several"))
        .groupBy("mmsi")
        .agg((F.count_if("has_several") * _PERIOD_SECONDS).alias("overlap"))
        .filter(F.col("overlap") > min_overlap_seconds)
    )
    vessels = tracks.join(shared_ids, "mmsi", "left_semi")
    vessel_no = F.row_number().over(Window.partitionBy("mmsi").orderBy("first"))
    return vessels.select("mmsi", "track", vessel_no.alias("vessel_no"))


def separate_shared_ids(
    log: DataFrame,
    min_jumps: int = 4,
    min_detections: int = 8,
    min_overlap_seconds: int = 15 * MINUTE,
) -> DataFrame:
    """Assign each distinct position of a shared MMSI to a vessel.

    Returns ``(mmsi, vessel_no, fix_time, longitude, latitude)``. ``vessel_no`` starts at 1 in order
    of first appearance. It is null for outliers: positions that belong to no track with at least
    ``min_detections`` detections.
    """
    candidate_log = log.join(
        _find_ids_with_jumps(_build_detections(_extract_positions(log)), min_jumps),
        "mmsi",
        "left_semi",
    )
    # Sort before assigning node ids so that linked detections get nearby ids.
    detections = _build_detections(_extract_positions(candidate_log)).orderBy(
        *_DETECTION_KEY
    )
    detections = materialize(
        detections.withColumn("node", F.monotonically_increasing_id())
    )
    tracked_detections, tracks = _build_tracks(detections, min_detections)
    vessels = broadcast_if_small(
        _assign_vessel_numbers(tracked_detections, tracks, min_overlap_seconds)
    )
    vessel_assignments = tracked_detections.join(vessels.drop("mmsi"), "track").drop(
        "track"
    )
    return (
        _extract_positions(
            log.join(vessels.filter(F.col("vessel_no") == 1), "mmsi", "left_semi")
        )
        .drop("motion")
        .distinct()
        .join(vessel_assignments, _DETECTION_KEY, "left")
        .select(
            "mmsi",
            "vessel_no",
            F.col("instant").alias("fix_time"),
            "longitude",
            "latitude",
        )
    )

"""Vessel stop detection, origin-destination flows, harbour occupancy and anchorage clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    seconds_between,
    utc_day,
)
from lexwake.operators.vessels.reports import (
    extract_fixes_with_speed,
    select_complete_reports,
)
from lexwake.operators.vessels.tracks import MAX_GAP_SECONDS
from lexwake.scaling.graphs import connected_components, with_component_size
from lexwake.scaling.scratch import materialize
from lexwake.scaling.sequences import gap_seconds, sessionize

# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def vessel_stops(
    log: DataFrame,
    threshold_knots: float = 1.0,
    min_seconds: int = 20 * MINUTE,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return ``(mmsi, start_time, end_time, n_samples, longitude, latitude)`` for each stop.

    A stop is a continuous run of low-speed reports, regardless of the reported status. Its location
    is the position of its first report.
    """
    was_stopped, is_stopped = (
        F.col(f"{fix}.speed") < threshold_knots for fix in ("previous", "current")
    )
    is_same_session = (was_stopped == is_stopped) & (gap_seconds() <= max_gap_seconds)
    first, last = F.col("first"), F.col("last")
    return (
        sessionize(extract_fixes_with_speed(log), "mmsi", continues=is_same_session)
        .filter(first["speed"] < threshold_knots)
        .filter(seconds_between(first["instant"], last["instant"]) >= min_seconds)
        .select(
            "mmsi",
            first["instant"].alias("start_time"),
            last["instant"].alias("end_time"),
            F.col("n_events").alias("n_samples"),
            "first.longitude",
            "first.latitude",
        )
    )


def pair_consecutive_stops(stops: DataFrame) -> DataFrame:
    """Return ``(mmsi, origin, destination)`` for each pair of consecutive stops, as structs.

    Stops have a minimum duration, so each vessel's window partition holds at most a few dozen rows
    per day, regardless of its reporting frequency.
    """
    stop = F.struct(*(name for name in stops.columns if name != "mmsi"))
    previous_stop = F.lag(stop).over(Window.partitionBy("mmsi").orderBy("start_time"))
    stop_pairs = stops.select(
        "mmsi", previous_stop.alias("origin"), stop.alias("destination")
    )
    return stop_pairs.filter(F.col("origin").isNotNull())


def origin_destination_flows(stops: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Aggregate passages between consecutive stops in different grid cells.

    Returns ``(from_x, from_y, to_x, to_y, n_passages, n_vessels, avg_hours)``.
    """

    def to_cell_index(coordinate: str, alias: str) -> Column:
        return geo.cell_index(F.col(coordinate), cells_per_degree).alias(alias)

    hours = (
        seconds_between(F.col("origin.end_time"), F.col("destination.start_time"))
        / HOUR
    )
    return (
        pair_consecutive_stops(stops)
        .groupBy(
            to_cell_index("origin.longitude", "from_x"),
            to_cell_index("origin.latitude", "from_y"),
            to_cell_index("destination.longitude", "to_x"),
            to_cell_index("destination.latitude", "to_y"),
        )
        .agg(
            F.count("*").alias("n_passages"),
            F.count_distinct("mmsi").alias("n_vessels"),
            F.avg(hours).alias("avg_hours"),
        )
        .filter((F.col("from_x") != F.col("to_x")) | (F.col("from_y") != F.col("to_y")))
    )


def harbour_occupancy(stops: DataFrame, cells_per_degree: int = 16) -> DataFrame:
    """Compute occupancy per grid cell and UTC day.

    Returns ``(cell_x, cell_y, date, n_arrivals, vessel_hours, peak_vessels, peak_time)``. A stop
    occupies its cell over the half-open interval ``[start_time, end_time)``. Arrivals and
    departures are pre-aggregated per timestamp, so the number of rows sorted per cell and day is
    bounded by distinct timestamps rather than by vessel count.
    """
    start = F.greatest("start_time", F.timestamp_seconds(F.col("day") * DAY))
    end = F.least("end_time", F.timestamp_seconds((F.col("day") + 1) * DAY))
    days = F.sequence(
        *(period_index(F.col(name), DAY) for name in ("start_time", "end_time"))
    )
    is_arrival = (start == F.col("start_time")).cast("int")
    start_event = start, F.lit(1), is_arrival, seconds_between(start, end)
    end_event = end, F.lit(-1), F.lit(0), F.lit(0.0)
    cell_day_keys = ["cell_x", "cell_y", "date"]
    occupancy = F.sum("step").over(
        Window.partitionBy(*cell_day_keys).orderBy("instant")
    )
    return (
        stops.withColumn("day", F.explode(days))
        .filter(start < end)
        .select(
            geo.cell_index(F.col("longitude"), cells_per_degree).alias("cell_x"),
            geo.cell_index(F.col("latitude"), cells_per_degree).alias("cell_y"),
            utc_day(start).alias("date"),
            F.stack(F.lit(2), *start_event, *end_event).alias(
                "instant", "step", "arrives", "seconds"
            ),
        )
        .groupBy(*cell_day_keys, "instant")
        .agg(*(F.sum(name).alias(name) for name in ("step", "arrives", "seconds")))
        .withColumn("present", occupancy)
        .groupBy(*cell_day_keys)
        .agg(
            F.sum("arrives").alias("n_arrivals"),
            (F.sum("seconds") / HOUR).alias("vessel_hours"),
            F.max("present").alias("peak_vessels"),
            F.min(F.struct(-F.col("present"), "instant"))["instant"].alias("peak_time"),
        )
    )


def with_cell_components(cells: DataFrame) -> DataFrame:
    """Add ``component``, the minimum cell id in each cell's connected component.

    Cells are adjacent if they share a side or corner. ``cells`` must contain distinct ``cell`` ids
    and should be materialized because it is read several times.
    """
    offsets = F.array(
        *(geo.cell_id(F.lit(dx), F.lit(dy)) for dx, dy in _NEIGHBOUR_OFFSETS)
    )
    edges = (
        cells.select(F.col("cell").alias("src"), F.explode(offsets).alias("step"))
        .select("src", (F.col("src") + F.col("step")).alias("dst"))
        .join(cells.select(F.col("cell").alias("dst")), "dst", "left_semi")
    )
    joined = cells.join(
        connected_components(edges).toDF("cell", "component"), "cell", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "cell"))


def anchorage_clusters(
    log: DataFrame, cells_per_degree: int = 128, min_vessels: int = 2
) -> DataFrame:
    """Detect harbours and anchorages by clustering adjacent grid cells.

    Returns ``(cell_x, cell_y, n_vessels, patch_x, patch_y, patch_cells)``. A cluster (patch) is a
    connected component of cells that each had at least ``min_vessels`` moored or anchored vessels.
    """
    stationary = log.filter(
        F.col("status").isin(fields.STATUS["anchored"], fields.STATUS["moored"])
    )
    cell = geo.point_to_cell_id(
        geo.point(fields.longitude(), fields.latitude()), cells_per_degree
    )
    dense_cells = materialize(
        select_complete_reports(stationary, "mmsi", cell=cell)
        .groupBy("cell")
        .agg(F.count_distinct("mmsi").alias("n_vessels"))
        .filter(F.col("n_vessels") >= min_vessels)
    )
    patch_x, patch_y = geo.cell_indexes(F.col("component"))
    return with_component_size(with_cell_components(dense_cells)).select(
        *geo.cell_indexes(F.col("cell")),
        "n_vessels",
        patch_x.alias("patch_x"),
        patch_y.alias("patch_y"),
        F.col("size").alias("patch_cells"),
    )

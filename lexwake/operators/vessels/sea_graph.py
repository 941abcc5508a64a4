"""Graph analyses with grid cells as nodes and observed vessel transitions as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import geo
from lexwake.operators.vessels.reports import extract_fixes
from lexwake.operators.vessels.tracks import MAX_GAP_SECONDS, MAX_SPEED_KMH, leg_kmh
from lexwake.scaling import graphs
from lexwake.scaling.scratch import materialize
from lexwake.scaling.sequences import with_recent_previous

# Side length, in cells, of the square regions that partition the shortest-path search.
REGION_CELLS = 64


def build_transition_edges(log: DataFrame, cells_per_degree: int) -> DataFrame:
    """Count transitions from cell ``src`` to cell ``dst`` as ``(src, dst, weight)``.

    A transition is a plausible leg between two different cells. Fixes that do not end a transition
    are counted under a null ``src``.
    """
    src, dst = (
        geo.point_to_cell_id(F.col(fix), cells_per_degree)
        for fix in ("previous", "current")
    )
    is_transition = (src != dst) & (leg_kmh() <= MAX_SPEED_KMH)
    return (
        with_recent_previous(extract_fixes(log), "mmsi", MAX_GAP_SECONDS)
        .groupBy(F.when(is_transition, src).alias("src"), dst.alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def sea_cell_rank(
    log: DataFrame,
    cells_per_degree: int = 16,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each cell's PageRank as ``(cell_x, cell_y, score)``; hubs and choke points rank high."""
    edges = build_transition_edges(log, cells_per_degree).filter(
        F.col("src").isNotNull()
    )
    ranks = graphs.page_rank(edges, iterations, damping)
    return ranks.select(*geo.cell_indexes(F.col("node")), "score")


def sea_route_distances(
    log: DataFrame, cells_per_degree: int = 8, region_cells: int = REGION_CELLS
) -> DataFrame:
    """Return shortest-path distances as ``(cell_x, cell_y, distance_km)``.

    The source is the connected cell with the most fixes. Paths follow observed transitions only,
    in either direction.
    """

    def get_region_id(cell: Column) -> Column:
        return geo.cell_id(
            *(F.floor(index / region_cells) for index in geo.cell_indexes(cell))
        )

    src, dst = F.col("src"), F.col("dst")
    transition_counts = materialize(build_transition_edges(log, cells_per_degree))
    edges = graphs.symmetrize_edges(
        transition_counts.filter(src.isNotNull())
    ).distinct()
    centres = (geo.cell_centre(cell, cells_per_degree) for cell in (src, dst))
    weighted_edges = edges.select(
        "src",
        get_region_id(src).alias("src_region"),
        "dst",
        get_region_id(dst).alias("dst_region"),
        geo.distance_km(*centres).alias("length"),
    )
    source_node = (
        transition_counts.join(edges, "dst", "left_semi")
        .groupBy("dst")
        .agg(F.sum("weight").alias("n_fixes"))
        .orderBy(F.desc("n_fixes"), "dst")
        .limit(1)
        .select(dst.alias("node"), get_region_id(dst).alias("region"))
    )
    return graphs.shortest_distances(weighted_edges, source_node).select(
        *geo.cell_indexes(F.col("node")), F.col("distance").alias("distance_km")
    )

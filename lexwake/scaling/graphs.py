"""Iterative graph algorithms over edge tables. Intermediate state is written to shared storage."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lexwake.scaling.joins import broadcast_if_small, prepare_for_skew_join
from lexwake.scaling.scratch import materialize, materialize_and_measure

CHECKPOINT_INTERVAL = 5
BLOCK_NODES = 2**18


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge ``(src, dst)`` together with its reverse."""
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse_edge)))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges that point to the smaller node id."""

    def with_min_neighbour(edges_df: DataFrame) -> DataFrame:
        min_neighbours = edges_df.groupBy("src").agg(
            F.least("src", F.min("dst")).alias("least")
        )
        return edges_df.join(prepare_for_skew_join(min_neighbours), "src")

    large_star = (
        with_min_neighbour(symmetrize_edges(edges))
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    )
    new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
        F.col("dst")
    )
    small_star = with_min_neighbour(large_star).select(
        new_src.alias("src"), F.col("least").alias("dst")
    )
    return small_star.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node id has no other neighbour."""
    return (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.min("dst").alias("least"), F.max("dst").alias("greatest"))
        .where((F.col("least") < F.col("src")) & (F.col("least") != F.col("greatest")))
        .isEmpty()
    )


def compute_component_stars(edges: DataFrame) -> DataFrame:
    """Return edges ``(src, dst)`` to each component's minimum node from all its other nodes.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of length ``n`` takes about ``log n`` iterations.
    """
    oriented = edges.select(F.greatest("src", "dst"), F.least("src", "dst")).toDF(
        "src", "dst"
    )
    stars = materialize(oriented.where(F.col("src") != F.col("dst")).distinct())
    while not _is_star_forest(stars):
        stars = materialize(_contract_stars(stars))
    return stars


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node.

    A component is identified by its minimum node id.
    """
    node = F.explode(F.array("src", "dst")).alias("node")
    return (
        compute_component_stars(edges)
        .select(node, F.col("dst").alias("component"))
        .distinct()
    )


def with_component_size(members: DataFrame) -> DataFrame:
    """Add ``size``, the number of rows with the same ``component``."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    return members.join(prepare_for_skew_join(sizes), "component")


def find_roots_and_depths(forest: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for a forest ``(node, parent)``; roots have a null parent.

    Uses pointer jumping: each iteration doubles the distance covered towards the root.
    """
    ancestors = forest.select(
        "node",
        F.coalesce("parent", "node").alias("root"),
        F.col("parent").isNotNull().cast("int").alias("depth"),
    )
    while True:
        next_ancestors = ancestors.toDF("root", "higher", "further")
        joined, n_updated = materialize_and_measure(
            ancestors.join(next_ancestors, "root"),
            F.count(F.when(F.col("further") > 0, 1)),
        )
        depth = F.col("depth") + F.col("further")
        ancestors = joined.select(
            "node", F.col("higher").alias("root"), depth.alias("depth")
        )
        if n_updated == 0:
            return ancestors


def find_roots_by_block(
    nodes: DataFrame, edges: DataFrame, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return ``(node, root)`` for all ``nodes`` in a forest with edges ``(node, parent)``.

    Node ids must be longs. Each block of ``block_nodes`` consecutive ids is resolved within one
    task. Only nodes where a path enters another block need distributed iterations, and there are
    few of those if edges connect nearby ids.
    """

    def find_local_roots(
        nodes_pdf: pd.DataFrame, edges_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        node_ids = pd.Index(nodes_pdf["node"])
        ancestors = node_ids.to_numpy(copy=True)
        ancestors[node_ids.get_indexer(edges_pdf["child"])] = edges_pdf["parent"]
        while True:
            ancestor_idx = node_ids.get_indexer(ancestors)
            needs_update = (ancestor_idx >= 0) & (ancestors[ancestor_idx] != ancestors)
            if not needs_update.any():
                return pd.DataFrame(
                    {
                        "node": node_ids,
                        "top": ancestors,
                        "leaves_block": ancestor_idx < 0,
                    }
                )
            ancestors[needs_update] = ancestors[ancestor_idx[needs_update]]

    def group_by_block(df: DataFrame, key: str) -> GroupedData:
        return df.withColumn("block", F.expr(f"{key} div {block_nodes}")).groupBy(
            "block"
        )

    parent_edges = edges.select(F.col("node").alias("child"), "parent")
    blocks = group_by_block(nodes.select("node"), "node").cogroup(
        group_by_block(parent_edges, "child")
    )
    local_roots, n_cross_block = materialize_and_measure(
        blocks.applyInPandas(
            find_local_roots, "node long, top long, leaves_block boolean"
        ),
        F.count(F.when(F.col("leaves_block"), 1)),
    )
    if not n_cross_block:
        return local_roots.select("node", F.col("top").alias("root"))
    entry_nodes = (
        local_roots.where("leaves_block").select(F.col("top").alias("node")).distinct()
    )
    entry_edges = local_roots.join(broadcast_if_small(entry_nodes), "node", "left_semi")
    roots = entry_edges.where(~F.col("leaves_block")).select(
        F.col("top").alias("node"), "top"
    )
    forest = materialize(entry_edges.drop("leaves_block").union(roots).distinct())
    global_roots = find_roots_and_depths(
        forest.select("node", F.nullif("top", "node").alias("parent"))
    )
    global_roots = broadcast_if_small(
        global_roots.select(F.col("node").alias("top"), "root")
    )
    root = F.coalesce("root", "top").alias("root")
    return local_roots.join(global_roots, "top", "left").select("node", root)


def _propagate_mass(edges: DataFrame, max_hops: int, damping: float) -> DataFrame:
    """Propagate a unit mass from every node and return ``(node, hops, mass)`` per hop count."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    # Only the newest walk is extended. Every walk is also carried over with its age incremented.
    edge_transitions = edges.join(prepare_for_skew_join(out_weights), "src").select(
        F.col("src").alias("node"),
        F.lit(True).alias("is_newest"),
        "dst",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    self_transitions = nodes.withColumn("is_newest", F.explode(F.lit([True, False])))
    transitions = broadcast_if_small(
        edge_transitions.unionByName(self_transitions, allowMissingColumns=True)
    )

    age = F.col("age")
    next_node = F.coalesce("dst", "node").alias("node")
    next_age = F.when(F.col("dst").isNull(), age + 1).otherwise(0).alias("age")
    next_mass = F.sum(F.col("mass") * F.coalesce("share", F.lit(1.0))).alias("mass")
    walks = nodes.withColumns({"age": F.lit(0), "mass": F.lit(1.0)})
    for hops in range(1, max_hops + 1):
        joined = walks.withColumn("is_newest", age == 0).join(
            transitions, ["node", "is_newest"]
        )
        walks = joined.groupBy(next_node, next_age).agg(next_mass)
        if hops % CHECKPOINT_INTERVAL == 0 or hops == max_hops:
            walks = materialize(walks)
    return walks.select("node", (max_hops - age).alias("hops"), "mass")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run fixed-iteration PageRank on edges ``(src, dst, weight)`` and return ``(node, score)``.

    Mass lost to damping or at dangling nodes is redistributed uniformly, so the scores are a
    weighted sum of walks of every length from a uniform start. The walks need no global aggregate
    between iterations; their weights are derived at the end, since the scores must sum to 1.
    """
    walks = _propagate_mass(materialize(edges), iterations, damping)
    mass_by_hops = defaultdict(float, walks.groupBy("hops").sum("mass").collect())
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_hops[hops] for hops, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / max(mass_by_hops[0], 1))
    score = F.sum(F.col("mass") * F.get(F.lit(weights), "hops"))
    return walks.groupBy("node").agg(score.alias("score"))


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, distance)`` from the nearest source for every reachable node.

    ``edges`` is ``(src, src_region, dst, dst_region, length)`` and ``sources`` is
    ``(node, region)``, with long ids. A region is a neighbourhood of bounded size. Each iteration
    runs Dijkstra's algorithm in the regions with updated nodes and propagates distances across
    region boundaries, so the iteration count scales with the regions on a path, not its edges.
    """
    schema = "node long, region long, distance double, is_news boolean"

    def run_dijkstra(nodes_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency = defaultdict(list)
        for edge in edges_pdf.itertuples():
            adjacency[edge.src].append(edge)
        min_distances = dict(zip(nodes_pdf["node"], nodes_pdf["distance"]))
        queue = sorted(
            (min_distances[node], node)
            for node in nodes_pdf["node"][nodes_pdf["is_news"]]
        )
        improved = {}
        while queue:
            distance, node = heapq.heappop(queue)
            for edge in adjacency.pop(node, ()):
                new_distance = distance + edge.length
                if new_distance < min_distances.get(edge.dst, math.inf):
                    min_distances[edge.dst] = new_distance
                    crosses_region = edge.dst_region != edge.src_region
                    improved[edge.dst] = (
                        edge.dst,
                        edge.dst_region,
                        new_distance,
                        crosses_region,
                    )
                    heapq.heappush(queue, (new_distance, edge.dst))
        return pd.DataFrame(improved.values(), columns=nodes_pdf.columns)

    active_count = F.count(F.when(F.col("is_news"), 1))
    initial = sources.select("node", "region", F.lit(0.0).alias("distance"))
    distances, n_active = materialize_and_measure(
        initial.withColumn("is_news", F.lit(True)), active_count
    )
    while n_active:
        active_regions = distances.where("is_news").select("region")
        region_nodes = distances.join(active_regions, "region", "left_semi").select(
            *distances.columns
        )
        region_edges = edges.join(
            active_regions.toDF("src_region"), "src_region", "left_semi"
        )
        by_region = region_nodes.groupBy("region").cogroup(
            region_edges.groupBy("src_region")
        )
        updates = by_region.applyInPandas(run_dijkstra, schema)
        merged = (
            distances.withColumn("is_news", F.lit(False))
            .unionByName(updates)
            .groupBy("node", "region")
            .agg(F.min(F.struct("distance", "is_news")).alias("best"))
            .select("node", "region", "best.*")
        )
        distances, n_active = materialize_and_measure(merged, active_count)
    return distances.select("node", "distance")

"""Near-duplicate detection using MinHash LSH banding, verification and connected components.

Identical texts collapse into one *node*. Nodes whose signatures match in a band share a *bucket*
and are candidates for a link. A bucket's pairs are never materialized. Its members are compared in
*tiles* of bounded size, and each tile emits only the links that merge two components.

The first pass puts each node in one tile with its *pivot*, the smallest node id that it shares a
bucket with. This connects nearly every group, however large, in linear work. The second pass takes
the buckets that still span several components and combines overlapping ones into bucket groups (the
``crowd`` column), so that a pair is compared once instead of once per band. Nodes outside a bucket
group's largest component are compared with all its members. This is quadratic only when many texts
fall just below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.llm.batches import (
    as_bytes,
    bounded,
    find_run_bounds,
    from_bytes,
    rebatch_by_key,
)
from lexwake.llm.documents import (
    ROW_KEY,
    null_safe_join,
    select_keyed_texts,
    unwrap_rows,
    wrap_rows,
)
from lexwake.llm.shingles import MinHash, ShingleSets
from lexwake.llm.steps import store
from lexwake.scaling.frames import repartition_by_keys
from lexwake.scaling.graphs import compute_component_stars
from lexwake.scaling.joins import prepare_for_skew_join

FOLLOWERS_PER_TILE = 32
BLOCK_NODES = 128
BLOCK_BYTES = 4 * 2**20


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``ROW_KEY``, 128-bit ``digest``, ``n_bytes``, ``n_shingles`` and ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            data, offsets = as_bytes(batch["text"])
            shingle_sets = ShingleSets(batch["text"], minhash.shingle_words)
            signature_offsets = minhash.n_hashes * np.arange(batch.num_rows + 1)
            sketch_cols = {
                "digest": [
                    xxhash.xxh3_128_digest(text)
                    for text in np.split(data, offsets[1:-1])
                ],
                "n_bytes": np.diff(offsets),
                "n_shingles": shingle_sets.sizes,
                "signature": from_bytes(
                    minhash.signatures(shingle_sets), signature_offsets, pa.binary()
                ),
            }
            yield pa.record_batch({key: batch[key] for key in ROW_KEY} | sketch_cols)

    sketch_schema = "digest binary, n_bytes long, n_shingles long, signature binary"
    return select_keyed_texts(docs).mapInArrow(
        sketch_batches, f"doc_id long, text_hash long, {sketch_schema}"
    )


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(bucket, node, pivot)`` for multi-node buckets; the pivot is the smallest node id."""
    bands = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * minhash.rows + 1, minhash.rows)
        )
        for band in range(minhash.bands)
    ]
    members = nodes.select(F.explode(F.array(*bands)).alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    return members.join(
        prepare_for_skew_join(buckets.filter(F.col("n") > 1).drop("n")), "bucket"
    )


def _n_blocks(n_nodes: Column, n_bytes: Column, nodes_per_block: int) -> Column:
    required_blocks = F.ceil(
        F.greatest(n_nodes / nodes_per_block, n_bytes / BLOCK_BYTES)
    )
    return F.least(required_blocks, n_nodes).cast("int")


def _block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.hash("node"), F.col(n_blocks_col))


def _explode_block_ids(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))


def _build_pivot_tiles(candidates: DataFrame, nodes_per_block: int) -> DataFrame:
    """Build ``(tile, node, component, seeks, is_sought)`` tiles, each a pivot and a block of its members."""
    members = candidates.filter(F.col("node") != F.col("pivot"))
    n_blocks = _n_blocks(F.count("*"), F.sum("n_bytes"), nodes_per_block).alias(
        "n_blocks"
    )
    pivots = members.groupBy("pivot").agg(n_blocks)
    member_blocks = members.join(prepare_for_skew_join(pivots), "pivot").select(
        "pivot", "node", _block_id("n_blocks")
    )
    replicated_pivots = pivots.select(
        "pivot", "pivot", _explode_block_ids(F.col("n_blocks"))
    )
    return (
        member_blocks.union(replicated_pivots)
        .toDF("pivot", "node", "block")
        .select(F.xxhash64("pivot", "block").alias("tile"), "node")
        .withColumns(
            {"component": F.col("node"), "seeks": F.lit(True), "is_sought": F.lit(True)}
        )
    )


def _group_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Group multi-component buckets by smallest pivot and return ``(crowd, node, component, n_bytes)``."""
    is_unresolved = (F.min("component") != F.max("component")).alias("is_open")
    buckets = members.groupBy("bucket").agg(
        F.min("pivot").alias("crowd"), is_unresolved
    )
    unresolved_members = members.join(
        prepare_for_skew_join(buckets.filter("is_open")), "bucket"
    )
    return unresolved_members.select("crowd", "node", "component", "n_bytes").distinct()


def _build_residual_tiles(bucket_groups: DataFrame, nodes_per_block: int) -> DataFrame:
    """Build two-block tiles that pair each residual node once with every other node in its group.

    Residual nodes are those outside the group's largest component. Their blocks are numbered first,
    and within a tile the lower-numbered block probes the higher-numbered one.
    """
    largest = F.max(F.struct("n_nodes", "n_bytes", "component"))
    n_residual_nodes, residual_bytes = (
        F.sum(name) - largest[name] for name in ("n_nodes", "n_bytes")
    )
    layouts = (
        bucket_groups.groupBy("crowd", "component")
        .agg(F.count("*").alias("n_nodes"), F.sum("n_bytes").alias("n_bytes"))
        .groupBy("crowd")
        .agg(
            largest["component"].alias("largest"),
            _n_blocks(n_residual_nodes, residual_bytes, nodes_per_block).alias(
                "n_outer"
            ),
            _n_blocks(largest["n_nodes"], largest["n_bytes"], nodes_per_block).alias(
                "n_inner"
            ),
        )
    )
    is_residual = F.col("component") != F.col("largest")
    n_residual_blocks = F.col("n_outer")
    block_id = F.when(is_residual, _block_id("n_outer")).otherwise(
        n_residual_blocks + _block_id("n_inner")
    )
    n_tiles = F.when(is_residual, n_residual_blocks + F.col("n_inner")).otherwise(
        n_residual_blocks
    )
    replicated = bucket_groups.join(prepare_for_skew_join(layouts), "crowd").withColumn(
        "met", _explode_block_ids(n_tiles)
    )
    return replicated.select(
        F.xxhash64(
            "crowd", F.least(block_id, "met"), F.greatest(block_id, "met")
        ).alias("tile"),
        "node",
        "component",
        (block_id <= F.col("met")).alias("seeks"),
        (block_id >= F.col("met")).alias("is_sought"),
    )


def _find_spanning_links(
    tiles: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Return the pairs of components connected by verified links within each tile.

    Each node checks its most likely matches first and skips any already in its component.
    """
    shingle_sets = ShingleSets(tiles["text"], minhash.shingle_words)
    signatures = as_bytes(tiles["signature"])[0].reshape(tiles.num_rows, -1)
    is_probe, is_target, original = (
        np.asarray(tiles[x]) for x in ("seeks", "is_sought", "component")
    )
    components = original.copy()
    for start, end in zip(*find_run_bounds(tiles["tile"].to_numpy())):
        tile = np.arange(start, end)
        targets = tile[is_target[tile]]
        for probe in tile[is_probe[tile]]:
            already_compared = (targets < probe) & is_probe[targets] & is_target[probe]
            pending = targets[
                (components[targets] != components[probe]) & ~already_compared
            ]
            pending = pending[
                minhash.likely_partners(signatures[probe], signatures[pending])
            ]
            batch_size = 4
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                linked_components = components[
                    [probe, *batch[minhash.are_linked(shingle_sets, probe, batch)]]
                ]
                components[tile[np.isin(components[tile], linked_components)]] = (
                    linked_components.min()
                )
                pending = pending[components[pending] != components[probe]]
                batch_size = 4 * batch_size
    return zip(original[original != components], components[original != components])


def _find_component_merges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``(component, merged)`` for each component that the tiles link to one with a smaller id."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(bounded(batches, "text"), "tile"):
            if links := set(_find_spanning_links(batch, minhash)):
                yield pa.record_batch(list(map(pa.array, zip(*links))), ["src", "dst"])

    by_tile = repartition_by_keys(
        tiles.join(texts, "node"), "tile"
    ).sortWithinPartitions("tile", "node")
    links = by_tile.mapInArrow(find_links, "src long, dst long")
    return compute_component_stars(links).toDF("component", "merged")


def _apply_component_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), nodes_per_block: int = BLOCK_NODES
) -> DataFrame:
    """Return each row's ``ROW_KEY``, ``n_shingles``, ``component_id`` and ``is_first``.

    ``component_id`` is the smallest id in the connected component, and ``is_first`` flags the
    document with that id. Every link is verified on the full shingle sets; see :class:`MinHash` for
    the false negative rate. ``nodes_per_block`` limits tile size and does not affect the result.

    A text that is null or has no words has no shingles and no links. Rows with the same id but
    different texts are distinct documents, with ties broken by text hash. Null ids sort last.
    Duplicate rows each get the same result. Other columns are ignored.
    """
    sketches = store(_compute_sketches(docs, minhash))
    nodes = store(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "text_hash", "n_bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    ).withColumn("component", F.col("node"))
    members = store(_find_candidate_buckets(nodes, minhash))
    candidates = nodes.join(
        members.groupBy("node").agg(F.min("pivot").alias("pivot")), "node"
    )
    candidates = null_safe_join(select_keyed_texts(docs), candidates, ROW_KEY).drop(
        "digest", *ROW_KEY
    )
    candidates = store(candidates.distinct())
    texts = candidates.select("node", "signature", "text")

    pivot_tiles = _build_pivot_tiles(
        candidates, min(nodes_per_block, FOLLOWERS_PER_TILE)
    )
    first_pass = _find_component_merges(pivot_tiles, texts, minhash)
    bucket_groups = _group_unresolved_buckets(
        members.drop("pivot").join(
            _apply_component_merges(candidates, first_pass), "node"
        )
    )
    second_pass = _find_component_merges(
        _build_residual_tiles(store(bucket_groups), nodes_per_block), texts, minhash
    )
    nodes = _apply_component_merges(
        _apply_component_merges(
            nodes.select("digest", *ROW_KEY, "component"), first_pass
        ),
        second_pass,
    )

    sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), *ROW_KEY)
    representatives = nodes.groupBy("component").agg(F.min(sort_key).alias("first"))
    by_digest = nodes.join(prepare_for_skew_join(representatives), "component").select(
        "digest", "first"
    )
    representative = F.coalesce("first", sort_key)
    return sketches.join(by_digest, "digest", "left").select(
        *ROW_KEY,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one copy of the first document in each group from :func:`find_near_duplicate_groups`."""
    representatives = (
        find_near_duplicate_groups(docs, minhash)
        .filter("is_first")
        .groupBy(*ROW_KEY)
        .count()
    )
    representative_rows = null_safe_join(
        wrap_rows(docs), store(representatives), ROW_KEY
    )
    deduplicated = representative_rows.filter(F.col("count") > 1).dropDuplicates(
        list(ROW_KEY)
    )
    return unwrap_rows(
        representative_rows.filter(F.col("count") == 1).unionByName(deduplicated)
    )

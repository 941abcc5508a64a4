"""Cosine nearest-neighbour search using one vantage-point tree per shard (Yianilos, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.llm.shard_search import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    Hits,
    is_finite_vector,
    search_shards,
)

RELAXATION = 5.0
LEAF_ROWS = 128

_VANTAGE_TRIALS = 8
_ROUNDING_TOLERANCE = 1e-6


class Vectors(NamedTuple):
    """A matrix of row vectors with their ids and L2 norms (``lengths``)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | list[int]) -> Vectors:
        return Vectors(*(column[indices] for column in self))

    def cosines(self, other: Vectors) -> np.ndarray:
        """Return pairwise cosine similarities.

        Unlike a matrix product, this uses a fixed summation order, so equal vectors tie exactly.
        """
        dot_products = np.einsum("id,jd->ij", self.values, other.values)
        return dot_products / np.outer(self.lengths, other.lengths)


def _as_vectors(table: pa.Table, dim: int) -> Vectors:
    """Convert a table to zero-padded vectors, scaled by powers of two so squares cannot overflow."""
    lists = table["vector"].combine_chunks()
    values = np.zeros((len(lists), dim))
    values[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten()
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return Vectors(table["vec_id"].to_numpy(), values, np.linalg.norm(values, axis=1))


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between unit vectors, which obeys the triangle inequality."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


class Shell(NamedTuple):
    """A subtree with its minimum and maximum distance from the parent's vantage point."""

    inner: float
    outer: float
    tree: VPTreeNode | Vectors


class VPTreeNode(NamedTuple):
    """An internal node with a vantage point and its near and far subtrees."""

    vantage: Vectors
    shells: tuple[Shell, Shell]


def build_tree(vectors: Vectors, leaf_rows: int) -> VPTreeNode | Vectors:
    """Build a VP-tree, splitting by distance rank so it is balanced even with duplicate vectors."""
    if len(vectors.ids) <= leaf_rows:
        return vectors
    candidates = vectors.take(
        np.linspace(0, len(vectors.ids) - 1, _VANTAGE_TRIALS).astype(int)
    )
    distances = _cosine_to_distance(candidates.cosines(vectors))
    vantage_idx = distances.var(axis=1).argmax()
    distances = distances[vantage_idx]
    near, far = (
        Shell(
            distances[half[0]],
            distances[half[-1]],
            build_tree(vectors.take(half), leaf_rows),
        )
        for half in np.array_split(np.argsort(distances, kind="stable"), 2)
    )
    return VPTreeNode(candidates.take([vantage_idx]), (near, far))


class TreeSearch:
    """A batched tree traversal that tracks the top ``k`` results for each query in a block."""

    def __init__(self, queries: Vectors, k: int, relaxation: float) -> None:
        self.queries = queries
        self.k = k
        self.relaxation = relaxation
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.n_compared = 0

    def run(self, tree: VPTreeNode | Vectors) -> Hits:
        """Scan each query's own leaf to set a search radius, then the other leaves within it."""
        all_queries = np.arange(len(self.queries.ids))
        for own_leaf_only in (True, False):
            self._descend(
                tree, all_queries, np.ones(len(all_queries), bool), own_leaf_only
            )
        query_idx, rank = np.nonzero(self.scores > -np.inf)
        return (
            self.queries.ids[query_idx],
            self.ids[query_idx, rank],
            self.scores[query_idx, rank],
        )

    def _descend(
        self,
        tree: VPTreeNode | Vectors,
        active: np.ndarray,
        in_subtree: np.ndarray,
        own_leaf_only: bool,
    ) -> None:
        if isinstance(tree, Vectors):
            self._scan(tree, active[in_subtree == own_leaf_only])
            return
        distance = _cosine_to_distance(
            self.queries.take(active).cosines(tree.vantage)[:, 0]
        )
        is_near = distance <= tree.shells[0].outer
        for shell, in_child in zip(
            tree.shells, (in_subtree & is_near, in_subtree & ~is_near)
        ):
            lower_bound = (
                np.maximum(shell.inner - distance, distance - shell.outer)
                - _ROUNDING_TOLERANCE
            )
            within_radius = self.relaxation * lower_bound <= _cosine_to_distance(
                self.scores[active, -1]
            )
            should_visit = in_child if own_leaf_only else within_radius
            if should_visit.any():
                self._descend(
                    shell.tree,
                    active[should_visit],
                    in_child[should_visit],
                    own_leaf_only,
                )

    def _scan(self, leaf: Vectors, active: np.ndarray) -> None:
        scores = self.queries.take(active).cosines(leaf)
        self.n_compared += scores.size
        scores[self.queries.ids[active, None] == leaf.ids] = -np.inf
        needs_update = scores.max(axis=1) >= self.scores[active, -1]
        active = active[needs_update]
        scores = scores[needs_update]
        ids = np.hstack([self.ids[active], np.broadcast_to(leaf.ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort((ids, -scores))[:, : self.k]
        self.ids[active] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(
        is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    )
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    leaf_rows: int = LEAF_ROWS,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest neighbours found per query.

    ``score`` is the exact cosine similarity. Both inputs have ``vec_id`` and ``embedding``, and
    every row of ``embeddings`` is indexed. A subtree is pruned if its triangle-inequality lower
    bound exceeds the ``k``-th best distance divided by ``relaxation``. A value of 1 gives an exact
    search, and larger values trade recall for speed.

    Self-matches are excluded by id. Ties go to the smaller id, and a query with fewer than ``k``
    candidates returns all of them. Duplicate ids keep only the minimum vector. Null ids, and
    vectors that are null, zero or have a null or non-finite component, are dropped. Shorter
    vectors are zero-padded. Other columns are ignored.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def search(block: pa.Table, shard: pa.Table) -> Hits:
        lengths = (x["vector"].combine_chunks().value_lengths() for x in (block, shard))
        dim = max(length.to_numpy().max() for length in lengths)
        tree = build_tree(_as_vectors(shard, dim), leaf_rows)
        return TreeSearch(_as_vectors(block, dim), k, relaxation).run(tree)

    return search_shards(
        _prepare_embeddings(queries),
        _prepare_embeddings(embeddings),
        search,
        "double",
        k,
        shard_rows,
        block_queries,
    )

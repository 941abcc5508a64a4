"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995)."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.llm.batches import find_run_bounds
from lexwake.llm.shard_search import (
    BLOCK_QUERIES,
    SHARD_ROWS,
    Hits,
    is_finite_vector,
    search_shards,
)

MAX_SQUARED_LENGTH = 2.0**62


class Postings:
    """The posting list for one term in a shard: the rows that contain it and their weights.

    A term that appears in most rows is stored as a dense array, so lookups need no binary search.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int) -> None:
        self.least = min(0, int(weights.min()))
        self.greatest = max(0, int(weights.max()))
        self.is_dense = 2 * len(rows) > n_rows
        if self.is_dense:
            self.rows = slice(None)
            self.weights = np.zeros(n_rows, np.int64)
            self.weights[rows] = weights
        else:
            self.rows, self.weights = rows, weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of ``rows``, or 0 where it is absent."""
        if self.is_dense:
            return self.weights.take(rows)
        positions = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class QueryTerm(NamedTuple):
    """A query term with an upper bound on its contribution to any score in the shard."""

    bound: int
    weight: int
    postings: Postings


class InvertedIndex:
    """The posting lists of one shard, keyed by term."""

    def __init__(self, vectors: pa.ListArray) -> None:
        self.n_rows = len(vectors)
        entries = pa.table([*vectors.flatten().flatten()], names=["term", "weight"])
        entries = entries.append_column("row", pc.list_parent_indices(vectors)).sort_by(
            "term"
        )
        terms, weights, rows = (column.to_numpy() for column in entries.columns)
        self.postings = {
            int(terms[start]): Postings(
                rows[start:end], weights[start:end], self.n_rows
            )
            for start, end in zip(*find_run_bounds(terms))
        }

    def _strongest_first(self, query: list[dict]) -> list[QueryTerm]:
        weighted_postings = ((x["weight"], self.postings.get(x["term"])) for x in query)
        terms = (
            QueryTerm(max(w * p.least, w * p.greatest), w, p)
            for w, p in weighted_postings
            if w and p
        )
        return sorted(terms, key=lambda term: -term.bound)

    def top(
        self, query: list[dict], rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the ascending ``rows`` and their scores; ties go to the earlier row."""
        terms = self._strongest_first(query)
        remaining_bounds = list(
            accumulate((term.bound for term in reversed(terms)), initial=0)
        )[::-1]
        scores = np.zeros(self.n_rows, np.int64)

        def accumulate_scores(n_scored: int, min_score: float) -> int:
            """Score full posting lists while the remaining terms could add up to ``min_score``."""
            while n_scored < len(terms) and remaining_bounds[n_scored] >= min_score:
                _, weight, postings = terms[n_scored]
                scores[postings.rows] += weight * postings.weights
                n_scored += 1
            return n_scored

        # Score the highest-bound terms, then fully score the top k so far to set the pruning threshold.
        n_scored = accumulate_scores(0, remaining_bounds[0] / 2)
        threshold = -np.inf
        if len(rows) > k:
            top_rows = rows[np.argpartition(scores[rows], -k)[-k:]]
            remaining_scores = sum(
                weight * postings.probe(top_rows)
                for _, weight, postings in terms[n_scored:]
            )
            threshold = int((scores[top_rows] + remaining_scores).min())
        n_essential = accumulate_scores(n_scored, threshold)

        scores = scores[rows]
        for (_, weight, postings), remaining_bound in zip(
            terms[n_essential:], remaining_bounds[n_essential:]
        ):
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows.take(competitive)
            scores = scores.take(competitive) + weight * postings.probe(rows)
        hits = np.flatnonzero(scores >= threshold)
        top_hits = hits[np.argsort(-scores[hits], kind="stable")[:k]]
        return rows[top_hits], scores[top_hits]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize embeddings into ``(vec_id, vector)`` rows for :func:`top_k`.

    Component ``x`` at dimension ``i`` becomes term ``i`` with weight ``floor(scale * x)``.
    Embeddings that are null or have a null or non-finite component are dropped.
    """

    def quantize_component(component: Column, dimension: Column) -> Column:
        weight = F.floor(component.cast("double") * scale)
        return F.struct(dimension.alias("term"), weight.alias("weight"))

    valid_embeddings = embeddings.filter(is_finite_vector(F.col("embedding")))
    return valid_embeddings.select(
        "vec_id", F.transform("embedding", quantize_component).alias("vector")
    )


def _filter_scorable_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + F.pow(x["weight"], 2)
    )
    return vectors.filter(squared_norm < MAX_SQUARED_LENGTH).select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<struct<term:long,weight:long>>"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the exact top ``k`` inner products per query.

    Both inputs have columns ``(vec_id, vector)``. A vector is an array of signed integer
    ``(term, weight)`` pairs with unique terms. In each shard, a query's lowest-bound terms are
    non-essential as long as their bounds sum to less than a score that ``k`` rows are known to
    reach. Only the posting lists of essential terms are traversed; the others are probed for the
    rows that can still reach that score.

    A query never matches its own id. Ties go to the smaller id, rows with no terms in common score
    0, and a query with fewer than ``k`` candidates returns them all. Corpus rows are deduplicated
    by id, keeping the vector that sorts first. Rows with a null id, vector or weight are excluded,
    as are vectors with an L2 norm of 2**31 or more, whose scores could overflow a long. Other
    columns are ignored.
    """

    def search(query_block: pa.Table, shard: pa.Table) -> Hits:
        ids = shard["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        index = InvertedIndex(shard["vector"].combine_chunks())
        results = [
            index.top(query.as_py(), np.flatnonzero(ids != query_id), k)
            for query_id, query in zip(query_ids, query_block["vector"])
        ]
        hits, scores = map(np.concatenate, zip(*results))
        return (
            np.repeat(query_ids, [len(top_rows) for top_rows, _ in results]),
            ids[hits],
            scores,
        )

    return search_shards(
        _filter_scorable_vectors(queries),
        _filter_scorable_vectors(corpus),
        search,
        "long",
        k,
        shard_rows,
        block_queries,
    )

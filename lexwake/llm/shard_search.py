"""Search a sharded vector table and merge the per-shard results."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.llm.steps import store_and_aggregate
from lexwake.scaling.frames import repartition_by_keys
from lexwake.scaling.ranking import top_k_per_group

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def is_finite_vector(vector: Column) -> Column:
    """Return false or null if the vector is null or has a null, NaN or infinite component."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Keep the minimum vector per id and hash ids into blocks; return the rows and block count."""
    by_id = vectors.filter(F.col("vec_id").isNotNull()).groupBy("vec_id")
    deduplicated, n_rows = store_and_aggregate(
        by_id.agg(F.min("vector").alias("vector")), F.count("*")
    )
    n_blocks = max(1, math.ceil(n_rows / block_rows))
    return (
        deduplicated.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(n_blocks))),
        n_blocks,
    )


def search_shards(
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable[[pa.Table, pa.Table], Hits],
    score_type: str,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``(query_id, rank, vec_id, score)``.

    Ties are broken by the smaller id. Both inputs have the schema ``(vec_id, vector)``. ``search``
    is called once per query block and shard. It receives the shard sorted by id and returns query
    ids, vector ids and scores, at most ``k`` per query. Each call handles a bounded number of rows
    no matter how many vectors are similar, and nothing is broadcast.
    """
    queries, n_blocks = _assign_blocks(queries, "block", block_queries)
    vectors, n_shards = _assign_blocks(vectors, "shard", shard_rows)
    queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return pa.table({})
        hits = search(block, shard.sort_by("vec_id"))
        return pa.table(list(hits), names=["query_id", "vec_id", "score"])

    left, right = (
        repartition_by_keys(df, "block", "shard").groupBy("block", "shard")
        for df in (queries, vectors)
    )
    schema = f"query_id long, vec_id long, score {score_type}"
    shard_hits = left.cogroup(right).applyInArrow(search_tile, schema)
    top_hits = top_k_per_group(shard_hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", "rank", "vec_id", "score")

"""Join helpers for inputs of unknown size and for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lexwake.scaling.frames import select_once, repartition_by_keys
from lexwake.scaling.scratch import materialize_and_measure

BROADCAST_LIMIT_BYTES = 256 * 2**20
TILE_ROWS = 1024

_WORD_BYTES = 8
_TILE = ["_tile_row", "_tile_column"]


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in a broadcast table, erring slightly on the high side."""
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value).cast("long") + _WORD_BYTES
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(2 * _WORD_BYTES).cast("long"),
            lambda total, item: total + _estimate_size_bytes(item, kind.elementType),
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _WORD_BYTES


def _can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return n_bytes <= BROADCAST_LIMIT_BYTES and not broadcast_disabled


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is small.

    By default, Spark finds out that a computed side is small only after it has also shuffled the
    large side. Above ``BROADCAST_LIMIT_BYTES``, or if broadcasts are disabled for the session, a
    sort-merge join is used and adaptive query execution (AQE) splits its skewed partitions.
    """
    row_bytes = _estimate_size_bytes(F.struct(*df.columns), df.schema)
    materialized, n_bytes = materialize_and_measure(df, F.sum(row_bytes))
    return materialized.hint(
        "broadcast" if _can_broadcast(df.sparkSession, n_bytes or 0) else "merge"
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its grouping keys where the other side may be skewed.

    Spark splits a skewed partition only if both sides come directly from a shuffle. This forces
    a new shuffle of the aggregate (the small side) instead of reusing its group-by partitioning.
    """
    return select_once(aggregated, *aggregated.columns)


def _replicate_to_tiles(
    df: DataFrame, own: str, n_salts: Column, replica_col: str, n_replicas: Column
) -> DataFrame:
    """Salt each row on the tile axis ``own`` and replicate it along the axis ``replica_col``.

    The salt is a hash of the row, so task retries are deterministic.
    """
    return df.withColumn(own, F.pmod(F.hash(*df.columns), n_salts)).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_rows: Column,
    n_columns: Column,
) -> DataFrame:
    row_key, column_key = _TILE
    left = repartition_by_keys(
        _replicate_to_tiles(left, row_key, n_rows, column_key, n_columns), *keys, *_TILE
    )
    right = repartition_by_keys(
        _replicate_to_tiles(right, column_key, n_columns, row_key, n_rows),
        *keys,
        *_TILE,
    )
    return left.join(right.hint("merge"), [*keys, *_TILE]).drop(*_TILE)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted inner join on keys that may be skewed on both sides.

    AQE detects skew from input bytes and misses keys whose *output* is huge. Here, a key with
    more than ``tile_rows`` rows in ``right`` is split into tiles of about that many rows per side,
    which are distributed across tasks. ``right`` should be the larger side, and is read twice.
    """
    hot_keys = broadcast_if_small(
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("_strips"))
        .filter(F.col("_strips") > 1)
    )
    n_salts = F.coalesce("_strips", F.lit(1))
    left, right = (side.join(hot_keys, list(keys), "left") for side in (left, right))
    return _join_tiles(left, right, keys, n_salts, n_salts).drop("_strips")


def build_dense_matrix(
    rows: DataFrame, columns: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cross join two axes into one row per cell, for results defined as dense matrices.

    The join is tiled, so neither axis is broadcast or held by a single task. Both axes are
    counted first and should be cheap to read.
    """
    n_rows, n_columns = (
        F.lit(max(1, math.ceil(axis.count() / tile_rows))) for axis in (rows, columns)
    )
    return _join_tiles(rows, columns, [], n_rows, n_columns)


def explode_pairs(df: DataFrame, array_col: str, first: str, second: str) -> DataFrame:
    """Explode a sorted array column into pairs of elements with ``first <= second``.

    Intended for labels such as categories or stations, where each pair is a row of the result.
    Deduplicate and weight identical arrays beforehand so that each is exploded only once.
    """
    other_cols = [name for name in df.columns if name != array_col]
    suffix = F.slice(array_col, F.col("_at") + 1, F.size(array_col))
    return df.select("*", F.posexplode(array_col).alias("_at", first)).select(
        *other_cols, first, F.explode(suffix).alias(second)
    )


def without(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in ``excluded``, using a null-safe anti join."""
    excluded_keys = excluded.select(*(F.col(key).alias(f"other_{key}") for key in keys))
    join_condition = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return df.join(excluded_keys, join_condition, "left_anti")


def anti_join_stored(
    batch: DataFrame, n_rows: int, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join a batch of at most ``n_rows`` against a much larger table, like :func:`without`.

    If the batch's key hashes are small enough to broadcast, they prefilter the existing rows during
    the scan, so only the few candidate duplicates are shuffled for the exact comparison.
    """
    if _can_broadcast(batch.sparkSession, 2 * _WORD_BYTES * n_rows):
        # The hashes and the anti join reuse upstream shuffles only if both keep all columns.
        batch = select_once(batch, *batch.columns)
        hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_hash")))
        existing = existing.join(
            hashes, F.xxhash64(*keys) == F.col("_hash"), "left_semi"
        )
    return without(batch, existing, keys)

"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def select_once(frame: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, evaluating each expression exactly once per row.

    After a plain ``select``, Spark inlines an expression into each filter that references it and
    may defer evaluation into the loop of a downstream ``explode``. Either multiplies the cost of
    a scan that parses text. Wrapping the projection in a generator prevents both.
    """
    return frame.select(*columns).selectExpr("inline(array(struct(*)))")


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys, passing the shuffle partition count to prevent AQE coalescing."""
    n_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(n_partitions, *keys)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block; partitions are recomputed on executor loss."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda acc, frame: acc.unionByName(frame), frames)


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )

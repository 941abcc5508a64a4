"""Session settings that limit a step's memory and disk usage. None of them affects results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows take over ten times as much space in a hash table or a cache as in Parquet.
SPLIT_BYTES = 16 * 2**20

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    return setting(spark, _RELEASE_SHUFFLES, "true")


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit how much of ``inputs`` each task processes for actions run in this context.

    Intended for steps that keep rows in memory, such as high-cardinality aggregations. Files are
    read in splits of at most ``SPLIT_BYTES``, or one Parquet row group, and shuffles have at least
    as many partitions as the inputs. Inputs should be scans: any shuffle in them would run twice.
    """
    spark = inputs[0].sparkSession
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    with setting(
        spark, "spark.sql.files.maxPartitionBytes", str(min(max_bytes, SPLIT_BYTES))
    ):
        # A DataFrame keeps the splits it was first planned with, so select("*") forces a new plan.
        n_splits = sum(df.select("*").rdd.getNumPartitions() for df in inputs)
        n_partitions = max(n_splits, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
        with setting(spark, _SHUFFLE_PARTITIONS, str(n_partitions)):
            yield

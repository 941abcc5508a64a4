"""Helpers for multi-step jobs: materialized intermediate results and running totals."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexwake.llm.documents import null_safe_join
from lexwake.scaling.scratch import (
    materialize,
    materialize_and_measure,
    make_scratch_path,
)
from lexwake.scaling.tasks import shuffle_cleanup


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory so that it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def store_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Like :func:`store`, but also return one aggregate computed in the same pass."""
    with shuffle_cleanup(df.sparkSession):
        return materialize_and_measure(df, agg_expr)


class TempWorkspace:
    """A new subdirectory of the shared scratch directory, for temporary tables."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = make_scratch_path(spark, "workspace")
        self._n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :func:`store`; the result is readable until :meth:`clear`."""
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        with shuffle_cleanup(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete only the directory that this workspace created."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``value_col`` per ``within`` group.

    Rows are summed in ``order_by`` order. They are range-partitioned, so a large group spans many
    partitions. Each partition is summed independently, and only the partition totals, one row each
    per group, are ordered across partitions.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    partitioned = store(partitioned.withColumn("_range", F.spark_partition_id()))
    group_window = Window.partitionBy(*within).orderBy("_range")
    offsets = (
        partitioned.groupBy("_range", *within)
        .agg(F.sum(value_col).alias("_total"))
        .withColumn("_before", F.sum("_total").over(group_window) - F.col("_total"))
    )
    partition_window = Window.partitionBy("_range", *within).orderBy(*order_by)
    local_cumsum = F.sum(value_col).over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        null_safe_join(partitioned, offsets, ["_range", *within])
        .withColumn(output_col, F.col("_before") + local_cumsum)
        .drop("_range", "_total", "_before")
    )

"""Ranks and exact percentiles, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lexwake.scaling.frames import select_once


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in a new ``rank`` column.

    Spark also applies this window group limit before the shuffle, so each task emits at most
    ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a strictly greater value of ``count_col``.

    Only the distinct counts are sorted, partitioned by order of magnitude. An extra row at the
    start of each partition holds the total row count of all higher magnitudes.
    """
    magnitude = F.floor(F.log2(F.col(count_col) + 1))
    magnitude_window = Window.partitionBy("magnitude").orderBy(
        F.desc_nulls_first(count_col)
    )
    n_greater = F.sum("n_rows").over(magnitude_window) - F.col("n_rows")
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("magnitude", F.explode(F.sequence(F.lit(0), magnitude)))
        .groupBy(
            "magnitude",
            F.when(F.col("magnitude") == magnitude, F.col(count_col)).alias(count_col),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
        .select(count_col, (n_greater + 1).alias("rank"))
    )
    return df.join(ranks, count_col, "left").select(*df.columns, "rank")


def _find_percentile_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: float, percent: int
) -> GroupedData:
    """Find the one or two values that bound the percentile in each group of ``n`` rows.

    Rows are first counted per distinct value. A histogram with bins of ``bin_width`` then locates
    the one or two bins containing the percentile, and only the values in those bins are sorted.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n_equal"))
    binned = select_once(
        value_counts, "*", F.floor(F.col(value_col) / bin_width).alias("bin")
    )

    def contains_percentile(cum_count: Column, size: Column) -> Column:
        return (percent * F.col("n")).between(100 * (cum_count - size), 100 * cum_count)

    group_window = Window.partitionBy(*keys)
    candidate_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("n_equal").alias("n_in_bin"))
        .withColumn("n", F.sum("n_in_bin").over(group_window))
        .withColumn("through_bin", F.sum("n_in_bin").over(group_window.orderBy("bin")))
        .filter(contains_percentile(F.col("through_bin"), F.col("n_in_bin")))
    )
    cum_count_in_bin = F.sum("n_equal").over(
        Window.partitionBy(*keys, "bin").orderBy(value_col)
    )
    return (
        binned.join(candidate_bins, [*keys, "bin"])
        .withColumn(
            "through", F.col("through_bin") - F.col("n_in_bin") + cum_count_in_bin
        )
        .filter(contains_percentile(F.col("through"), F.col("n_equal")))
        .groupBy(*keys)
    )


def exact_median(
    df: DataFrame, key: str, value_col: str, bin_width: float
) -> DataFrame:
    """Return ``(key, n, median)`` for a non-null column with a bounded range."""
    bounds = _find_percentile_bounds(df, [key], value_col, bin_width, 50)
    return bounds.agg(F.max("n").alias("n"), F.avg(value_col).alias("median"))


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_width: float, percent: int
) -> DataFrame:
    """Return ``(*keys, n, value_col)`` with the nearest-rank percentile of each group.

    This is the smallest value that at least ``percent`` percent of the group's rows do not exceed.
    """
    bounds = _find_percentile_bounds(df, keys, value_col, bin_width, percent)
    return bounds.agg(F.max("n").alias("n"), F.min(value_col).alias(value_col))

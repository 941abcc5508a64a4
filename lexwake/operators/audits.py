"""Data quality checks for duplicates and nulls in any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions.fields import all_not_null
from lexwake.scaling.frames import union_all
from lexwake.scaling.scratch import materialize
from lexwake.scaling.tasks import small_tasks


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all the given columns are non-null."""
    return df.filter(all_not_null(*columns))


def audit_duplicate_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(source, n_rows, n_distinct)`` for each named table, treating nulls as equal."""
    counts = union_all(
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .select(
            F.lit(name).alias("source"),
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
            F.count("*").alias("n_distinct"),
        )
        for name, df in sources.items()
    )
    with small_tasks(*sources.values()):
        return materialize(counts)


def null_audit(df: DataFrame, column_sets: Sequence[Sequence[str]]) -> DataFrame:
    """Return ``(required_columns, n_rows, n_complete)`` for each column set in a single scan."""
    metrics = [
        F.struct(
            F.lit(",".join(columns)).alias("required_columns"),
            F.count("*").alias("n_rows"),
            F.count_if(all_not_null(*columns)).alias("n_complete"),
        )
        for columns in column_sets
    ]
    return df.agg(F.array(*metrics).alias("findings")).select(F.inline("findings"))

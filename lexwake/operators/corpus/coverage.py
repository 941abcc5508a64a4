"""Join key coverage checks across the three corpus inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.operators.corpus.counts import compute_counts_and_totals


def _count_key_overlap(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Return a struct of distinct key counts: ``only_left``, ``only_right`` and ``both``."""
    tagged_keys = left.select(key, F.lit(1).alias("side")).union(
        right.select(key, F.lit(2))
    )
    side_mask = F.col("found")
    summary = F.struct(
        F.count_if(side_mask == 1).alias("only_left"),
        F.count_if(side_mask == 2).alias("only_right"),
        F.count_if(side_mask == 3).alias("both"),
    )
    return (
        tagged_keys.groupBy(key)
        .agg(F.bit_or("side").alias("found"))
        .agg(summary)
        .scalar()
    )


def audit_coverage(
    vectors: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """Return one row of distinct counts showing what is silently excluded from the scores."""
    counts, category_totals = compute_counts_and_totals(vectors, doc_categories)
    term_stats = (
        counts.select("term_id", "category", F.lit(True).alias("in_vectors"))
        .unionByName(term_stems, allowMissingColumns=True)
        .groupBy("term_id")
        .agg(
            F.count("category").alias("n_met"),
            (F.count("in_vectors") > 0).alias("used"),
            (F.count("stem") > 0).alias("has_stem"),
        )
    )
    is_used = F.col("used")
    totals = term_stats.agg(
        F.count_if(is_used).alias("n_terms"),
        F.coalesce(F.sum("n_met"), F.lit(0)).alias("n_meeting_pairs"),
        F.count_if(~F.col("has_stem")).alias("terms_without_stem"),
        F.count_if(~is_used).alias("unused_terms"),
    ).withColumns(
        {
            "n_categories": category_totals.agg(F.count("*")).scalar(),
            "docs": _count_key_overlap(vectors, doc_categories, "doc_id"),
        }
    )
    return totals.select(
        "n_terms",
        "n_categories",
        (F.col("n_terms") * F.col("n_categories")).alias("n_grid_pairs"),
        "n_meeting_pairs",
        F.col("docs.both").alias("docs_in_both"),
        F.col("docs.only_left").alias("docs_without_category"),
        F.col("docs.only_right").alias("docs_without_terms"),
        "terms_without_stem",
        "unused_terms",
    )

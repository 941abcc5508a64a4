"""Per-category term statistics: lift, chi-square and mean weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import scores
from lexwake.operators.corpus.counts import (
    WIDE_TILE_TERMS,
    count_category_totals,
    compute_pair_counts,
)
from lexwake.operators.corpus.documents import collect_term_sets, get_max_term_weights
from lexwake.scaling.joins import tiled_join
from lexwake.scaling.scratch import materialize


def chi_square(doc_terms: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Return ``(term_id, category, n_both, lift, chi_square)`` for each co-occurring pair.

    The population is the distinct documents that have both a term and a category.
    """
    assignments = doc_categories.distinct()
    documents = materialize(
        collect_term_sets(doc_terms).join(assignments, "doc_id", "left_semi")
    )
    pair_counts = compute_pair_counts(
        documents, assignments.join(documents, "doc_id", "left_semi")
    )
    contingency_counts = (
        F.col("n_tc"),
        F.col("n_t"),
        F.col("n_c"),
        documents.agg(F.count("*")).scalar(),
    )
    return pair_counts.select(
        "term_id",
        "category",
        F.col("n_tc").alias("n_both"),
        scores.lift(*contingency_counts).alias("lift"),
        scores.chi_square(*contingency_counts).alias("chi_square"),
    )


def weight_profiles(doc_terms: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Return each category's centroid as ``(category, term_id, n_docs, mean_weight)``.

    The mean is over all documents in the category with at least one weighted term. A missing term
    counts as weight 0.
    """
    weights = materialize(
        get_max_term_weights(doc_terms).filter(F.col("weight").isNotNull())
    )
    assignments = doc_categories.distinct()
    category_docs = assignments.join(weights.select("doc_id").distinct(), "doc_id")
    return (
        tiled_join(assignments, weights, ["doc_id"], WIDE_TILE_TERMS)
        .groupBy("category", "term_id")
        .agg(F.count("*").alias("n_docs"), F.sum("weight").alias("total"))
        .join(count_category_totals(category_docs), "category")
        .withColumn("mean_weight", F.col("total") / F.col("n_c"))
        .select("category", "term_id", "n_docs", "mean_weight")
    )

"""Category statistics derived only from document-category assignments."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.operators.corpus.documents import collect_category_sets
from lexwake.scaling.frames import create_empty_dataframe
from lexwake.scaling.graphs import find_roots_and_depths
from lexwake.scaling.joins import explode_pairs
from lexwake.scaling.scratch import materialize, materialize_and_measure


def category_list(doc_categories: DataFrame) -> DataFrame:
    """Return one row ``(categories, n_categories)`` with the sorted distinct categories."""
    return (
        doc_categories.select("category")
        .distinct()
        .agg(
            F.sort_array(F.collect_list("category")).alias("categories"),
            F.count("*").alias("n_categories"),
        )
    )


def _count_shared_documents(doc_categories: DataFrame) -> DataFrame:
    """Count shared documents as ``(category_a, category_b, n_both)``, with ``a <= b``.

    A self-pair gives the category's size. Documents are pre-aggregated by category set, so only
    the few distinct sets are exploded into pairs.
    """
    set_counts = collect_category_sets(doc_categories).groupBy("categories").count()
    return (
        explode_pairs(set_counts, "categories", "category_a", "category_b")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("n_both"))
    )


def _get_category_sizes(pair_counts: DataFrame) -> DataFrame:
    """Extract ``(category, n_docs)`` from the output of :func:`_count_shared_documents`."""
    return pair_counts.filter(F.col("category_a") == F.col("category_b")).select(
        F.col("category_a").alias("category"), F.col("n_both").alias("n_docs")
    )


def _join_category_sizes(pair_counts: DataFrame) -> DataFrame:
    """Drop self-pairs and join the category sizes as ``n_a`` and ``n_b``."""
    return (
        pair_counts.filter(F.col("category_a") != F.col("category_b"))
        .join(_get_category_sizes(pair_counts).toDF("category_a", "n_a"), "category_a")
        .join(_get_category_sizes(pair_counts).toDF("category_b", "n_b"), "category_b")
    )


def category_pair_jaccard(doc_categories: DataFrame) -> DataFrame:
    """Compute the Jaccard index for each pair of overlapping categories.

    Returns ``(category_a, category_b, n_both, n_either, jaccard_index)``.
    """
    n_either = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return _join_category_sizes(
        materialize(_count_shared_documents(doc_categories))
    ).select(
        "category_a",
        "category_b",
        "n_both",
        n_either.alias("n_either"),
        (F.col("n_both") / n_either).alias("jaccard_index"),
    )


def category_hierarchy(
    doc_categories: DataFrame, min_coverage: float = 0.9
) -> DataFrame:
    """Infer the category hierarchy as ``(category, n_docs, parent, root, depth)``.

    A category's parent is the smallest strictly larger category that contains at least a
    ``min_coverage`` fraction of its documents.
    """
    pair_counts = materialize(_count_shared_documents(doc_categories))
    a, b = (
        F.struct(
            F.col(f"n_{side}").alias("n_docs"),
            F.col(f"category_{side}").alias("category"),
        )
        for side in "ab"
    )
    smaller, larger = F.least(a, b), F.greatest(a, b)
    parents = (
        _join_category_sizes(pair_counts)
        .filter(
            (F.col("n_a") != F.col("n_b"))
            & (F.col("n_both") / smaller["n_docs"] >= min_coverage)
        )
        .groupBy(smaller["category"].alias("category"))
        .agg(F.min(larger)["category"].alias("parent"))
    )
    tree = materialize(
        _get_category_sizes(pair_counts).join(parents, "category", "left")
    )
    ancestry = find_roots_and_depths(
        tree.select(F.col("category").alias("node"), "parent")
    )
    return tree.join(ancestry.withColumnRenamed("node", "category"), "category")


def frequent_category_sets(
    doc_categories: DataFrame, min_support: float = 0.005, min_docs: int = 3
) -> DataFrame:
    """Return ``(categories, n_docs, support)`` for frequent itemsets of two or more categories."""
    transactions, total_docs = materialize_and_measure(
        collect_category_sets(doc_categories).select("categories"), F.count("*")
    )
    if total_docs < max(min_docs, 1):
        schema = "categories array<string>, n_docs long, support double"
        return create_empty_dataframe(transactions.sparkSession, schema)

    # Subtract half a document so floating-point error cannot drop an itemset at the threshold.
    adjusted_support = (
        max(min_support * total_docs - 0.5, min_docs - 0.5, 0.0) / total_docs
    )
    itemsets = (
        FPGrowth(itemsCol="categories", minSupport=adjusted_support)
        .fit(transactions)
        .freqItemsets
    )
    return itemsets.select(
        F.sort_array("items").alias("categories"),
        F.col("freq").alias("n_docs"),
        (F.col("freq") / total_docs).alias("support"),
    ).filter((F.size("categories") > 1) & (F.col("support") >= min_support))

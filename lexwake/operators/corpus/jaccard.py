"""Jaccard similarity between terms and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions.scores import jaccard
from lexwake.operators.corpus import counts
from lexwake.operators.corpus.documents import collect_term_sets
from lexwake.scaling.joins import broadcast_if_small, build_dense_matrix
from lexwake.scaling.ranking import top_k_per_group
from lexwake.scaling.scratch import materialize

# Round sums to this many decimals when ranking, so that summation order does not break ties.
TIE_DECIMALS = 9


def with_jaccard_index(pair_counts: DataFrame) -> DataFrame:
    """Add ``jaccard_index`` to rows that have ``n_t``, ``n_c`` and ``n_tc``."""
    score = jaccard(F.col("n_tc"), F.col("n_t"), F.col("n_c"))
    return pair_counts.withColumn("jaccard_index", score)


def compute_counts_with_stems(
    vectors: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """Return ``(term_id, category, stem, n_t, n_c, n_tc)`` per co-occurring pair and stem entry."""
    return (
        counts.compute_pair_counts(vectors, doc_categories)
        .join(term_stems, "term_id")
        .select("term_id", "category", "stem", "n_t", "n_c", "n_tc")
    )


def term_category_jaccard(
    vectors: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """Return ``(category, stem, jaccard_index)`` for each co-occurring term and category.

    Inputs are not deduplicated, so duplicate lines are counted and can push a score outside
    ``(0, 1]``. Terms without a stem are dropped, and terms that share a stem remain separate rows.
    See :func:`stem_set_jaccard` for the set-based index.
    """
    scored = with_jaccard_index(
        compute_counts_with_stems(vectors, doc_categories, term_stems)
    )
    return scored.select("category", "stem", "jaccard_index")


def build_term_category_grid(
    vectors: DataFrame, doc_categories: DataFrame
) -> DataFrame:
    """Return counts and scores for all term-category pairs, with zeros where they never co-occur.

    Each term row carries its per-category counts, so no further join is needed to fill the grid.
    """
    term_counts, category_totals = counts.compute_counts_and_totals(
        vectors, doc_categories
    )
    entries = F.sort_array(F.collect_list(F.struct("category", "n_tc")))
    terms = term_counts.groupBy("term_id").agg(
        F.sum("n_tokens").alias("n_t"),
        entries["category"].alias("met"),
        entries["n_tc"].alias("counts"),
    )
    n_tc = F.get("counts", F.array_position("met", F.col("category")).cast("int") - 1)
    grid = build_dense_matrix(materialize(terms), materialize(category_totals)).select(
        "term_id", "category", "n_t", "n_c", F.coalesce(n_tc, F.lit(0)).alias("n_tc")
    )
    return with_jaccard_index(grid)


def compute_set_jaccard(documents: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Compute set-based pair counts and ``jaccard_index`` from ``collect_term_sets`` output."""
    return with_jaccard_index(
        counts.compute_pair_counts(documents, doc_categories.distinct())
    )


def stem_set_jaccard(
    doc_terms: DataFrame, doc_categories: DataFrame, term_stems: DataFrame
) -> DataFrame:
    """Return ``(category, stem, n_both, n_either, jaccard_index)`` over distinct documents.

    Terms that share a stem are merged, and duplicate input rows do not affect the result.
    """
    doc_stems = doc_terms.join(term_stems.distinct(), "term_id").select(
        "doc_id", F.col("stem").alias("term_id")
    )
    return compute_set_jaccard(collect_term_sets(doc_stems), doc_categories).select(
        "category",
        F.col("term_id").alias("stem"),
        F.col("n_tc").alias("n_both"),
        (F.col("n_t") + F.col("n_c") - F.col("n_tc")).alias("n_either"),
        "jaccard_index",
    )


def get_min_stem_per_term(term_stems: DataFrame) -> DataFrame:
    """Return ``(term_id, stem)`` with each term's smallest stem, for use as a display name."""
    return term_stems.groupBy("term_id").agg(F.min("stem").alias("stem"))


def top_terms(
    doc_terms: DataFrame, doc_categories: DataFrame, term_stems: DataFrame, k: int = 20
) -> DataFrame:
    """Return ``(category, rank, term_id, stem, jaccard_index)`` for each category's top terms."""
    scores = compute_set_jaccard(collect_term_sets(doc_terms), doc_categories)
    return (
        top_k_per_group(scores, ["category"], [F.desc("jaccard_index"), "term_id"], k)
        .join(get_min_stem_per_term(term_stems), "term_id", "left")
        .select("category", "rank", "term_id", "stem", "jaccard_index")
    )


def suggest_categories(
    doc_terms: DataFrame, doc_categories: DataFrame, k: int = 3
) -> DataFrame:
    """Suggest categories for uncategorised documents as ``(doc_id, rank, category, score)``.

    A category's score is the sum of its Jaccard indexes with the document's distinct terms.
    """
    documents = materialize(collect_term_sets(doc_terms))
    # Pack the scores into two arrays per term so they are small enough to broadcast. Each
    # document's sums can then be fully aggregated before any shuffle.
    term_scores = (
        compute_set_jaccard(documents, doc_categories)
        .groupBy("term_id")
        .agg(F.collect_list(F.struct("category", "jaccard_index")).alias("votes"))
        .select(
            "term_id",
            F.col("votes.category").alias("categories"),
            "votes.jaccard_index",
        )
    )
    doc_scores = (
        documents.join(
            doc_categories.select("doc_id").distinct(), "doc_id", "left_anti"
        )
        .select("doc_id", F.explode("terms").alias("term_id"))
        .join(broadcast_if_small(term_scores), "term_id")
        .select(
            "doc_id",
            "jaccard_index",
            F.posexplode("categories").alias("at", "category"),
        )
        .groupBy("doc_id", "category")
        .agg(F.sum(F.get("jaccard_index", "at")).alias("score"))
    )
    order_by = [F.round("score", TIE_DECIMALS).desc(), "category"]
    top_categories = top_k_per_group(doc_scores, ["doc_id"], order_by, k)
    return top_categories.select("doc_id", "rank", "category", "score")

"""Term, category and term-category co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexwake.scaling.joins import tiled_join
from lexwake.scaling.scratch import materialize

# A document with more categories than this is *wide*. Its terms are pre-aggregated before the join
# with its categories, to limit fan-out if it also has many input lines.
WIDE_DOCUMENT_CATEGORIES = 24

# Number of a wide document's terms that one task joins at a time.
WIDE_TILE_TERMS = 4096


def docs_per_category(doc_categories: DataFrame) -> DataFrame:
    """Count assignments and distinct documents per category as ``(category, n_c, n_docs)``."""
    return doc_categories.groupBy("category").agg(
        F.count("*").alias("n_c"), F.count_distinct("doc_id").alias("n_docs")
    )


def docs_per_term(doc_terms: DataFrame) -> DataFrame:
    """Count occurrences and distinct documents per term as ``(term_id, n_t, n_docs)``."""
    return doc_terms.groupBy("term_id").agg(
        F.count("*").alias("n_t"), F.count_distinct("doc_id").alias("n_docs")
    )


def count_category_totals(doc_categories: DataFrame) -> DataFrame:
    """Count assignments per category as ``(category, n_c)``."""
    return doc_categories.groupBy("category").agg(F.count("*").alias("n_c"))


def aggregate_assignments(
    doc_categories: DataFrame, copies: str | None = None
) -> DataFrame:
    """Return ``(doc_id, category, n_lines, is_first, is_wide)`` per distinct assignment.

    Duplicates are collapsed into a count to avoid join fan-out. ``copies`` names an existing count
    column to sum instead. ``is_first`` is true for exactly one assignment per document.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("category")
    unbounded_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        doc_categories.groupBy("doc_id", "category")
        .agg((F.sum(copies) if copies else F.count("*")).alias("n_lines"))
        .withColumns(
            {
                "is_first": F.row_number().over(doc_window) == 1,
                "is_wide": F.count("*").over(unbounded_window)
                > WIDE_DOCUMENT_CATEGORIES,
            }
        )
    )


def sum_assignment_totals(assignments: DataFrame) -> DataFrame:
    """Compute :func:`count_category_totals` from the output of :func:`aggregate_assignments`."""
    return assignments.groupBy("category").agg(F.sum("n_lines").alias("n_c"))


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy("term_id", *keys).agg(
        F.sum("n_tc").alias("n_tc"), F.sum("n_tokens").alias("n_tokens")
    )


def _count_terms_by(vectors: DataFrame, labels: DataFrame, *keys: str) -> DataFrame:
    """Count terms by ``keys``, joining before exploding to avoid shuffling a row per occurrence."""
    occurrences = vectors.join(labels, "doc_id", "left").select(
        F.explode("terms").alias("term_id"),
        *keys,
        F.coalesce("n_lines", F.lit(0)).alias("n_tc"),
        F.coalesce("is_first", F.lit(True)).cast("long").alias("n_tokens"),
    )
    return _sum_counts(occurrences, *keys)


def _count_with_wide_documents(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count terms, pre-aggregating wide documents by id before joining their categories."""
    is_wide = F.col("is_wide")
    is_first = F.col("is_first")
    labels = assignments.filter(~is_wide | is_first).withColumns(
        {
            "category": F.when(~is_wide, F.col("category")),
            "wide_doc": F.when(is_wide, F.col("doc_id")),
            "n_lines": F.when(is_wide, 1).otherwise(F.col("n_lines")),
        }
    )
    counts = materialize(_count_terms_by(vectors, labels, "category", "wide_doc"))
    wide_labels = assignments.filter(is_wide).withColumnRenamed("doc_id", "wide_doc")
    wide_terms = counts.filter(F.col("wide_doc").isNotNull()).drop("category")
    wide_counts = tiled_join(
        wide_labels, wide_terms, ["wide_doc"], WIDE_TILE_TERMS
    ).select(
        "term_id",
        "category",
        (F.col("n_tc") * F.col("n_lines")).alias("n_tc"),
        (F.col("n_tokens") * is_first.cast("long")).alias("n_tokens"),
    )
    regular_counts = counts.filter(F.col("wide_doc").isNull()).drop("wide_doc")
    return _sum_counts(regular_counts.unionByName(wide_counts), "category")


def count_terms_by_category(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count terms per category as ``(term_id, category, n_tc, n_tokens)``.

    ``assignments`` is the materialized output of :func:`aggregate_assignments`. ``n_tc`` is the
    co-occurrence count. ``n_tokens`` attributes each term occurrence to exactly one category (null
    for unlabelled documents), so the same pass also gives the term totals. Both counts are additive
    across parts of a corpus.
    """
    if assignments.filter("is_wide").isEmpty():
        return _count_terms_by(vectors, assignments, "category")
    return _count_with_wide_documents(vectors, assignments)


def compute_counts_and_totals(
    vectors: DataFrame, doc_categories: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`count_terms_by_category` and :func:`count_category_totals` together.

    Each input is scanned once.
    """
    assignments = materialize(aggregate_assignments(doc_categories))
    return count_terms_by_category(vectors, assignments), sum_assignment_totals(
        assignments
    )


def with_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Add term and category totals, returning ``(term_id, category, n_t, n_c, n_tc)``.

    The inputs come from :func:`count_terms_by_category` and :func:`count_category_totals`. Each
    window partition has one row per category, regardless of term frequency.
    """
    return (
        counts.withColumn("n_t", F.sum("n_tokens").over(Window.partitionBy("term_id")))
        .join(totals, "category")
        .select("term_id", "category", "n_t", "n_c", "n_tc")
    )


def compute_pair_counts(vectors: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Return ``(term_id, category, n_t, n_c, n_tc)`` for each co-occurring term and category.

    ``n_t`` and ``n_c`` each cover their full input, including documents missing from the other.
    """
    return with_totals(*compute_counts_and_totals(vectors, doc_categories))


def count_cooccurrences(vectors: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Return ``(term_id, category, n_tc)``, summing occurrences times assignments over documents."""
    counts, _ = compute_counts_and_totals(vectors, doc_categories)
    return counts.filter(F.col("category").isNotNull()).drop("n_tokens")

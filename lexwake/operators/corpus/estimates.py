"""Approximate Jaccard indexes from sketches whose size is independent of the corpus size.

Each term or category is sketched by sampling its documents with the lowest hashes, as in Cohen and
Kaplan, "Summarizing Data using Bottom-k Sketches" (2007). Sampling is consistent across two
sketches up to the lower of their rates, so their overlap estimates that of the full sets. The
standard error is about ``0.5 / sqrt(sample_size)``; scores are exact for sets below that size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions.scores import jaccard
from lexwake.scaling.frames import select_once
from lexwake.scaling.joins import broadcast_if_small, explode_pairs, tiled_join
from lexwake.scaling.scratch import materialize

# Relative error of the cardinality estimates that determine the sampling rates, and a safety
# factor that in practice bounds the error in the ratio of two such estimates.
_SIZE_RELATIVE_ERROR = 0.1
_SIZE_TOLERANCE_FACTOR = 2


def _is_sampled(doc_hash: Column, rate: Column) -> Column:
    return doc_hash / 2.0**63 <= rate


def _passes_size_filter(size_a: Column, size_b: Column, min_jaccard: float) -> Column:
    """Check whether two sets are close enough in estimated size to reach ``min_jaccard``."""
    return _SIZE_TOLERANCE_FACTOR * F.least(size_a, size_b) >= min_jaccard * F.greatest(
        size_a, size_b
    )


def _sample_doc_hashes(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample up to roughly ``sample_size`` document hashes per key as ``(key, doc, size, rate)``."""
    hashed = df.select(key, F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("doc"))
    sizes = hashed.groupBy(key).agg(
        F.approx_count_distinct("doc", _SIZE_RELATIVE_ERROR).alias("size")
    )
    rate = F.least(sample_size / F.col("size"), F.lit(1.0))
    sampled = hashed.join(broadcast_if_small(sizes), key).filter(
        _is_sampled(F.col("doc"), rate)
    )
    return sampled.distinct().withColumn("rate", rate)


def approx_term_category_jaccard(
    doc_terms: DataFrame,
    doc_categories: DataFrame,
    min_jaccard: float = 0.125,
    sample_size: int = 2048,
) -> DataFrame:
    """Return ``(term_id, category, approx_jaccard)`` for estimates of at least ``min_jaccard``.

    With the defaults, pairs with a true index of 0.2 are almost certainly included and those below
    0.05 excluded.
    """

    def estimate_sizes(samples: DataFrame, key: str, output_col: str) -> DataFrame:
        return samples.groupBy(key).agg(
            (F.count("*") / F.max("rate")).alias(output_col)
        )

    term_samples = materialize(_sample_doc_hashes(doc_terms, "term_id", sample_size))
    category_samples = materialize(
        _sample_doc_hashes(doc_categories, "category", sample_size)
    )
    n_both = F.least("overlap", "n_t", "n_c")
    estimate = F.least(jaccard(n_both, F.col("n_t"), F.col("n_c")), F.lit(1.0))
    return (
        term_samples.join(
            category_samples.toDF("category", "doc", "category_size", "category_rate"),
            "doc",
        )
        .filter(_passes_size_filter(F.col("size"), F.col("category_size"), min_jaccard))
        .groupBy("term_id", "category")
        .agg((F.count("*") / F.min(F.least("rate", "category_rate"))).alias("overlap"))
        .join(estimate_sizes(term_samples, "term_id", "n_t"), "term_id")
        .join(estimate_sizes(category_samples, "category", "n_c"), "category")
        .select("term_id", "category", estimate.alias("approx_jaccard"))
        .filter(F.col("approx_jaccard") >= min_jaccard)
    )


def approx_similar_terms(
    doc_terms: DataFrame,
    min_docs: int = 3,
    min_jaccard: float = 0.4,
    sample_size: int = 512,
    n_leading: int = 8,
) -> DataFrame:
    """Return ``(term_a, term_b, approx_jaccard)`` for term pairs with similar document sets.

    A pair is a candidate only if the terms share at least two of their ``n_leading`` lowest hashes.
    With the defaults, recall is about 99% at a Jaccard index of 0.5 and higher above it, and very
    few unrelated pairs become candidates.
    """
    sketches = materialize(
        _sample_doc_hashes(doc_terms, "term_id", sample_size)
        .groupBy("term_id", "size", "rate")
        .agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        .filter(F.size("docs") >= min_docs)
    )
    prefixes = sketches.select(
        "term_id", "size", F.slice("docs", 1, n_leading).alias("docs")
    )
    buckets = (
        explode_pairs(prefixes, "docs", "low", "high")
        .filter(F.col("low") != F.col("high"))
        .select(F.xxhash64("low", "high"), "term_id", "size")
    )
    candidates = (
        tiled_join(
            *(buckets.toDF("bucket", f"term_{s}", f"size_{s}") for s in "ab"),
            ["bucket"],
        )
        .filter(F.col("term_a") < F.col("term_b"))
        .filter(_passes_size_filter(F.col("size_a"), F.col("size_b"), min_jaccard))
        .select("term_a", "term_b")
        .distinct()
    )

    common_rate = F.least("rate_a", "rate_b")
    n_a, n_b = (
        F.size(F.filter(f"docs_{side}", lambda doc: _is_sampled(doc, common_rate)))
        for side in "ab"
    )
    n_both = F.size(F.array_intersect("docs_a", "docs_b"))
    has_min_overlap = n_both >= min_jaccard * F.least(
        F.size("docs_a"), F.size("docs_b")
    )
    estimate = F.when(has_min_overlap, jaccard(n_both, n_a, n_b))
    samples = sketches.select("term_id", "rate", "docs")
    sample_pairs = candidates.join(
        samples.toDF("term_a", "rate_a", "docs_a"), "term_a"
    ).join(samples.toDF("term_b", "rate_b", "docs_b"), "term_b")
    scored = select_once(
        sample_pairs, "term_a", "term_b", estimate.alias("approx_jaccard")
    )
    return scored.filter(F.col("approx_jaccard") >= min_jaccard)

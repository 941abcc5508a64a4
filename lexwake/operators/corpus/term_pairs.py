"""Exact set-similarity join to find terms that occur in largely the same documents.

Generating all term pairs in a document is quadratic in its length. Two filters, based on
Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007), avoid most of that work without
false negatives:

* Size: two terms can be similar only if their document counts are, so other pairs are pruned.
* Prefix: similar terms need a minimum overlap, so almost that many documents (the suffix) can be
  skipped during candidate generation. A term's suffix holds its longest, most expensive documents,
  and is larger when it is the rarer term of a pair (side ``a``) than the more frequent (side ``b``).

Suffix documents are then checked only for candidates that can still reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions.scores import jaccard
from lexwake.operators.corpus.documents import collect_term_sets
from lexwake.scaling.graphs import connected_components, with_component_size
from lexwake.scaling.joins import broadcast_if_small, tiled_join
from lexwake.scaling.scratch import materialize

# Similar pairs are guaranteed to share this many prefix documents. Unrelated terms rarely co-occur
# more than once, so requiring two prunes them before the suffix lookup.
MIN_PREFIX_OVERLAP = 2

TIERS_PER_DOUBLING = 8


def _build_postings(doc_terms: DataFrame) -> DataFrame:
    """Return distinct ``(doc, tier, term_id)`` postings.

    ``doc`` is a numeric surrogate key, and ``tier`` increases with document length.
    """
    documents = materialize(
        collect_term_sets(doc_terms).select(
            F.monotonically_increasing_id().alias("doc"),
            F.floor(F.log2(F.size("terms")) * TIERS_PER_DOUBLING).alias("tier"),
            "terms",
        )
    )
    return documents.select("doc", "tier", F.explode("terms").alias("term_id"))


def _get_suffix_fractions(min_jaccard: float) -> dict[str, float]:
    """Return the fraction of a term's documents allowed in its suffix, for each side of a pair.

    At threshold ``t``, a similar pair shares at least ``t`` of the more frequent term's documents
    and ``2t / (1 + t)`` of the rarer term's. The rarer term uses the midpoint of the two: at the
    upper limit its suffix could cover any shortfall in overlap, and most pairs would need a lookup.
    """
    max_fraction = 2 * min_jaccard / (1 + min_jaccard)
    return {"a": (min_jaccard + max_fraction) / 2, "b": min_jaccard}


def _build_vocabulary(
    postings: DataFrame, min_docs: int, min_jaccard: float
) -> DataFrame:
    """Return ``(term_id, term, size)`` and suffix bounds for terms in ``min_docs`` or more documents.

    ``term`` is a numeric surrogate key. On side ``a`` the suffix is the term's ``n_aside_a``
    documents above ``top_tier_a``, and likewise on side ``b``.
    """
    agg_exprs = []
    for side, fraction in _get_suffix_fractions(min_jaccard).items():
        min_overlap = F.greatest(F.floor(F.col("size") * fraction), F.lit(min_docs))
        is_suffix = F.col("from_top") <= min_overlap - MIN_PREFIX_OVERLAP
        agg_exprs += [
            F.max(F.when(~is_suffix, F.col("tier"))).alias(f"top_tier_{side}"),
            F.sum(F.when(is_suffix, F.col("count")).otherwise(0)).alias(
                f"n_aside_{side}"
            ),
        ]
    term_window = Window.partitionBy("term_id")
    return (
        postings.groupBy("term_id", "tier")
        .count()
        .withColumn("size", F.sum("count").over(term_window))
        .withColumn(
            "from_top", F.sum("count").over(term_window.orderBy(F.desc("tier")))
        )
        .filter(F.col("size") >= min_docs)
        .groupBy("term_id", "size")
        .agg(*agg_exprs)
        .withColumn("term", F.monotonically_increasing_id())
    )


def _rename_for_side(df: DataFrame, side: str, *col_names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in col_names})


def _select_terms_for_side(side: str, vocabulary: DataFrame) -> DataFrame:
    terms = vocabulary.select(
        "term_id", "term", "size", f"top_tier_{side}", f"n_aside_{side}"
    )
    return _rename_for_side(terms, side, "term_id", "term", "size")


def _select_prefixes_for_side(side: str, postings: DataFrame) -> DataFrame:
    prefixes = postings.filter(~F.col(f"is_aside_{side}")).select("doc", "term", "size")
    return _rename_for_side(prefixes, side, "term", "size")


def _count_prefix_overlap(postings: DataFrame, min_jaccard: float) -> DataFrame:
    """Count shared prefix documents as ``(term_a, term_b, n_met)``, applying the size filter."""
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("term_a") < F.col("term_b"))
    )
    return (
        tiled_join(
            _select_prefixes_for_side("a", postings),
            _select_prefixes_for_side("b", postings),
            ["doc"],
        )
        .filter(is_ordered & (size_a / size_b >= min_jaccard))
        .groupBy("term_a", "term_b")
        .agg(F.count("*").alias("n_met"))
    )


def _orient_pairs_by_top_tier(pairs: DataFrame) -> DataFrame:
    """Orient each pair so that ``term`` has the lower ``top_tier`` and ``partner`` is the other.

    Any shared documents not counted by :func:`_count_prefix_overlap` are among the ``n_aside``
    suffix documents of ``term``.
    """

    def choose_by_tier(col_if_a: str, col_if_b: str) -> Column:
        a_has_lower_tier = F.col("top_tier_a") <= F.col("top_tier_b")
        return F.when(a_has_lower_tier, F.col(col_if_a)).otherwise(F.col(col_if_b))

    return pairs.select(
        *(
            choose_by_tier(f"{name}_a", f"{name}_b").alias(name)
            for name in ("term", "top_tier", "n_aside")
        ),
        choose_by_tier("term_b", "term_a").alias("partner"),
        "term_id_a",
        "term_id_b",
        "size_a",
        "size_b",
        "n_met",
    )


def _count_suffix_overlap(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Count the shared documents above each pair's ``top_tier`` as ``(term, partner, n_missed)``."""
    lookups = candidates.filter(F.col("n_aside") > 0).select(
        "term", "partner", "top_tier"
    )
    is_suffix = F.col("tier") > F.col("top_tier")
    partner_docs = postings.join(
        lookups.drop("term"),
        (F.col("term") == F.col("partner")) & is_suffix,
        "left_semi",
    ).select("doc", F.col("term").alias("partner"))
    # A term's side-b suffix is a subset of its side-a suffix, so is_aside_a covers both.
    return (
        postings.filter("is_aside_a")
        .join(lookups, "term")
        .filter(is_suffix)
        .join(partner_docs.hint("merge"), ["doc", "partner"], "left_semi")
        .groupBy("term", "partner")
        .agg(F.count("*").alias("n_missed"))
    )


def similar_term_pairs(
    doc_terms: DataFrame, min_docs: int = 3, min_jaccard: float = 0.3
) -> DataFrame:
    """Return ``(term_a, term_b, n_both, jaccard_index)`` for all pairs meeting both thresholds."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must lie in (0, 1]")

    def compute_score(n_both: Column) -> Column:
        return jaccard(n_both, F.col("size_a"), F.col("size_b"))

    def meets_thresholds(n_both: Column) -> Column:
        return (n_both >= min_docs) & (compute_score(n_both) >= min_jaccard)

    postings = _build_postings(doc_terms)
    vocabulary = broadcast_if_small(_build_vocabulary(postings, min_docs, min_jaccard))
    suffix_flags = [
        (F.col("tier") > F.col(f"top_tier_{s}")).alias(f"is_aside_{s}") for s in "ab"
    ]
    encoded_postings = postings.join(vocabulary, "term_id").select(
        "doc", "tier", "term", "size", *suffix_flags
    )
    encoded_postings = materialize(encoded_postings)

    pairs = (
        _count_prefix_overlap(encoded_postings, min_jaccard)
        .filter(F.col("n_met") >= min(MIN_PREFIX_OVERLAP, min_docs))
        .join(_select_terms_for_side("a", vocabulary), "term_a")
        .join(_select_terms_for_side("b", vocabulary), "term_b")
    )
    max_overlap = F.least(F.col("n_met") + F.col("n_aside"), "size_a")
    candidates = materialize(
        _orient_pairs_by_top_tier(pairs).filter(meets_thresholds(max_overlap))
    )
    n_both = F.col("n_met") + F.coalesce("n_missed", F.lit(0))
    return (
        candidates.join(
            _count_suffix_overlap(candidates, encoded_postings),
            ["term", "partner"],
            "left",
        )
        .filter(meets_thresholds(n_both))
        .select(
            F.least("term_id_a", "term_id_b").alias("term_a"),
            F.greatest("term_id_a", "term_id_b").alias("term_b"),
            n_both.alias("n_both"),
            compute_score(n_both).alias("jaccard_index"),
        )
    )


def term_clusters(
    doc_terms: DataFrame, min_docs: int = 3, min_jaccard: float = 0.3
) -> DataFrame:
    """Return connected components of similar terms as ``(term_id, cluster_id, cluster_size)``."""
    edges = similar_term_pairs(doc_terms, min_docs, min_jaccard).select(
        "term_a", "term_b"
    )
    return with_component_size(connected_components(edges.toDF("src", "dst"))).select(
        F.col("node").alias("term_id"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )

"""Short keyword rules (terms combined with OR) that approximate each category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.operators.corpus.counts import compute_pair_counts
from lexwake.operators.corpus.documents import (
    collect_category_sets,
    coalesce_to_empty_array,
    collect_term_sets,
)
from lexwake.scaling.frames import union_all
from lexwake.scaling.joins import broadcast_if_small
from lexwake.scaling.ranking import top_k_per_group
from lexwake.scaling.scratch import materialize


def _extend_rules(rules: DataFrame, gains: DataFrame) -> DataFrame:
    """Append the best-scoring term to each rule, dropping rules that no term improves.

    A rule is ``(category, keywords, n_both, n_either)``. ``gains`` holds the number of additional
    documents ``inside`` and ``outside`` the category that each term would match.
    """
    n_both = F.col("n_both") + F.col("inside")
    n_either = F.col("n_either") + F.col("outside")
    candidates = (
        gains.join(rules, "category")
        .withColumn("score", n_both / n_either)
        .filter(F.col("score") > F.col("n_both") / F.col("n_either"))
    )
    return top_k_per_group(
        candidates, ["category"], [F.desc("score"), "term_id"], 1
    ).select(
        "category",
        F.array_append("keywords", F.col("term_id")).alias("keywords"),
        n_both.alias("n_both"),
        n_either.alias("n_either"),
    )


def _update_gains(
    gains: DataFrame, rules: DataFrame, documents: DataFrame
) -> DataFrame:
    """Subtract the documents newly matched by each rule's latest keyword from ``gains``."""
    latest_keywords = rules.select(
        "category", "keywords", F.element_at("keywords", -1).alias("keyword")
    )
    previous_keywords = F.slice("keywords", 1, F.size("keywords") - 1)
    is_member = F.array_contains("categories", F.col("category")).cast("long")
    gain_deltas = (
        documents.withColumn("keyword", F.explode("terms"))
        .join(latest_keywords, "keyword")
        .filter(~F.arrays_overlap("terms", previous_keywords))
        .select(
            "category",
            "terms",
            (-is_member).alias("inside"),
            (is_member - 1).alias("outside"),
        )
        .select("category", F.explode("terms").alias("term_id"), "inside", "outside")
    )
    return (
        gains.join(latest_keywords, "category", "left_semi")
        .unionByName(gain_deltas)
        .groupBy("category", "term_id")
        .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .filter(F.col("inside") > 0)
    )


def keyword_rules(
    doc_terms: DataFrame, doc_categories: DataFrame, max_terms: int = 5
) -> DataFrame:
    """Greedily build one rule per category, as ``(category, step, term_id, jaccard_index)``.

    A rule matches documents containing any of its terms. Each step adds the term from the full
    vocabulary that most increases the Jaccard index between the matches and the category. All
    categories are processed together, and gains are updated incrementally from the documents newly
    matched in the previous step.
    """
    documents = materialize(
        collect_term_sets(doc_terms)
        .join(collect_category_sets(doc_categories), "doc_id", "left")
        .select("doc_id", "terms", coalesce_to_empty_array("categories"))
    )
    pair_counts = materialize(
        compute_pair_counts(documents.drop("categories"), doc_categories.distinct())
    )
    gains = pair_counts.select(
        "category",
        "term_id",
        F.col("n_tc").alias("inside"),
        (F.col("n_t") - F.col("n_tc")).alias("outside"),
    )
    rules = pair_counts.groupBy("category").agg(
        F.array().cast("array<string>").alias("keywords"),
        F.lit(0).alias("n_both"),
        F.max("n_c").alias("n_either"),
    )

    rules_by_step = []
    for step in range(max_terms):
        if step:
            gains = materialize(_update_gains(gains, rules, documents))
        rules = broadcast_if_small(_extend_rules(rules, gains))
        rules_by_step.append(rules)
    return union_all(rules_by_step).select(
        "category",
        F.size("keywords").alias("step"),
        F.element_at("keywords", -1).alias("term_id"),
        (F.col("n_both") / F.col("n_either")).alias("jaccard_index"),
    )

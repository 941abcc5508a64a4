"""A linear multi-label classifier for document categories.

A term's weight for a category is how much it raises the category's probability. Weights are derived
from counts, so all categories are trained together in one pass over the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions.scores import chi_square
from lexwake.learning.evaluation import is_held_out, report_metrics
from lexwake.operators.corpus.counts import count_category_totals, compute_pair_counts
from lexwake.operators.corpus.documents import collect_category_sets, collect_term_sets
from lexwake.scaling.joins import broadcast_if_small
from lexwake.scaling.scratch import materialize_and_measure
from lexwake.sources.sinks import write_table

# Added to every document; cannot collide with a real token. Its tiny weight makes the most frequent
# category the fallback for documents with no informative terms.
BIAS_TERM = " "
PRIOR_WEIGHT = 1e-6


def train(
    doc_terms: DataFrame,
    doc_categories: DataFrame,
    min_chi_square: float = 10.0,
    smoothing_docs: int = 5,
) -> DataFrame:
    """Train a ``(term_id, category, weight)`` model on the documents present in both inputs.

    Only statistically significant associations get a weight, and rare terms' weights are shrunk.
    """
    labelled, n_docs = materialize_and_measure(
        collect_term_sets(doc_terms).join(
            collect_category_sets(doc_categories), "doc_id"
        ),
        F.count("*"),
    )
    labels = labelled.select("doc_id", F.explode("categories").alias("category"))
    n_tc = F.col("n_tc")
    n_t = F.col("n_t")
    n_c = F.col("n_c")
    excess_count = n_tc - n_t * (n_c / n_docs)
    is_significant = chi_square(n_tc, n_t, n_c, F.lit(n_docs)) > min_chi_square
    term_weights = (
        compute_pair_counts(labelled.drop("categories"), labels)
        .filter((n_tc > 1) & (excess_count > 0) & is_significant)
        .select(
            "term_id",
            "category",
            (excess_count / (n_t + smoothing_docs)).alias("weight"),
        )
    )
    top_category = (
        count_category_totals(labels).orderBy(F.desc("n_c"), "category").limit(1)
    )
    return term_weights.union(
        top_category.select(F.lit(BIAS_TERM), "category", F.lit(PRIOR_WEIGHT))
    )


def predict(
    model: DataFrame, doc_terms: DataFrame, min_score_ratio: float = 0.35
) -> DataFrame:
    """Return ``(doc_id, category, score)`` for each document's predicted categories.

    A category is predicted if it scores at least ``min_score_ratio`` times the document's maximum.
    """
    max_score = F.max("score").over(Window.partitionBy("doc_id"))
    return (
        collect_term_sets(doc_terms)
        .select(
            "doc_id", F.explode(F.array_append("terms", BIAS_TERM)).alias("term_id")
        )
        .join(broadcast_if_small(model), "term_id")
        .groupBy("doc_id", "category")
        .agg(F.sum("weight").alias("score"))
        .withColumn("best", max_score)
        .filter(F.col("score") >= min_score_ratio * F.col("best"))
        .drop("best")
    )


def evaluate(predictions: DataFrame, doc_categories: DataFrame) -> DataFrame:
    """Compute micro-averaged ``(precision, recall, f1)`` over predicted documents with labels."""
    predicted = collect_category_sets(predictions).withColumnRenamed(
        "categories", "predicted"
    )
    n_correct = F.sum(F.size(F.array_intersect("predicted", "categories")))
    n_predicted = F.sum(F.size("predicted"))
    n_true = F.sum(F.size("categories"))
    return predicted.join(collect_category_sets(doc_categories), "doc_id").agg(
        (n_correct / n_predicted).alias("precision"),
        (n_correct / n_true).alias("recall"),
        (2 * n_correct / (n_predicted + n_true)).alias("f1"),
    )


def classify_held_out_documents(
    doc_terms: DataFrame, doc_categories: DataFrame, output_path: str
) -> DataFrame:
    """Fit on the training split, classify the held-out split, and report precision, recall and F1."""
    held_out = is_held_out("doc_id")
    trained = train(doc_terms.filter(~held_out), doc_categories.filter(~held_out))
    model = write_table(trained, f"{output_path}/model")
    predictions = write_table(
        predict(model, doc_terms.filter(held_out)), f"{output_path}/predictions"
    )
    report_metrics(evaluate(predictions, doc_categories.filter(held_out)), output_path)
    return predictions

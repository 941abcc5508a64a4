"""Document-level aggregations that combine all input lines of each document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_term_sets(doc_terms: DataFrame) -> DataFrame:
    """Return ``(doc_id, terms)`` with each document's distinct terms, in no particular order.

    Sets are partially aggregated before the shuffle and are bounded by the vocabulary size,
    regardless of how many input lines a document has.
    """
    return doc_terms.groupBy("doc_id").agg(F.collect_set("term_id").alias("terms"))


def collect_category_sets(doc_categories: DataFrame) -> DataFrame:
    """Return ``(doc_id, categories)`` with each document's sorted distinct categories."""
    categories = F.sort_array(F.collect_set("category"))
    return doc_categories.groupBy("doc_id").agg(categories.alias("categories"))


def get_max_term_weights(doc_terms: DataFrame) -> DataFrame:
    """Return ``(doc_id, term_id, weight)`` with the maximum weight per document and term."""
    return doc_terms.groupBy("doc_id", "term_id").agg(F.max("weight").alias("weight"))


def _collect_sorted_lists(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Collect a sorted array per document. Duplicates are shuffled as counts and expanded last."""
    value_counts = F.sort_array(F.collect_list(F.struct(input_col, "copies")))
    expanded = F.transform(
        value_counts, lambda entry: F.array_repeat(entry[input_col], entry["copies"])
    )
    return (
        df.groupBy("doc_id", input_col)
        .agg(F.count("*").cast("int").alias("copies"))
        .groupBy("doc_id")
        .agg(F.flatten(expanded).alias(output_col))
    )


def terms_per_doc(doc_terms: DataFrame) -> DataFrame:
    """Return ``(doc_id, terms)`` with terms sorted and duplicates preserved."""
    return _collect_sorted_lists(doc_terms, "term_id", "terms")


def categories_per_doc(doc_categories: DataFrame) -> DataFrame:
    """Return ``(doc_id, categories)`` with categories sorted and duplicates preserved."""
    return _collect_sorted_lists(doc_categories, "category", "categories")


def coalesce_to_empty_array(col_name: str) -> Column:
    """Replace null with an empty array in an ``array<string>`` column."""
    return F.coalesce(col_name, F.array().cast("array<string>")).alias(col_name)


def term_and_category_lists(
    doc_terms: DataFrame, doc_categories: DataFrame
) -> DataFrame:
    """Return ``(doc_id, terms, categories)`` for every document in either input."""
    return (
        terms_per_doc(doc_terms)
        .join(categories_per_doc(doc_categories), "doc_id", "full")
        .select(
            "doc_id",
            coalesce_to_empty_array("terms"),
            coalesce_to_empty_array("categories"),
        )
    )

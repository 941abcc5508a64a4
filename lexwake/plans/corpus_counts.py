"""Queries that count and list the contents of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.operators.corpus import counts, documents, jaccard
from lexwake.plans.inputs import CORPUS_SQL, Corpus


def docs_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments and distinct documents per category."""
    return counts.docs_per_category(Corpus(spark, data_dir).categories)


DOCS_PER_CATEGORY_SQL = f"""WITH {CORPUS_SQL}
SELECT category, count(*) AS n_c, count(DISTINCT doc_id) AS n_docs FROM doc_categories GROUP BY ALL
"""


def docs_per_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct documents per term."""
    return counts.docs_per_term(Corpus(spark, data_dir).terms)


DOCS_PER_TERM_SQL = f"""WITH {CORPUS_SQL}
SELECT term_id, count(*) AS n_t, count(DISTINCT doc_id) AS n_docs FROM doc_terms GROUP BY ALL
"""


def categories_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted categories of each document."""
    return documents.categories_per_doc(Corpus(spark, data_dir).categories)


CATEGORIES_PER_DOC_SQL = f"""WITH {CORPUS_SQL}
SELECT doc_id, list(category ORDER BY category) AS categories FROM doc_categories GROUP BY ALL
"""


def terms_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted terms of each document."""
    return documents.terms_per_doc(Corpus(spark, data_dir).terms)


TERMS_PER_DOC_SQL = f"""WITH {CORPUS_SQL}
SELECT doc_id, list(term_id ORDER BY term_id) AS terms FROM doc_terms GROUP BY ALL
"""


def document_term_category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document with its term and category lists."""
    corpus = Corpus(spark, data_dir)
    return documents.term_and_category_lists(corpus.terms, corpus.categories)


DOCUMENT_TERM_CATEGORY_LISTS_SQL = f"""
SELECT doc_id, coalesce(terms, []) AS terms, coalesce(categories, []) AS categories
FROM ({TERMS_PER_DOC_SQL}) FULL JOIN ({CATEGORIES_PER_DOC_SQL}) USING (doc_id)
"""


def term_category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each term and category co-occur in a document."""
    corpus = Corpus(spark, data_dir)
    return counts.count_cooccurrences(corpus.vectors, corpus.categories)


TERM_CATEGORY_COOCCURRENCE_SQL = f"WITH {CORPUS_SQL} SELECT * FROM cooccurrence"


def term_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three counts used to compute each Jaccard score, with the term's id and stem."""
    corpus = Corpus(spark, data_dir)
    return jaccard.compute_counts_with_stems(
        corpus.vectors, corpus.categories, corpus.stems
    )


TERM_CATEGORY_COUNTS_SQL = f"""WITH {CORPUS_SQL}
SELECT term_id, category, stem, n_t, n_c, n_tc FROM pair_scores JOIN term_stems USING (term_id)
"""


def term_category_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the Jaccard score for every term-category pair, including zero counts."""
    corpus = Corpus(spark, data_dir)
    return jaccard.build_term_category_grid(corpus.vectors, corpus.categories)


TERM_CATEGORY_GRID_SQL = f"""WITH {CORPUS_SQL}
SELECT term_id, category, n_t, n_c, coalesce(n_tc, 0) AS n_tc,
       coalesce(jaccard_index, 0) AS jaccard_index
FROM (FROM term_totals, category_totals) LEFT JOIN pair_scores USING (term_id, category, n_t, n_c)
"""

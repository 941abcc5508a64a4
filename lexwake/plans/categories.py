"""Queries about the categories of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.operators.corpus import categories
from lexwake.plans.inputs import CORPUS_SQL, Corpus

_OVERLAPS_SQL = f"""{CORPUS_SQL},
sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS n_docs FROM labels),
shared AS (
    SELECT a.category AS category_a, b.category AS category_b, a.n_docs AS n_a, b.n_docs AS n_b,
           count(*) AS n_both
    FROM sized a JOIN sized b USING (doc_id) GROUP BY ALL)
"""


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assigned categories as a single sorted list."""
    return categories.category_list(Corpus(spark, data_dir).categories)


CATEGORY_LIST_SQL = f"""WITH {CORPUS_SQL}
SELECT coalesce(list(category ORDER BY category), []) AS categories, count(*) AS n_categories
FROM category_totals
"""


def category_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard index for each pair of categories that share documents."""
    return categories.category_pair_jaccard(Corpus(spark, data_dir).categories)


CATEGORY_PAIR_JACCARD_SQL = f"""WITH {_OVERLAPS_SQL}
SELECT category_a, category_b, n_both, n_a + n_b - n_both AS n_either,
       n_both / n_either AS jaccard_index
FROM shared WHERE category_a < category_b
"""


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each category's parent, root and depth from the document assignments."""
    return categories.category_hierarchy(Corpus(spark, data_dir).categories)


CATEGORY_HIERARCHY_SQL = f"""WITH RECURSIVE {_OVERLAPS_SQL},
tree AS (
    SELECT category_a AS category, n_a AS n_docs,
           first(category_b ORDER BY n_b, category_b)
               FILTER (n_b > n_a AND 10 * n_both >= 9 * n_a) AS parent
    FROM shared GROUP BY ALL),
descent AS (
    SELECT *, category AS root, 0 AS depth FROM tree WHERE parent IS NULL
    UNION ALL
    SELECT tree.*, root, depth + 1 FROM tree JOIN descent ON tree.parent = descent.category)
SELECT * FROM descent
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category itemsets with a minimum support of 0.5% of documents."""
    return categories.frequent_category_sets(Corpus(spark, data_dir).categories)


FREQUENT_CATEGORY_SETS_SQL = f"""WITH RECURSIVE {CORPUS_SQL},
carried AS (
    SELECT doc_id, [category] AS categories, count(DISTINCT doc_id) OVER () AS n_all FROM labels
    UNION ALL
    SELECT doc_id, list_append(categories, category), n_all
    FROM carried JOIN labels USING (doc_id) WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(3, n_all / 200))
SELECT categories, count(*) AS n_docs, n_docs / n_all AS support
FROM carried WHERE len(categories) > 1 GROUP BY categories, n_all
"""

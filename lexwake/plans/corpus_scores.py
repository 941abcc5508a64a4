"""Queries for term-category association scores and term-term similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.operators.corpus import (
    estimates,
    jaccard,
    keyword_rules,
    profiles,
    term_pairs,
)
from lexwake.plans.inputs import CORPUS_SQL, Corpus
from lexwake.scaling.scratch import make_scratch_path
from lexwake.sources.sinks import write_score_lines


def sink_jaccard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write term-category Jaccard scores as text and read them back."""
    corpus = Corpus(spark, data_dir)
    scores = jaccard.term_category_jaccard(
        corpus.vectors, corpus.categories, corpus.stems
    )
    return write_score_lines(scores, make_scratch_path(spark, "scores"))


SINK_JACCARD_TEXT_SQL = f"""WITH {CORPUS_SQL}
SELECT category, stem, jaccard_index FROM pair_scores JOIN term_stems USING (term_id)
"""


def stem_category_set_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard index per stem and category over deduplicated document sets."""
    corpus = Corpus(spark, data_dir)
    return jaccard.stem_set_jaccard(corpus.terms, corpus.categories, corpus.stems)


STEM_CATEGORY_SET_JACCARD_SQL = f"""WITH {CORPUS_SQL},
doc_stems AS (SELECT DISTINCT doc_id, stem FROM doc_terms JOIN term_stems USING (term_id))
SELECT category, stem, n_both, n_s + n_c - n_both AS n_either, n_both / n_either AS jaccard_index
FROM (SELECT category, stem, count(*) AS n_both
      FROM doc_stems JOIN labels USING (doc_id) GROUP BY ALL)
JOIN (SELECT stem, count(*) AS n_s FROM doc_stems GROUP BY ALL) USING (stem)
JOIN (SELECT category, count(*) AS n_c FROM labels GROUP BY ALL) USING (category)
"""


def top_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per category by Jaccard index."""
    corpus = Corpus(spark, data_dir)
    return jaccard.top_terms(corpus.terms, corpus.categories, corpus.stems)


TOP_TERMS_PER_CATEGORY_SQL = f"""WITH {CORPUS_SQL}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY jaccard_index DESC, term_id)::INT AS rank,
       term_id, stem, jaccard_index
FROM set_scores
LEFT JOIN (SELECT term_id, min(stem) AS stem FROM term_stems GROUP BY ALL) USING (term_id)
QUALIFY rank <= 20
"""


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three categories for each unlabelled document."""
    corpus = Corpus(spark, data_dir)
    return jaccard.suggest_categories(corpus.terms, corpus.categories)


SUGGEST_CATEGORIES_SQL = f"""WITH {CORPUS_SQL}
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, category)::INT AS rank,
       category, score
FROM (SELECT doc_id, category, sum(jaccard_index) AS score
      FROM postings ANTI JOIN labels USING (doc_id) JOIN set_scores USING (term_id) GROUP BY ALL)
QUALIFY rank <= 3
"""


def term_category_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and chi-square per term and category for feature selection."""
    corpus = Corpus(spark, data_dir)
    return profiles.chi_square(corpus.terms, corpus.categories)


TERM_CATEGORY_CHI_SQUARE_SQL = f"""WITH {CORPUS_SQL},
met AS (FROM postings JOIN labels USING (doc_id))
SELECT term_id, category, n_both, n * n_both / (t * c) AS lift,
       n * (n * n_both - t * c) ^ 2 / nullif(t * c * (n - t) * (n - c), 0) AS chi_square
FROM (SELECT term_id, category, count(*) AS n_both FROM met GROUP BY ALL)
JOIN (SELECT term_id, count(DISTINCT doc_id)::HUGEINT AS t FROM met GROUP BY 1) USING (term_id)
JOIN (SELECT category, count(DISTINCT doc_id) AS c FROM met GROUP BY 1) USING (category),
     (SELECT count(DISTINCT doc_id)::HUGEINT AS n FROM met)
"""


def category_weight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean term vector of each category."""
    corpus = Corpus(spark, data_dir)
    return profiles.weight_profiles(corpus.weighted_terms, corpus.categories)


CATEGORY_WEIGHT_PROFILES_SQL = f"""WITH {CORPUS_SQL},
weights AS (
    SELECT doc_id, split_part(entry, ':', 1) AS term_id, max(weight) AS weight
    FROM (SELECT *, TRY_CAST(regexp_extract(entry, ':(.*)', 1) AS DOUBLE) AS weight FROM entries)
    WHERE weight > 0 AND isfinite(weight) GROUP BY ALL),
met AS (FROM weights JOIN labels USING (doc_id))
SELECT category, term_id, count(*) AS n_docs, sum(weight) / max(n_members) AS mean_weight
FROM met JOIN (SELECT category, count(DISTINCT doc_id) AS n_members FROM met GROUP BY ALL)
    USING (category)
GROUP BY ALL
"""


def category_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily build an OR rule of up to five keywords for each category."""
    corpus = Corpus(spark, data_dir)
    return keyword_rules.keyword_rules(corpus.terms, corpus.categories)


def term_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all term pairs with at least 3 shared documents and a Jaccard index >= 0.3."""
    return term_pairs.similar_term_pairs(Corpus(spark, data_dir).terms)


TERM_PAIR_JACCARD_SQL = f"""WITH {CORPUS_SQL},
sized AS (SELECT *, count(*) OVER (PARTITION BY term_id) AS size FROM postings)
SELECT a.term_id AS term_a, b.term_id AS term_b, count(*) AS n_both,
       n_both / (a.size + b.size - n_both) AS jaccard_index
FROM sized a JOIN sized b ON a.doc_id = b.doc_id AND a.term_id < b.term_id
GROUP BY a.term_id, b.term_id, a.size, b.size HAVING n_both >= 3 AND jaccard_index >= 0.3
"""


def term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases and related terms as connected components of the term similarity graph."""
    return term_pairs.term_clusters(Corpus(spark, data_dir).terms)


TERM_CLUSTERS_SQL = f"""WITH RECURSIVE
pairs AS ({TERM_PAIR_JACCARD_SQL}),
links AS (SELECT term_a AS a, term_b AS b FROM pairs UNION ALL SELECT term_b, term_a FROM pairs),
reach(term_id, other) AS (
    SELECT a, a FROM links UNION SELECT term_id, b FROM reach JOIN links ON other = a)
SELECT term_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
"""


def approx_term_category_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Jaccard scores for strong term-category associations from bounded samples."""
    corpus = Corpus(spark, data_dir)
    return estimates.approx_term_category_jaccard(corpus.terms, corpus.categories)


def approx_similar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find term pairs with a Jaccard index >= 0.5 using MinHash, which may miss a few."""
    return estimates.approx_similar_terms(Corpus(spark, data_dir).terms)

"""Queries that audit, ingest and validate the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.jobs import log_tables
from lexwake.operators import audits
from lexwake.operators.corpus.coverage import audit_coverage
from lexwake.plans.inputs import (
    CORPUS_SQL,
    DELIVERED_SQL,
    LOG_COLUMNS_SQL,
    REPORTS_SQL,
    Corpus,
    log,
)
from lexwake.scaling.scratch import make_scratch_path
from lexwake.sources.tables import load_table

# Column sets that the standard log queries require to be non-null.
REQUIRED_COLUMNS = (
    ("mmsi",),
    ("station",),
    ("mmsi", "status"),
    ("mmsi", "station", "timestamp"),
    ("mmsi", "longitude", "latitude"),
    ("timestamp", "station", "speedoverground"),
)


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows in each of the four inputs."""
    corpus = Corpus(spark, data_dir)
    return audits.audit_duplicate_rows(
        {
            "category_lines": corpus.categories,
            "vector_lines": corpus.terms,
            "stem_lines": corpus.stems,
            "positions": log(spark, data_dir),
        }
    )


AUDIT_DUPLICATES_SQL = f"""WITH {CORPUS_SQL}
SELECT 'category_lines' AS source, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM doc_categories r
UNION ALL SELECT 'vector_lines', count(*), count(DISTINCT r) FROM doc_terms r
UNION ALL SELECT 'stem_lines', count(*), count(DISTINCT r) FROM term_stems r
UNION ALL SELECT 'positions', count(*), count(DISTINCT r) FROM positions r
"""


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports with no nulls in each set of required columns."""
    return audits.null_audit(log(spark, data_dir), REQUIRED_COLUMNS)


AUDIT_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{','.join(columns)}' AS required_columns, count(*) AS n_rows, "
    f"count({' || '.join(columns)}) AS n_complete FROM positions"
    for columns in REQUIRED_COLUMNS
)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a non-null ``mmsi``, ``station`` and ``timestamp``."""
    return audits.filter_complete_rows(
        log(spark, data_dir), ["mmsi", "station", "timestamp"]
    )


FILTER_NOT_NULL_SQL = f"""
SELECT {LOG_COLUMNS_SQL} FROM positions
WHERE mmsi IS NOT NULL AND station IS NOT NULL AND timestamp IS NOT NULL
"""


def corpus_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join key coverage across category assignments, term vectors and the stem dictionary."""
    corpus = Corpus(spark, data_dir)
    return audit_coverage(corpus.vectors, corpus.categories, corpus.stems)


CORPUS_COVERAGE_AUDIT_SQL = f"""WITH {CORPUS_SQL}
SELECT n_terms, n_categories, n_terms * n_categories AS n_grid_pairs,
    (SELECT count(*) FROM cooccurrence) AS n_meeting_pairs,
    (SELECT count(DISTINCT doc_id) FROM postings SEMI JOIN labels USING (doc_id)) AS docs_in_both,
    (SELECT count(DISTINCT doc_id) FROM postings ANTI JOIN labels USING (doc_id))
        AS docs_without_category,
    (SELECT count(DISTINCT doc_id) FROM labels ANTI JOIN postings USING (doc_id))
        AS docs_without_terms,
    (SELECT count(*) FROM term_totals ANTI JOIN term_stems USING (term_id)) AS terms_without_stem,
    (SELECT count(DISTINCT term_id) FROM term_stems ANTI JOIN term_totals USING (term_id))
        AS unused_terms
FROM (SELECT count(*) AS n_terms FROM term_totals),
     (SELECT count(*) AS n_categories FROM category_totals)
"""


def ingest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into one table, mapping columns by each file's header."""
    deliveries = load_table(spark, data_dir, "log_files")
    return log_tables.ingest_deliveries(deliveries, make_scratch_path(spark, "reports"))


INGEST_POSITIONS_SQL = f"WITH {DELIVERED_SQL} SELECT * FROM delivered"


def validate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid reports, quarantine invalid ones, and return counts per station and verdict."""
    output_dir = make_scratch_path(spark, "validation")
    status_codes = load_table(spark, data_dir, "status_codes")
    return log_tables.validate_log(
        log(spark, data_dir),
        status_codes,
        f"{output_dir}/valid",
        f"{output_dir}/quarantine",
    )


VALIDATE_POSITIONS_SQL = f"""WITH {REPORTS_SQL}
SELECT station,
    CASE WHEN instant IS NULL THEN 'timestamp'
         WHEN station IS NULL THEN 'station'
         WHEN regexp_full_match(mmsi, '[0-9]{{9}}') IS NOT TRUE THEN 'mmsi'
         WHEN lon IS NULL THEN 'longitude'
         WHEN lat IS NULL THEN 'latitude'
         WHEN (v BETWEEN 0 AND 102.3) IS NOT TRUE THEN 'speedoverground'
         WHEN (c BETWEEN 0 AND 360) IS NOT TRUE THEN 'courseoverground'
         WHEN (h >= 0 AND h < 360 OR h = 511) IS NOT TRUE THEN 'heading'
         WHEN status IS NOT NULL AND status NOT IN (SELECT status FROM status_codes) THEN 'status'
         ELSE 'valid' END AS verdict,
    count(*) AS n_reports
FROM (SELECT *, TRY_CAST(coalesce(speedoverground, '0') AS DOUBLE) AS v,
             TRY_CAST(coalesce(courseoverground, '0') AS DOUBLE) AS c,
             TRY_CAST(coalesce(heading, '0') AS DOUBLE) AS h
      FROM reports)
GROUP BY 1, 2
"""

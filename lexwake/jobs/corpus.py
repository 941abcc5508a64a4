"""Corpus jobs: scoring directly from text files, and loading those files into tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.operators.corpus.jaccard import term_category_jaccard
from lexwake.sources import corpus, filesystem
from lexwake.sources.sinks import write_score_lines, write_table

logger = logging.getLogger(__name__)


class MalformedLinesError(ValueError):
    """Raised when an assignment or dictionary file contains single-token lines."""


def report_one_token_lines(
    lines: DataFrame, strict: bool, rejects_path: str | None
) -> None:
    """Warn about single-token lines and optionally quarantine them, or raise if ``strict``."""
    rejects = corpus.find_single_token_lines(lines)
    n_lines, example = rejects.agg(
        F.count("*"), F.min(F.struct("file_name", "line"))
    ).first()
    if n_lines:
        message = f"{n_lines} one-token line(s), such as {example.line!r} in {example.file_name}"
        if strict:
            raise MalformedLinesError(message)
        logger.warning("skipping %s", message)
    if rejects_path:
        write_table(rejects, rejects_path)


def _require_output_absent(spark: SparkSession, path: str) -> None:
    if filesystem.exists(spark, path):
        raise FileExistsError(f"the output folder {path} already exists")


def score_corpus(
    spark: SparkSession,
    assignments_path: str,
    vectors_pattern: str,
    dictionary_path: str,
    output_path: str,
    strict: bool = False,
    rejects_path: str | None = None,
) -> DataFrame:
    """Compute the Jaccard index of each co-occurring term and category from text files.

    Writes lines of the form ``<category>;<stem>;<score>`` and returns them as rows. If the output
    folder already exists, the job fails before doing any work and leaves it untouched.
    """
    _require_output_absent(spark, output_path)
    assignments = corpus.read_lines(spark, assignments_path)
    dictionary = corpus.read_lines(spark, dictionary_path)
    report_one_token_lines(assignments.unionByName(dictionary), strict, rejects_path)
    scores = term_category_jaccard(
        corpus.parse_doc_vectors(corpus.read_lines(spark, vectors_pattern)),
        corpus.parse_doc_categories(assignments),
        corpus.parse_term_stems(dictionary),
    )
    return write_score_lines(scores, output_path)


def ingest_assignments(
    spark: SparkSession,
    path: str,
    table_path: str,
    rejects_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load category assignment files into a new table ``(category, doc_id)``."""
    _require_output_absent(spark, table_path)
    lines = corpus.read_lines(spark, path)
    report_one_token_lines(lines, strict, rejects_path)
    return write_table(corpus.parse_doc_categories(lines), table_path)


def ingest_dictionary(
    spark: SparkSession,
    path: str,
    table_path: str,
    rejects_path: str,
    strict: bool = False,
) -> DataFrame:
    """Load a stem dictionary into a new table ``(term_id, stem)``."""
    _require_output_absent(spark, table_path)
    lines = corpus.read_lines(spark, path)
    report_one_token_lines(lines, strict, rejects_path)
    return write_table(corpus.parse_term_stems(lines), table_path)


def ingest_vectors(spark: SparkSession, pattern: str, table_path: str) -> DataFrame:
    """Load every vector file that matches a pattern into a new table ``(term_id, doc_id)``."""
    _require_output_absent(spark, table_path)
    return write_table(
        corpus.parse_doc_terms(corpus.read_lines(spark, pattern)), table_path
    )

"""Readers and parsers for the three text inputs of a labelled corpus.

===========  =============================================
assignments  ``<category> <document id> 1``
vectors      ``<document id>  <term id>:<weight> ...``
dictionary   ``<stem> <term id> <idf>``
===========  =============================================

Ids are kept as strings, so ``7`` and ``07`` differ. Lines with fewer than two tokens are skipped,
and duplicates are kept. The parsers take *lines*, a batch or streaming DataFrame
``(file_name, line)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.functions import tokens
from lexwake.scaling.frames import select_once

LINES_SCHEMA = "file_name string, line string"


def as_lines(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's ``text`` source to ``(file_name, line)``."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read lines from UTF-8 text files; each path may be a file, a directory or a glob pattern."""
    return as_lines(spark.read.text(paths))


def find_single_token_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines that are too short to be an assignment or a dictionary entry."""
    return lines.filter(tokens.has_one_token(F.col("line")))


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    valid_lines = lines.filter(tokens.has_two_tokens(F.col("line")))
    return select_once(valid_lines, tokens.tokens(F.col("line")).alias("tokens"))


def _get_token(index: int, name: str) -> Column:
    return tokens.token_at(F.col("tokens"), index).alias(name)


def _explode_entries(lines: DataFrame) -> DataFrame:
    entry = F.explode(tokens.array_tail(F.col("tokens"))).alias("entry")
    return _tokenize_lines(lines).select(_get_token(0, "doc_id"), entry)


def parse_doc_categories(lines: DataFrame) -> DataFrame:
    """Parse assignment lines into ``(category, doc_id)``, ignoring the relevance flag."""
    return _tokenize_lines(lines).select(
        _get_token(0, "category"), _get_token(1, "doc_id")
    )


def parse_term_stems(lines: DataFrame) -> DataFrame:
    """Parse dictionary lines into ``(term_id, stem)``."""
    return _tokenize_lines(lines).select(
        _get_token(1, "term_id"), _get_token(0, "stem")
    )


def parse_doc_vectors(lines: DataFrame) -> DataFrame:
    """Parse vector lines into ``(doc_id, terms)``, a compact form for shuffling by document."""
    terms = F.transform(tokens.array_tail(F.col("tokens")), tokens.term_id)
    return select_once(
        _tokenize_lines(lines), _get_token(0, "doc_id"), terms.alias("terms")
    )


def parse_doc_terms(lines: DataFrame) -> DataFrame:
    """Parse each vector entry into ``(term_id, doc_id)``, regardless of its weight."""
    return _explode_entries(lines).select(
        tokens.term_id(F.col("entry")).alias("term_id"), "doc_id"
    )


def parse_weighted_doc_terms(lines: DataFrame) -> DataFrame:
    """Parse each vector entry into ``(term_id, doc_id, weight)``.

    The weight is null unless it is finite and positive.
    """
    entry = F.col("entry")
    return select_once(
        _explode_entries(lines),
        tokens.term_id(entry).alias("term_id"),
        "doc_id",
        tokens.term_weight(entry).alias("weight"),
    )

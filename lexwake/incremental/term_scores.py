"""Term-category scores, updated incrementally as vector files are added.

The underlying counts are additive across files, so a run reads only new files. The size of the
stored counts is bounded by the vocabulary and the categories, not by the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexwake.operators.corpus import counts
from lexwake.operators.corpus.jaccard import with_jaccard_index
from lexwake.sources import corpus
from lexwake.sources.filesystem import literal_pattern
from lexwake.sources.store import Table, TableStore

ASSIGNMENTS = Table(
    "assignments",
    "doc_id string, category string, n_lines long, is_first boolean, is_wide boolean",
)
CATEGORY_TOTALS = Table("category_totals", "category string, n_c long")
TERM_CATEGORY_COUNTS = Table(
    "tallies", "term_id string, category string, n_tc long, n_tokens long"
)
PROCESSED_FILES = Table("files_taken", "path string")


def start(store: TableStore, doc_categories: DataFrame) -> None:
    """Store all category assignments, unless the store is already initialized."""
    if store.is_new:
        with store.transaction():
            assignments = store.append(
                ASSIGNMENTS, counts.aggregate_assignments(doc_categories)
            )
            store.append(CATEGORY_TOTALS, counts.sum_assignment_totals(assignments))


def add_vector_files(store: TableStore, pattern: str | list[str]) -> list[str]:
    """Add the counts from unprocessed files matching ``pattern``, and return their paths.

    Files are identified by path and must not change once submitted. Already processed files
    are only listed, never opened.
    """
    if store.is_new:
        raise ValueError(f"{store.root} has no assignments yet")
    spark = store.spark
    matched_files = spark.read.format("binaryFile").load(pattern).select("path")
    new_files = matched_files.join(store.read(PROCESSED_FILES), "path", "left_anti")
    paths = [path for (path,) in new_files.collect()]
    if paths:
        lines = corpus.read_lines(spark, [literal_pattern(path) for path in paths])
        new_counts = counts.count_terms_by_category(
            corpus.parse_doc_vectors(lines), store.read(ASSIGNMENTS)
        )
        with store.transaction():
            store.add_counts(TERM_CATEGORY_COUNTS, new_counts, ["term_id", "category"])
            store.append(PROCESSED_FILES, new_files)
    return paths


def read(store: TableStore) -> DataFrame:
    """Return ``(term_id, category, n_t, n_c, n_tc, jaccard_index)`` over all processed files."""
    return with_jaccard_index(
        counts.with_totals(
            store.read(TERM_CATEGORY_COUNTS), store.read(CATEGORY_TOTALS)
        )
    )

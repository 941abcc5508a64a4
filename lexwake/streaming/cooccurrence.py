"""Term-category co-occurrence counts from streams of vectors and category assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexwake.operators.corpus.counts import (
    aggregate_assignments,
    count_terms_by_category,
)
from lexwake.scaling.frames import cached, union_all
from lexwake.scaling.joins import prepare_for_skew_join
from lexwake.sources.store import Table, TableStore
from lexwake.streaming.runner import start_incremental_query

# IDs in a batch tend to be close in value. Group IDs that differ only in their last four
# characters into ranges, and hash the ranges into a bounded number of partitions.
_DOC_ID_BUCKET = "pmod(hash(length(doc_id), left(doc_id, length(doc_id) - 4)), 1024)"

VECTORS = Table("vectors", "doc_id string, terms array<string>", _DOC_ID_BUCKET)
ASSIGNMENTS = Table(
    "assignments", "doc_id string, category string, n_lines long", _DOC_ID_BUCKET
)
PAIR_COUNTS = Table("pair_counts", "term_id string, category string, n_tc long")


def _union_with_namespaced_ids(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames, prefixing ``doc_id`` with the input index so IDs differ across inputs."""
    return union_all(
        df.withColumn("doc_id", F.concat(F.lit(f"{index} "), "doc_id"))
        for index, df in enumerate(dfs)
    )


def _count_new_pairs(store: TableStore, batch: DataFrame) -> None:
    """Add counts for new vectors joined to all assignments and old vectors joined to new ones."""
    partitions = VECTORS.partitions_of(batch)
    existing_vectors = store.read(VECTORS, partitions)

    is_vector = F.col("terms").isNotNull()
    grouped_labels = batch.filter(~is_vector).groupBy("doc_id", "category")
    new_assignments = store.append(
        ASSIGNMENTS, grouped_labels.agg(F.count("*").alias("n_lines"))
    )
    new_vectors = store.append(VECTORS, batch.filter(is_vector).drop("category"))

    vectors = _union_with_namespaced_ids(
        new_vectors, existing_vectors.join(new_assignments, "doc_id", "left_semi")
    )
    matched_assignments = store.read(ASSIGNMENTS, partitions).join(
        new_vectors, "doc_id", "left_semi"
    )
    assignments = _union_with_namespaced_ids(matched_assignments, new_assignments)
    with cached(aggregate_assignments(assignments, copies="n_lines")) as counts_df:
        deltas = count_terms_by_category(
            vectors, prepare_for_skew_join(counts_df)
        ).drop("n_tokens")
        store.add_counts(PAIR_COUNTS, deltas, ["term_id", "category"])


def maintain_pair_counts(
    vectors: DataFrame,
    doc_categories: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the co-occurrence count of each term and category in ``PAIR_COUNTS``.

    A document's vector and its assignments may arrive in either order and arbitrarily late, so
    both sides of the join are stored in tables rather than in executor memory.
    """
    combined_df = vectors.unionByName(doc_categories, allowMissingColumns=True)
    return start_incremental_query(combined_df, root, _count_new_pairs, interval)

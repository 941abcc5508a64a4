"""Latent Dirichlet allocation by expectation maximisation, on the sparse vectors in ``features``.

In each iteration, every task infers topic mixtures for its partition from the current topics and
accumulates the expected term-topic counts. Spark then sums those counts by term. Only one row per
task and term is shuffled; the documents themselves are never shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.linalg import DenseMatrix
from pyspark.ml.util import DefaultParamsWriter, MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.scaling.scratch import materialize
from lexwake.scaling.tasks import shuffle_cleanup

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Just above the lower bound of 1, which favours few topics per document.
DOC_CONCENTRATION = 1.01
# Enough smoothing that the many rare terms do not lock documents into their initial topic.
TOPIC_CONCENTRATION = 1.2

# Number of mixture updates per document, in each training iteration and at inference time.
LEARNING_STEPS = 5
INFERENCE_STEPS = 50

_MAX_BLOCK_ENTRIES = 8192


def _term_indices() -> Column:
    return F.unwrap_udt("features")["indices"].alias("terms")


def _compute_likelihoods(weights: np.ndarray) -> np.ndarray:
    """Return P(term | topic) by term and topic, with a trailing row of zeros for padding."""
    smoothed = weights + (TOPIC_CONCENTRATION - 1)
    padded = np.vstack([smoothed / smoothed.sum(axis=0), np.zeros(weights.shape[1])])
    return np.ascontiguousarray(padded, np.float32)


def _iter_padded_blocks(
    values: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch flattened lists by similar length, yielding their indices and rows padded with -1."""
    values = np.append(values, -1)
    offsets = lengths.cumsum() - lengths
    remaining = np.argsort(-lengths)
    while len(remaining):
        width = max(lengths[remaining[0]], 1)
        row_indices, remaining = np.split(
            remaining, [max(_MAX_BLOCK_ENTRIES // width, 1)]
        )
        col_indices = np.arange(width)
        is_valid = col_indices < lengths[row_indices, None]
        yield row_indices, values[
            np.where(is_valid, offsets[row_indices, None] + col_indices, -1)
        ]


def _expected_topic_counts(
    row_factors: np.ndarray, entry_factors: np.ndarray
) -> np.ndarray:
    """Return expected topic counts per document (over its terms) or per term (over its documents).

    Each entry of a row contributes a count of 1, split across topics in proportion to the product
    of the row's and the entry's factors.
    """
    normalizers = np.maximum((entry_factors @ row_factors[:, :, None])[:, :, 0], 1e-30)
    return row_factors * ((1 / normalizers)[:, None] @ entry_factors)[:, 0]


def _infer_mixtures(
    terms: np.ndarray, lengths: np.ndarray, likelihoods: np.ndarray, n_steps: int
) -> np.ndarray:
    """Return smoothed document-topic counts, with a trailing row of zeros for padding."""
    mixtures = np.zeros((len(lengths) + 1, likelihoods.shape[1]), np.float32)
    for doc_indices, block in _iter_padded_blocks(terms, lengths):
        term_likelihoods = likelihoods.take(block, axis=0)
        counts = np.ones_like(term_likelihoods[:, 0])
        for _ in range(n_steps):
            counts = _expected_topic_counts(counts, term_likelihoods) + (
                DOC_CONCENTRATION - 1
            )
        mixtures[doc_indices] = counts
    return mixtures


def _add_counts(
    totals: np.ndarray, documents: list[bytes], likelihoods: np.ndarray
) -> None:
    """Add expected term-topic counts to ``totals`` for documents from :func:`_pack_term_indices`."""
    terms = np.frombuffer(b"".join(documents), np.int32)
    lengths = np.fromiter(map(len, documents), np.int64) // terms.itemsize
    mixtures = _infer_mixtures(terms, lengths, likelihoods, LEARNING_STEPS)
    postings = np.sort(
        terms.astype(np.int64) << 32 | np.repeat(np.arange(len(lengths)), lengths)
    )
    doc_freqs = np.bincount(terms)
    seen_terms = np.flatnonzero(doc_freqs)
    for row_indices, doc_indices in _iter_padded_blocks(
        postings & 0xFFFFFFFF, doc_freqs[seen_terms]
    ):
        block_terms = seen_terms[row_indices]
        counts = _expected_topic_counts(
            likelihoods[block_terms], mixtures.take(doc_indices, axis=0)
        ).astype(float)
        # Long float32 sums accumulate rounding error, so rescale to each term's known total.
        totals[block_terms] += (
            counts * (doc_freqs[block_terms] / counts.sum(axis=1))[:, None]
        )


def _pack_term_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each document's term indices as bytes, which Spark sends to Python faster than arrays."""
    for batch in batches:
        packed = [
            terms.tobytes() for terms in batch["terms"].to_numpy(zero_copy_only=False)
        ]
        yield pa.record_batch([pa.array(packed, pa.binary())], ["terms"])


def _compute_next_weights(documents: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Run one EM iteration and return the updated term-topic weights."""
    spark = documents.sparkSession
    topic_cols = [f"topic_{n}" for n in range(weights.shape[1])]
    likelihoods_bc = spark.sparkContext.broadcast(_compute_likelihoods(weights))

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(likelihoods_bc.value.shape)
        for batch in batches:
            _add_counts(totals, batch["terms"].to_pylist(), likelihoods_bc.value)
        seen_terms = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [seen_terms, *totals[seen_terms].T.astype(np.float32)],
            ["term", *topic_cols],
        )

    schema = ", ".join(["term long", *(f"{topic} float" for topic in topic_cols)])
    with shuffle_cleanup(spark):
        term_totals = (
            documents.mapInArrow(compute_partition_counts, schema)
            .groupBy("term")
            .sum(*topic_cols)
            .toArrow()
        )
    likelihoods_bc.destroy()
    terms, *counts = (column.to_numpy() for column in term_totals.columns)
    next_weights = np.zeros_like(weights)
    next_weights[terms] = np.column_stack(counts)
    return next_weights


class _AllocationWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        weights = self.instance.weights
        table = pa.table({"term": np.arange(len(weights)), "weights": list(weights)})
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/data")


class TopicAllocation(Transformer, MLWritable):
    """Pipeline stage that adds a ``mixture`` column from the fitted term-topic ``weights``."""

    def __init__(self, weights: np.ndarray) -> None:
        super().__init__()
        self.weights = weights

    def topicsMatrix(self) -> DenseMatrix:
        """Return the weights in the same format as Spark ML's LDA models."""
        return DenseMatrix(*self.weights.shape, self.weights.ravel(order="F"))

    def write(self) -> DefaultParamsWriter:
        """Return the writer used by ``save``."""
        return _AllocationWriter(self)

    @classmethod
    def load(cls, path: str) -> TopicAllocation:
        """Load a saved model from ``path``."""
        table = (
            SparkSession.active().read.parquet(f"{path}/data").toArrow().sort_by("term")
        )
        return cls(np.stack(table["weights"].to_numpy()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        likelihoods_bc = dataset.sparkSession.sparkContext.broadcast(
            _compute_likelihoods(self.weights)
        )

        def infer_batch(documents: pa.Array) -> pa.Array:
            terms = documents.flatten().to_numpy()
            lengths = documents.value_lengths().to_numpy()
            mixtures = _infer_mixtures(
                terms, lengths, likelihoods_bc.value, INFERENCE_STEPS
            )[:-1].astype(float)
            mixtures /= mixtures.sum(axis=1, keepdims=True)
            return pa.array(list(mixtures), pa.list_(pa.float64()))

        return dataset.withColumn(
            "mixture", F.arrow_udf(infer_batch, "array<double>")(_term_indices())
        )


def learn_allocation(
    vectors: DataFrame, weights: np.ndarray, iterations: int
) -> TopicAllocation:
    """Fit the model from initial ``weights`` with full-batch EM over all terms and documents."""
    documents = materialize(
        vectors.select(_term_indices()).mapInArrow(_pack_term_indices, "terms binary")
    )
    for _ in range(iterations):
        weights = _compute_next_weights(documents, weights)
    return TopicAllocation(weights)

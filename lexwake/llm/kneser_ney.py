"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), estimated in Spark.

Each text is one sequence of unnormalized words, padded with start tokens and an end token. Words
and n-grams are identified by 64-bit hashes, so there is no vocabulary to collect, cap or broadcast.

The model stores one *weight* per observed n-gram: its log-probability gain over the lower orders,
plus the log of its backoff weight when it is used as a context. A text's log-probability is then
the sum of its n-gram weights, which can be looked up independently and in any order. Weights are
fixed-point, so the sum is reproducible on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.llm.batches import (
    bounded,
    find_run_bounds,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
)
from lexwake.llm.documents import text_or_empty
from lexwake.llm.steps import TempWorkspace, store
from lexwake.scaling.frames import union_all

# The boundary tokens contain a space, so they cannot match a real word.
START, END = map(xxhash.xxh3_64_intdigest, (b"text start", b"text end"))
WEIGHT_UNIT = 2.0**-20
TEXT_BLOCK_BYTES = 4 * 2**20
# Large shuffles are split into this many waves, each materialized before the next starts. This
# limits both shuffle disk usage and the work to recompute when an executor is lost.
WAVES = 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    ``weights`` has columns ``(gram, n, weight)`` and ``size`` rows; ``n`` is the n-gram count.
    Each predicted token adds ``token_weight``, the only weight an out-of-vocabulary word receives.
    """

    order: int
    weights: DataFrame
    size: int
    token_weight: int


def word_windows(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of ``order`` word hashes, and each text's offset into them.

    One window ends at a text's start token, at each of its words and at its end token. Each window
    is a column of the matrix, with the hash of its last word first.
    """
    hashes, n_words = hash_words(texts)
    offsets = lengths_to_offsets(n_words + order + 1)
    padded = np.full(offsets[-1], START, np.uint64)
    padded[concat_ranges(offsets[:-1] + order, n_words)] = hashes
    padded[offsets[1:] - 1] = END
    ends = concat_ranges(offsets[:-1] + order - 1, n_words + 2)
    return np.stack([padded[ends - lag] for lag in range(order)]), lengths_to_offsets(
        n_words + 2
    )


def hash_window_ngrams(windows: np.ndarray) -> np.ndarray:
    """Hash the last 1, 2, ... words of each window with a cyclic polynomial hash."""
    grams = windows.copy()
    for lag in range(1, len(windows)):
        grams[lag] = grams[lag - 1] ^ (windows[lag] << lag | windows[lag] >> 64 - lag)
    return grams.view(np.int64)


def ngram_hash(word_cols: Sequence[str]) -> Column:
    """Compute the :func:`hash_window_ngrams` hash from word hash columns, last word first."""
    rotated = (
        F.shiftleft(word, lag).bitwiseOR(F.shiftrightunsigned(word, (64 - lag) % 64))
        for lag, word in enumerate(word_cols)
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), rotated)


def word_columns(order: int) -> list[str]:
    """Return the column names for an n-gram's words, last word first."""
    return [f"word{lag}" for lag in range(order)]


def count_ngrams(
    docs: DataFrame, order: int, partition_id: int = 0, n_partitions: int = 1
) -> DataFrame:
    """Return each n-gram's :func:`word_columns` and count ``n``, pre-aggregating per batch.

    Counts can be computed one partition at a time. N-grams with the same context share a partition.
    """
    names = [*word_columns(order), "n"]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", TEXT_BLOCK_BYTES):
            windows, offsets = word_windows(batch["text"], order)
            ngrams = np.delete(windows, offsets[:-1], axis=1)
            ngrams = ngrams[:, ngrams[1] % n_partitions == partition_id]
            ngrams = ngrams[:, np.argsort(hash_window_ngrams(ngrams)[-1])].view(
                np.int64
            )
            starts, ends = find_run_bounds(*ngrams)
            yield pa.record_batch(
                [*(words[starts] for words in ngrams), ends - starts], names
            )

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        count_batches, ", ".join(f"{name} long" for name in names)
    )
    return partial_counts.groupBy(*word_columns(order)).agg(F.sum("n").alias("n"))


def discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to 0.5, 1.0 and 1.5 if sparse data makes any estimate undefined or non-positive.
    """
    n = [None, *counts_of_counts]
    if all(counts_of_counts):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _discount(counts: DataFrame) -> Column:
    """Return the discount for the count column ``n``, estimated from all counts of one order."""
    counts_of_counts = counts.agg(
        *(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))
    ).first()
    return F.get(
        F.lit(discounts(counts_of_counts)), F.least("n", F.lit(3)).cast("int") - 1
    )


def _to_fixed_point(weight: Column) -> Column:
    return F.rint(weight / WEIGHT_UNIT).cast("int").alias("weight")


def train(docs: DataFrame, order: int = 2, waves: int = WAVES) -> LanguageModel:
    """Train a language model on the ``text`` column of ``docs``, without truncation or pruning.

    The discounted unigram mass is spread uniformly over the vocabulary plus one unknown token.
    Nothing is broadcast; adaptive query execution handles join skew from frequent words. ``docs``
    is scanned once per wave, and the number of waves does not affect the model.

    Null texts are treated as empty, duplicate rows all count, and empty input gives a uniform model.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    word_cols = word_columns(order)
    shared_workspace, *wave_workspaces = (
        TempWorkspace(docs.sparkSession) for _ in range(waves + 1)
    )
    highest_order_counts = [
        ws.store(count_ngrams(docs, order, i, waves))
        for i, ws in enumerate(wave_workspaces)
    ]

    # Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    counts_by_order = {order: highest_order_counts}
    for n in range(order - 1, 0, -1):
        continuation_counts = (
            union_all(counts_by_order[n + 1])
            .groupBy(*word_cols[:n])
            .agg(F.count("*").alias("n"))
        )
        counts_by_order[n] = [shared_workspace.store(continuation_counts)]

    unigrams = counts_by_order[1][0]
    discount = _discount(counts_by_order[1][0])
    vocab_size, total, total_discount = unigrams.agg(
        F.count("*"), F.sum("n"), F.sum(discount)
    ).first()
    uniform_prob = (total_discount / total if total else 1.0) / (vocab_size + 1)
    prob_terms = {
        "own": (F.col("n") - discount) / (total or 1),
        "inherited": F.lit(uniform_prob),
    }
    order_probs = [unigrams.withColumns(prob_terms)]
    lower_weights = []
    log_gain = F.log1p(F.col("own") / F.col("inherited"))
    for n in range(2, order + 1):
        context = word_cols[1:n]
        suffix = word_cols[: n - 1]
        previous_order = union_all(order_probs)
        lower_probs = shared_workspace.store(
            previous_order.selectExpr(*suffix, "own + inherited AS lower")
        )
        lower_weights.append(previous_order.select(ngram_hash(suffix), "n", log_gain))
        discount = _discount(union_all(counts_by_order[n]))
        order_probs = []
        context_aggs = F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias(
            "backoff"
        )
        prob_terms = {
            "own": (F.col("n") - discount) / F.col("total"),
            "inherited": F.col("backoff") * F.col("lower"),
        }
        for partition in counts_by_order[n]:
            contexts = shared_workspace.store(
                partition.groupBy(*context).agg(*context_aggs)
            )
            lower_weights.append(
                contexts.select(ngram_hash(context), "total", F.log("backoff"))
            )
            joined = partition.join(contexts.hint("merge"), context).join(
                lower_probs.hint("merge"), suffix
            )
            order_probs.append(joined.withColumns(prob_terms))

    weights = []
    for partition, workspace in zip(order_probs, wave_workspaces):
        weights.append(
            store(
                partition.select(
                    ngram_hash(word_cols).alias("gram"), "n", _to_fixed_point(log_gain)
                )
            )
        )
        workspace.clear()
    lower_by_gram = union_all(
        df.toDF("gram", "n", "weight") for df in lower_weights
    ).groupBy("gram")
    weights.append(
        store(
            lower_by_gram.agg(F.max("n").alias("n"), _to_fixed_point(F.sum("weight")))
        )
    )
    shared_workspace.clear()
    weight_table = union_all(weights)
    return LanguageModel(
        order,
        weight_table,
        weight_table.count(),
        round(math.log(uniform_prob) / WEIGHT_UNIT),
    )

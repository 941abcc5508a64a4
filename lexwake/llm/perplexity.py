"""Compute per-document perplexity with a sharded join of document and model n-grams.

To avoid hot keys, a bounded number of n-grams are broadcast and scored map-side: the most frequent
in the model, and the most frequent in the documents, whether or not the model contains them. All
other document and model n-grams are hash-partitioned into shards. They are packed at eight bytes
each into one row per batch and shard (a *parcel*). Each shard loads its partition of the model and
then streams the document rows against it. A document gets one partial score from each shard it is
sent to, so it never has more partial scores than n-grams.

The join runs in several passes (*waves*), each materialized before the next starts. A pass reads
all texts, but shuffles only its own subset of the document and model n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.llm.batches import (
    as_bytes,
    bounded,
    find_run_bounds,
    from_bytes,
    lengths_to_offsets,
    splitmix64,
)
from lexwake.llm.documents import ROW_KEY, select_keyed_texts
from lexwake.llm.kneser_ney import (
    TEXT_BLOCK_BYTES,
    WAVES,
    WEIGHT_UNIT,
    LanguageModel,
    count_ngrams,
    ngram_hash,
    hash_window_ngrams,
    word_columns,
    word_windows,
)
from lexwake.llm.steps import store
from lexwake.scaling.frames import union_all
from lexwake.scaling.tasks import setting

BROADCAST_GRAMS = 500_000
SHARD_GRAMS = 1_500_000
ARROW_BATCH_BYTES = 8 * 2**20
# Sample one in N documents to detect hot n-grams. This only affects where they are scored.
PROBE_ONE_IN = 100

# A packed row holds either the weights of its n-grams or the documents they belong to. A document's
# token count and map-side score are sent in just one packed row, to its primary shard.
_SCORE = "doc_id long, text_hash long, n_tokens long, weight long"
_PARCEL = f"shard int, grams binary, weights binary, docs array<struct<{_SCORE}, n_grams long>>"


class WeightTable:
    """N-gram weight lookup. Unknown n-grams have weight 0; weights of equal hashes are summed."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray) -> None:
        table = pd.Series(weights, grams, np.int64)
        if not table.index.is_unique:
            table = table.groupby(level=0).sum()
        self._index = table.index
        self._weights = np.append(table.to_numpy(), 0)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each n-gram and a mask of the unknown n-grams."""
        indices = self._index.get_indexer(grams)
        return self._weights[indices], indices < 0


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of integers into one binary value."""
    return from_bytes(values, values.itemsize * offsets, pa.binary())


def _unpack(packed: pa.Array, kind: type = np.int64) -> np.ndarray:
    return as_bytes(packed)[0].copy().view(kind)


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((splitmix64(keys) >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)


def _find_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest threshold on ``n``, at least 2, that at most ``max_rows`` rows reach.

    Only the histogram is collected, which has at most ``sqrt(2 * sum(n))`` rows.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_rows
    return int(histogram["n"].to_numpy()[exceeds_limit].max(initial=1)) + 1


def _broadcast_frequent_weights(
    docs: DataFrame, model: LanguageModel, min_count: int, max_hot_grams: int
) -> Broadcast:
    """Broadcast the weights of frequent n-grams.

    These are the model n-grams with a count of at least ``min_count``, plus at most
    ``max_hot_grams`` hot n-grams from a sample of ``docs``.
    """
    words = word_columns(model.order)
    exploded_grams = F.explode(
        F.array(*(ngram_hash(words[: n + 1]) for n in range(model.order)))
    )
    sample = select_keyed_texts(docs).where(F.xxhash64(*ROW_KEY) % PROBE_ONE_IN == 0)
    sample_counts = count_ngrams(sample, model.order).withColumn("gram", exploded_grams)
    sample_counts = store(sample_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    hot_grams = sample_counts.where(
        F.col("n") >= _find_count_threshold(sample_counts, max_hot_grams)
    ).select("gram")
    parts = [
        model.weights.where(F.col("n") >= min_count),
        model.weights.where(F.col("n") < min_count).join(
            F.broadcast(hot_grams), "gram", "left_semi"
        ),
        hot_grams.withColumns({"n": F.lit(0), "weight": F.lit(0)}),
    ]
    collected_weights = union_all(parts).groupBy("gram").sum("weight").toArrow()
    return docs.sparkSession.sparkContext.broadcast(
        [x.to_numpy() for x in collected_weights.columns]
    )


def _shard_model_weights(weights: DataFrame, n_shards: int) -> DataFrame:
    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = _assign_shards(batch["gram"].to_numpy(), n_shards)
            order = np.argsort(shards)
            starts, ends = find_run_bounds(shards[order])
            offsets = lengths_to_offsets(ends - starts)
            packed_columns = {
                "shard": shards[order[starts]],
                "grams": _pack(batch["gram"].to_numpy()[order], offsets),
                "weights": _pack(batch["weight"].to_numpy()[order], offsets),
            }
            yield pa.record_batch(packed_columns)

    return weights.drop("n").mapInArrow(
        pack_by_shard, "shard int, grams binary, weights binary"
    )


def _shard_document_ngrams(
    docs: DataFrame,
    model_order: int,
    frequent_weights: Broadcast,
    n_shards: int,
    wave: int,
    waves: int,
) -> DataFrame:
    def score_frequent(texts: pa.Array, table: WeightTable) -> tuple[np.ndarray, ...]:
        """Return token counts, partial weights, unmatched n-grams and their document indices."""
        windows, offsets = word_windows(texts, model_order)
        grams = hash_window_ngrams(windows).T.ravel()
        in_wave = grams % waves == wave
        # Every text begins with a full window of start tokens, which no model contains.
        in_wave[model_order * (offsets[:-1] + 1) - 1] = False
        wave_indices = np.flatnonzero(in_wave)
        grams = grams[wave_indices]
        bounds = np.searchsorted(wave_indices, model_order * offsets)
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        weights, is_unknown = table.find(grams)
        partial_weights = np.diff(lengths_to_offsets(weights)[bounds])
        return (
            np.diff(offsets) - 1,
            partial_weights,
            grams[is_unknown],
            doc_indices[is_unknown],
        )

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WeightTable(*frequent_weights.value)
        for batch in bounded(batches, "text", TEXT_BLOCK_BYTES):
            n_tokens, partial_weights, grams, doc_indices = score_frequent(
                batch["text"], table
            )
            # Sentinel n-gram 0, which no model contains, routes each document to its primary shard.
            primary_shards = _assign_shards(batch["text_hash"].to_numpy(), n_shards)
            shards = np.concatenate([_assign_shards(grams, n_shards), primary_shards])
            doc_indices = np.concatenate([doc_indices, np.arange(batch.num_rows)])
            order = np.argsort(shards.astype(np.int64) << 32 | doc_indices)
            grams = np.pad(grams, (0, batch.num_rows))[order]

            starts, ends = find_run_bounds(shards[order], doc_indices[order])
            shards, doc_indices = shards[order[starts]], doc_indices[order[starts]]
            is_primary = shards == primary_shards[doc_indices]
            doc_columns = {key: batch[key].take(doc_indices) for key in ROW_KEY} | {
                "n_tokens": n_tokens[doc_indices] * is_primary,
                "weight": partial_weights[doc_indices] * is_primary,
                "n_grams": ends - starts,
            }
            shard_offsets = np.append(find_run_bounds(shards)[0], len(shards)).astype(
                np.int32
            )
            packed_columns = {
                "shard": shards[shard_offsets[:-1]],
                "grams": _pack(grams, lengths_to_offsets(ends - starts)[shard_offsets]),
                "weights": pa.nulls(len(shard_offsets) - 1, pa.binary()),
                "docs": pa.ListArray.from_arrays(
                    shard_offsets, pa.record_batch(doc_columns).to_struct_array()
                ),
            }
            yield pa.record_batch(packed_columns)

    return select_keyed_texts(docs).mapInArrow(pack_by_shard, _PARCEL)


def _join_in_shards(parcels: DataFrame, n_shards: int) -> DataFrame:
    """Join document n-grams to model weights, returning a partial score per document and shard."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_parts, table = [], None
        for batch in bounded(batches, "grams"):
            n_model_rows = batch["docs"].null_count
            model_rows = batch.slice(0, n_model_rows)
            doc_rows = batch.slice(n_model_rows)
            if table is None:
                model_parts.append(
                    (
                        _unpack(model_rows["grams"]),
                        _unpack(model_rows["weights"], np.int32),
                    )
                )
            if doc_rows.num_rows:
                table = table or WeightTable(*map(np.concatenate, zip(*model_parts)))
                *key, n_tokens, partial_weights, n_grams = (
                    doc_rows["docs"].flatten().flatten()
                )
                gram_weights = table.find(_unpack(doc_rows["grams"]))[0]
                weight = np.add.reduceat(
                    gram_weights, lengths_to_offsets(n_grams.to_numpy())[:-1]
                )
                scores = [*key, n_tokens, partial_weights.to_numpy() + weight]
                yield pa.record_batch(scores, [*ROW_KEY, "n_tokens", "weight"])

    shards = parcels.repartitionById(n_shards, "shard")
    return shards.sortWithinPartitions(F.col("weights").isNull()).mapInArrow(
        join_partition, _SCORE
    )


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_grams: int = BROADCAST_GRAMS,
    shard_grams: int = SHARD_GRAMS,
    waves: int = WAVES,
) -> DataFrame:
    """Return the ``ROW_KEY``, ``n_words`` and full-text ``perplexity`` of each distinct document.

    The end of the text counts as a token. A null text or one without words has a null perplexity.
    The model and the documents each contribute at most ``broadcast_grams`` n-grams to the
    broadcast. That limit, ``shard_grams`` and ``waves`` bound memory and disk usage without
    affecting the result.
    """
    spark = docs.sparkSession
    min_count = _find_count_threshold(model.weights, broadcast_grams)
    frequent_weights = _broadcast_frequent_weights(
        docs, model, min_count, broadcast_grams
    )
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = max(math.ceil(model.size / waves / shard_grams), n_cores)

    def score_wave(wave: int) -> DataFrame:
        needs_shuffle = (F.col("n") < min_count) & (
            F.pmod("gram", F.lit(waves)) == wave
        )
        packed_rows = _shard_document_ngrams(
            docs, model.order, frequent_weights, n_shards, wave, waves
        ).unionByName(
            _shard_model_weights(model.weights.where(needs_shuffle), n_shards),
            allowMissingColumns=True,
        )
        n_copies = F.count_if(F.col("n_tokens") > 0)
        weight = F.call_function("div", F.sum("weight"), n_copies).alias("weight")
        by_document = _join_in_shards(packed_rows, n_shards).groupBy(*ROW_KEY)
        return by_document.agg(F.max("n_tokens").alias("n_tokens"), weight)

    # Packed rows are large, so the usual row-count limit would not bound the size of a batch.
    with setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
    ):
        partial_scores = [store(score_wave(wave)) for wave in range(waves)]
    n_words = F.max("n_tokens") - 1
    perplexity = F.exp(
        -WEIGHT_UNIT * (F.sum("weight") / F.max("n_tokens") + model.token_weight)
    )
    return (
        union_all(partial_scores)
        .groupBy(*ROW_KEY)
        .agg(
            n_words.alias("n_words"),
            F.when(n_words > 0, perplexity).alias("perplexity"),
        )
    )

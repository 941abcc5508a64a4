"""Exact substring deduplication using suffix arrays over hash buckets of the corpus.

A *window* is a string of ``min_bytes`` bytes, and its *anchor* (minimizer) is the substring of a
given length with the smallest hash. Identical windows share an anchor, and adjacent windows
usually do too. The algorithm has three steps:

1. Shuffle only the anchors, and filter out windows with a unique anchor, which cannot be duplicates.
2. Split the remaining windows into *chunks*, runs of windows that share an anchor, and bucket them
   by that anchor. Deduplicate and count the chunks. Split oversized buckets with a longer anchor.
3. Sort the suffixes in each bucket so that duplicate windows are adjacent.

*Segments* are rows of key columns, a byte offset ``start`` and ``bytes``. *Spans* are rows of key
columns and a half-open range ``[start, end)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexwake.llm.batches import (
    as_bytes,
    bounded,
    find_run_bounds,
    concat_ranges,
    rebatch_by_key,
)
from lexwake.llm.documents import (
    ROW_KEY,
    bind,
    null_safe_join,
    row_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from lexwake.llm.steps import store, store_and_aggregate
from lexwake.llm.suffix_sort import HashedText, build_suffix_array
from lexwake.scaling.frames import repartition_by_keys
from lexwake.scaling.joins import prepare_for_skew_join

MIN_BYTES = 400
BUCKET_WINDOWS = 2**18
STRETCH_WINDOWS = 2**17


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. ``first`` is a byte offset within the batch."""

    row: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Group consecutive windows that share an anchor into runs.

    Periodic text repeats the same anchor at many successive positions. Its runs are split to about
    the same length as in other text, so most of them end up identical.
    """
    text = HashedText(data, min_bytes)
    positions = text.anchors(anchor_bytes)
    is_boundary = np.concatenate([[True], positions[1:] != positions[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - min_bytes + 1] = True
    bounds = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    within_row = bounds[:-1] + min_bytes <= offsets[row + 1]
    row = row[within_row]
    first = bounds[:-1][within_row]
    end = bounds[1:][within_row]
    anchor = text.hashes(positions[first], anchor_bytes).view(np.int64)
    head, tail = find_run_bounds(row, anchor)
    run_offset = positions[first] - np.repeat(positions[first[head]], tail - head)
    head, tail = find_run_bounds(
        row, anchor, run_offset // (min_bytes - anchor_bytes + 1)
    )
    return AnchorRuns(
        row[head], first[head], end[tail - 1] - first[head], anchor[head], tail - head
    )


def _slice(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def _extract_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the bytes covered by each text's window ``spans`` as segments of bounded length."""

    def split_span(content: Column, span: Column) -> Column:
        def build_segment(start: Column) -> Column:
            end = F.least(span["end"], start + STRETCH_WINDOWS) + min_bytes - 1
            return F.struct(
                start.alias("start"), _slice(content, start, end).alias("bytes")
            )

        starts = F.sequence(span["start"], span["end"] - 1, F.lit(STRETCH_WINDOWS))
        return F.transform(starts, build_segment)

    by_span = bind(
        F.col("bytes"),
        lambda content: F.transform("spans", partial(split_span, content)),
    )
    return texts.select(*ROW_KEY, F.inline(F.flatten(by_span)))


def _merge_spans(spans: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*keys, "start", "end")
        .distinct()
        .withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("is_apart").over(window_spec))
        .groupBy(*keys, "island")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_candidate_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return spans of windows whose anchor (half the window length) occurs more than once."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "bytes", STRETCH_WINDOWS):
            data, offsets = as_bytes(batch["bytes"])
            runs = _find_anchor_runs(data, offsets, min_bytes, (min_bytes + 1) // 2)
            start = (batch["start"].to_numpy() - offsets[:-1])[runs.row] + runs.first
            keys = {key: batch[key].take(runs.row) for key in ROW_KEY}
            span = {"start": start, "end": start + runs.n_windows}
            yield pa.record_batch(
                keys | span | {"anchor": runs.anchor, "n_places": runs.n_places}
            )

    n_windows = F.length("bytes").cast("long") - min_bytes + 1
    full_span = F.array(F.struct(F.lit(0).alias("start"), n_windows.alias("end")))
    segments = _extract_segments(
        texts.filter(n_windows > 0).withColumn("spans", full_span), min_bytes
    )
    schema = (
        "doc_id long, text_hash long, start long, end long, anchor long, n_places long"
    )
    runs = store(segments.mapInArrow(find_runs, schema))
    repeated_anchors = (
        runs.groupBy("anchor").agg(F.sum("n_places").alias("n")).filter(F.col("n") > 1)
    )
    return runs.join(prepare_for_skew_join(repeated_anchors), "anchor", "left_semi")


def _split_into_chunks(
    segments: DataFrame, keys: Sequence[str], min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split segments into chunks, adding each chunk's ``bucket`` and SHA-256 digest (``piece``)."""
    passthrough_cols = [*keys, "copies"]

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "bytes", STRETCH_WINDOWS):
            data, offsets = as_bytes(batch["bytes"])
            runs, content = (
                _find_anchor_runs(data, offsets, min_bytes, anchor_bytes),
                data.tobytes(),
            )
            ends = runs.first + runs.n_windows + min_bytes - 1
            chunk_cols = {
                "start": (batch["start"].to_numpy() - offsets[:-1])[runs.row]
                + runs.first,
                "bytes": pa.array(
                    [content[a:b] for a, b in zip(runs.first, ends)], pa.binary()
                ),
                "bucket": runs.anchor,
            }
            yield pa.record_batch(
                {name: batch[name].take(runs.row) for name in passthrough_cols}
                | chunk_cols
            )

    segments = segments.select(*passthrough_cols, "start", "bytes")
    schema = segments.withColumn("bucket", F.col("start")).schema
    return segments.mapInArrow(split_segments, schema).withColumn(
        "piece", F.unhex(F.sha2("bytes", 256))
    )


def _sort_buckets(chunks: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Build a suffix array per bucket and return spans of repeated windows, keyed by ``owner``.

    Only suffixes with the anchor at the same offset can be equal, so only those are compared.
    """

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            bounded(batches, "bytes", STRETCH_WINDOWS), "bucket"
        ):
            data, offsets = as_bytes(batch["bytes"])
            text = HashedText(data, min_bytes)
            n_windows = np.diff(offsets) - min_bytes + 1
            starts = concat_ranges(offsets[:-1], n_windows)
            bucket = np.unique(batch["bucket"].to_numpy(), return_inverse=True)[1]
            anchor_offset = text.anchors(anchor_bytes)[starts] - starts
            groups = np.repeat(bucket * min_bytes, n_windows) + anchor_offset
            suffix_array, equals_prev = build_suffix_array(text, starts, groups)

            is_repeated = np.repeat(batch["copies"].to_numpy() > 1, np.diff(offsets))
            is_repeated[suffix_array[equals_prev]] = is_repeated[
                suffix_array[:-1][equals_prev[1:]]
            ] = True
            repeat_starts = starts[is_repeated[starts]]
            row = np.repeat(np.arange(batch.num_rows), n_windows)[is_repeated[starts]]
            head, tail = find_run_bounds(
                row, repeat_starts - np.arange(len(repeat_starts))
            )
            start = repeat_starts[head] - offsets[row[head]]
            owner = batch["owner"].take(row[head])
            yield pa.record_batch(
                {"owner": owner, "start": start, "end": start + tail - head}
            )

    by_bucket = repartition_by_keys(chunks, "bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(find_repeats, "owner binary, start long, end long")


def _find_repeated_windows(
    segments: DataFrame,
    keys: Sequence[str],
    min_bytes: int,
    slack_bytes: int,
    bucket_windows: int,
) -> DataFrame:
    """Return spans of windows that occur more than once, weighting each segment by ``copies``.

    Anchors are ``slack_bytes`` shorter than windows. At zero, a bucket holds one distinct string.
    """
    anchor_bytes = min_bytes - slack_bytes
    chunks = store(_split_into_chunks(segments, keys, min_bytes, anchor_bytes))
    unique_chunks = store(
        chunks.groupBy("bucket", F.col("piece").alias("owner"), "bytes").agg(
            F.sum("copies").alias("copies")
        )
    )
    # A chunk with few windows is still hashed in full; eight bytes cost as much as one window.
    cost = F.greatest(F.length("bytes") - min_bytes + 1, F.length("bytes") / 8)
    bucket_costs = unique_chunks.groupBy("bucket").agg(F.sum(cost).alias("load"))
    is_oversized = (F.col("load") > bucket_windows) & F.lit(slack_bytes > 0)
    oversized, n_oversized = store_and_aggregate(
        bucket_costs.filter(is_oversized), F.count("*")
    )

    repeats = _sort_buckets(
        unique_chunks.join(oversized, "bucket", "left_anti"), min_bytes, anchor_bytes
    )
    if n_oversized:
        to_split = unique_chunks.join(oversized, "bucket", "left_semi")
        to_split = to_split.withColumn("start", F.lit(0).cast("long"))
        split_repeats = _find_repeated_windows(
            to_split, ["owner"], min_bytes, slack_bytes // 6, bucket_windows
        )
        repeats = repeats.unionByName(split_repeats)
    spans_by_chunk = prepare_for_skew_join(
        _merge_spans(repeats, ["owner"]).toDF("piece", "spans")
    )
    matched_chunks = chunks.join(spans_by_chunk, "piece")
    start, end = (
        (F.col("start") + F.col("span")[name]).alias(name) for name in ("start", "end")
    )
    return matched_chunks.withColumn("span", F.explode("spans")).select(
        *keys, start, end
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Return ``ROW_KEY`` and ``spans`` (maximal repeated byte ranges) for documents with repeats."""
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("bytes"))
    candidates = store(_merge_spans(_find_candidate_windows(texts, min_bytes)))
    segments = _extract_segments(null_safe_join(texts, candidates, ROW_KEY), min_bytes)
    segments = segments.withColumn("copies", F.lit(1).cast("long"))
    windows = _find_repeated_windows(
        segments, ROW_KEY, min_bytes, min_bytes * 7 // 8, bucket_windows
    )
    return store(_merge_spans(windows.withColumn("end", F.col("end") + min_bytes - 1)))


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_windows: int = BUCKET_WINDOWS
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    Adds ``spans``, the maximal removed ranges as ``(start, end)``, and ``kept``, the remaining
    bytes. ``kept`` is binary because a span may end inside a character. All occurrences are removed,
    including those that overlap or are in the same document. Matches never cross document
    boundaries. ``bucket_windows`` limits the suffixes sorted at once and does not affect the result.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows
    match each other like any other documents. Text of any length is processed in bounded segments.
    """

    def remove_spans(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        gaps = F.zip_with(starts, ends, partial(_slice, content))
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    spans = F.coalesce("spans", F.array())
    text = F.coalesce("row.text", F.lit(""))
    repeated_spans = find_repeated_spans(docs, min_bytes, bucket_windows)
    docs_with_spans = null_safe_join(wrap_rows(docs), repeated_spans, ROW_KEY, "left")
    return unwrap_rows(
        docs_with_spans, spans=spans, kept=bind(text.cast("binary"), remove_spans)
    )

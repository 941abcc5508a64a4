"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in shuffled order, repeated once per epoch. A document's
virtual finish time is its source's cumulative word count, including that document, divided by the
source's weight. Sorting all queues by finish time gives a stream with the target proportions
throughout, and the mix is that stream truncated at the budget. When a source is exhausted, its
share is redistributed to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexwake.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    null_safe_join,
    row_key,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from lexwake.llm.steps import running_total, store, store_and_aggregate

_ENTRY_KEY = ("source", *ROW_KEY)


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, null last."""
    cycle_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(cycle)
    weight = F.get(F.lit([float(x) for x in cycle]), cycle_index)
    return docs.select("source").distinct().withColumn("weight", weight)


def _allocate_source_targets(
    entries: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling and return ``(source, weight, source_size, target)``.

    Sources saturate in order of capacity per unit weight. Assuming all earlier sources are
    saturated, the remaining budget gives the rest a fill level in words per unit weight. That level
    rises for as long as the assumption holds, so its maximum is the true level.
    """
    sizes = entries.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    capacity = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(
        0
    )
    saturation_window = Window.orderBy(F.try_divide(capacity, "weight"), "source")
    used_budget = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = F.sum("weight").over(Window.orderBy(F.desc("turn")))
    fill_level = F.max("level").over(Window.partitionBy())
    return (
        null_safe_join(sizes, weights, ["source"], "left")
        .withColumn("weight", weight)
        .withColumns(
            {
                "turn": F.row_number().over(saturation_window),
                "left": budget - used_budget,
            }
        )
        .withColumn(
            "level", F.coalesce(F.try_divide("left", remaining_weight), F.lit(0.0))
        )
        .withColumn(
            "target", F.least(capacity, F.col("weight") * fill_level).cast("double")
        )
        .select("source", "weight", "source_size", "target")
    )


def _build_sample_stream(
    entries: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per sampled occurrence of an entry, with its word offset in the mix."""
    queued = entries.filter((F.col("weight") > 0) & (F.col("words") > 0))
    queued = queued.withColumn("draw", F.xxhash64(*ROW_KEY, F.lit(seed)))
    queued = running_total(
        queued, ["draw", *ROW_KEY], "words", "sent", within=["source"]
    )
    finish_time = (F.col("epoch") * F.col("source_size") + F.col("sent")) / F.col(
        "weight"
    )
    epochs = queued.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    scheduled = epochs.select(*_ENTRY_KEY, "words", finish_time.alias("finish"))
    merged = running_total(scheduled, ["finish", *_ENTRY_KEY], "words", "through")
    sampled = merged.filter(F.col("through") - F.col("words") / 2 <= budget)
    return sampled.select(
        *_ENTRY_KEY, (F.col("through") - F.col("words")).alias("position")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan per distinct document. Texts are scanned once and never shuffled.

    ``weights`` has columns ``(source, weight)`` and the budget is ``budget_share`` times the total
    word count. Returns ``source``, the ``ROW_KEY``, ``n_rows`` (number of copies in the input),
    ``size`` (word count), ``source_size``, the source's ``target`` in words, and ``positions`` (the
    word offset of each occurrence in the mix, at most ``max_epochs``). The last document is
    included if at least half of it fits. The same input and seed give the same mix on any cluster.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words are never sampled. Duplicate rows all count and are sampled together. Ties in finish time
    go to the source that sorts first. The source table, one row per source, is sorted in one task.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    entries = (
        docs.select("source", *row_key(), word_count.alias("size"))
        .groupBy(*_ENTRY_KEY, "size")
        .agg(F.count("*").alias("n_rows"), F.sum("size").alias("words"))
    )
    entries, n_words = store_and_aggregate(entries, F.sum("words"))
    budget = float(budget_share * (n_words or 0))
    entries = null_safe_join(
        entries,
        store(_allocate_source_targets(entries, weights, budget, max_epochs)),
        ["source"],
    )
    sampled = _build_sample_stream(entries, budget, max_epochs, seed).groupBy(
        *_ENTRY_KEY
    )
    sampled = sampled.agg(F.sort_array(F.collect_list("position")).alias("positions"))
    positions = F.coalesce("positions", F.array().cast("array<long>")).alias(
        "positions"
    )
    return null_safe_join(entries, sampled, _ENTRY_KEY, "left").select(
        *_ENTRY_KEY, "n_rows", "size", "source_size", "target", positions
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, position_col: str | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan`` samples it.

    ``position_col`` names an optional output column that sorts the rows into training order.
    """
    sampled = null_safe_join(
        wrap_rows(docs, "source"),
        store(plan.select(*_ENTRY_KEY, "positions")),
        _ENTRY_KEY,
    )
    extra_cols = {position_col: F.col("position")} if position_col else {}
    return unwrap_rows(
        sampled.withColumn("position", F.explode("positions")), **extra_cols
    )

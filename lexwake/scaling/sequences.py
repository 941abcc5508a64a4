"""Time-ordered operations per key that never put a key's whole history in one task.

Each history is partitioned into time slices, which are sorted independently. Only the first and
last item of each slice are regrouped by key, to merge results across slice boundaries.

*Events* are a DataFrame with a key column and a timestamp column ``instant`` that is unique per
key. An event is represented as a struct of all its non-key columns, and two consecutive events as
the columns ``previous`` and ``current``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexwake.functions.times import HOUR, period_index, seconds_between

SLICE_SECONDS = 6 * HOUR


def gap_seconds() -> Column:
    """Return the seconds elapsed between the ``previous`` and ``current`` events."""
    return seconds_between(F.col("previous.instant"), F.col("current.instant"))


def _pack_events(events: DataFrame, key: str) -> DataFrame:
    """Pack each event into a struct and return ``(key, instant, current)``.

    ``instant`` is the first field, so the structs sort chronologically.
    """
    value_cols = [name for name in events.columns if name not in (key, "instant")]
    return events.select(
        key, "instant", F.struct("instant", *value_cols).alias("current")
    )


def _time_ordered_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("instant")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_recent_previous(
    events: DataFrame,
    key: str,
    max_gap_seconds: int,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return ``(key, previous, current)`` per event, looking back at most ``max_gap_seconds``.

    ``previous`` is null after a longer gap. Events near the end of a slice are replicated to the
    next slice, so a single shuffle is enough.
    """
    event_slice = period_index(F.col("instant"), slice_seconds)
    last_slice = F.floor((F.unix_seconds("instant") + max_gap_seconds) / slice_seconds)
    recent_previous = F.when(gap_seconds() <= max_gap_seconds, F.col("previous"))
    return (
        _pack_events(events, key)
        .withColumn("slice", F.explode(F.sequence(event_slice, last_slice)))
        .withColumn(
            "previous", F.lag("current").over(_time_ordered_window(key, "slice"))
        )
        .filter(F.col("slice") == event_slice)
        .select(key, recent_previous.alias("previous"), "current")
    )


def _partition_into_slices(
    events: DataFrame, key: str, slice_seconds: int
) -> DataFrame:
    """Assign events to slices and add per-slice ``number``, ``previous`` and ``ends_slice``."""
    slice_window = _time_ordered_window(key, "slice")
    return (
        _pack_events(events, key)
        .withColumn("slice", period_index(F.col("instant"), slice_seconds))
        .withColumns(
            {
                "number": F.row_number().over(slice_window),
                "previous": F.lag("current").over(slice_window),
                "ends_slice": F.lead("instant").over(slice_window).isNull(),
            }
        )
    )


def with_previous(
    events: DataFrame, key: str, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Return ``(key, previous, current)`` per event, with no limit on the gap between them."""
    sliced = _partition_into_slices(events, key, slice_seconds)
    starts_slice = F.col("previous").isNull()
    boundary_pairs = (
        sliced.filter(starts_slice | F.col("ends_slice"))
        .withColumn("before_cut", F.lag("current").over(_time_ordered_window(key)))
        .filter(starts_slice)
        .select(key, "before_cut", "current")
    )
    return (
        sliced.filter(~starts_slice)
        .select(key, "previous", "current")
        .union(boundary_pairs)
    )


def _compute_partial_runs(
    sliced: DataFrame, key: str, extends_run: Column, step: Column
) -> DataFrame:
    """Return one row per run within each slice: its first event plus the run's totals.

    Running totals are kept at each event that starts a run or ends the slice. A partial run's
    totals are the difference between two such events, which avoids a second sort.
    """
    slice_window = _time_ordered_window(key, "slice")

    def build_run_end(
        last_col: str, row_number: Column, next_instant: Column
    ) -> Column:
        fields = row_number.alias("number"), next_instant.alias("next_instant")
        return F.struct(F.col(last_col).alias("last"), *fields, "running")

    starts_run = ~F.col("joined")
    end_at_current = build_run_end(
        "current", F.col("number"), F.lit(None).cast("timestamp")
    )
    end_at_previous = build_run_end("previous", F.col("number") - 1, F.col("instant"))
    next_end = F.lead(
        F.when(starts_run, end_at_previous).otherwise(end_at_current)
    ).over(slice_window)
    return (
        sliced.withColumn("joined", extends_run)
        .withColumn("running", F.sum(step).over(_cumulative_window(slice_window)))
        .filter(starts_run | F.col("ends_slice"))
        .withColumn("end", F.coalesce(next_end, end_at_current))
        .filter(starts_run)
        .select(
            key,
            "slice",
            "instant",
            "current",
            "end.last",
            "end.next_instant",
            (F.col("number") == 1).alias("starts_slice"),
            (F.col("end.number") - F.col("number") + 1).alias("n_events"),
            (F.col("end.running") - F.col("running")).alias("total"),
        )
    )


def sessionize(
    events: DataFrame,
    key: str,
    continues: Column,
    step: Column | float = 0.0,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Group consecutive events into maximal runs in which ``continues`` holds.

    ``continues`` and ``step`` are expressions over ``previous`` and ``current``.

    Returns ``(key, first, last, n_events, total, next_instant)``: the run's first and last event,
    its event count, the sum of ``step`` within it, and the start time of the key's next run.
    """
    extends_run = F.col("previous").isNotNull() & continues
    step_in_run = F.when(F.col("joined"), step).otherwise(0.0)
    partial_runs = _compute_partial_runs(
        _partition_into_slices(events, key, slice_seconds),
        key,
        extends_run,
        step_in_run,
    )

    # Partial runs at a slice boundary (at most two per slice) are regrouped by key for merging.
    # The rest are already complete and stay partitioned by slice.
    is_complete = ~F.col("starts_slice") & F.col("next_instant").isNotNull()
    merge_window = _time_ordered_window(key, "apart")
    return (
        partial_runs.withColumn("apart", F.when(is_complete, F.col("slice")))
        .withColumns(
            {
                "previous": F.lag("last").over(merge_window),
                "next_instant": F.coalesce(
                    "next_instant", F.lead("instant").over(merge_window)
                ),
            }
        )
        .withColumn("joined", F.col("starts_slice") & extends_run)
        .withColumn(
            "run", F.count_if(~F.col("joined")).over(_cumulative_window(merge_window))
        )
        .groupBy(key, "apart", "run")
        .agg(
            F.min("current").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_events").alias("n_events"),
            F.sum(F.col("total") + step_in_run).alias("total"),
            F.max_by("next_instant", "instant").alias("next_instant"),
        )
        .drop("apart", "run")
    )

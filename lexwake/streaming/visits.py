"""Sessionize vessel reports into visits to each station's coverage area.

Spark's session windows need a watermark to emit results incrementally, and a watermark drops late
reports. The stored visits serve as the state instead, so an arbitrarily late report can extend a
visit or merge two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexwake.functions import fields
from lexwake.functions.times import DAY, MINUTE, period_index, seconds_between
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.frames import cached
from lexwake.sources.store import TableStore, utc_day_number
from lexwake.streaming.changelog import Changelog
from lexwake.streaming.runner import start_incremental_query

# Partitioned by vessel hash bucket and visit end date.
VISITS = Changelog(
    "visits",
    "mmsi string, station string, start_time timestamp, end_time timestamp, n_reports long",
    ["mmsi", "station", "end_time"],
    f"concat(pmod(hash(mmsi), 8), '_', {utc_day_number('end_time')})",
)


def _build_spans(reports: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Pre-aggregate reports into partial visits over tumbling windows of ``max_gap_seconds``."""
    period = period_index(F.col("instant"), max_gap_seconds).alias("period")
    return (
        reports.groupBy("mmsi", "station", period)
        .agg(
            F.min("instant").alias("start_time"),
            F.max("instant").alias("end_time"),
            F.count("*").alias("n_reports"),
        )
        .drop("period")
    )


def _merge_spans(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge overlapping or nearby spans. Each vessel and station has at most a few dozen a day."""
    window = Window.partitionBy("mmsi", "station").orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = (
        seconds_between(max_previous_end, F.col("start_time")) > max_gap_seconds
    )
    return (
        spans.withColumn("opens_visit", is_new_visit)
        .withColumn("visit", F.count_if("opens_visit").over(window))
        .groupBy("mmsi", "station", "visit")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("visit")
    )


def _find_candidate_partitions(
    store: TableStore, spans: DataFrame, max_gap_seconds: int
) -> list[str]:
    """Return partitions in the spans' buckets, pruning days too early to hold a mergeable visit."""

    def parse_partition(partition: str) -> tuple[int, ...]:
        return tuple(map(int, partition.split("_")))

    first_days = dict(
        sorted(map(parse_partition, VISITS.table.partitions_of(spans)), reverse=True)
    )
    lookback_days = math.ceil(2 * max_gap_seconds / DAY)
    return [
        f"{bucket}_{day}"
        for bucket, day in map(parse_partition, store.partitions(VISITS.table))
        if day >= first_days.get(bucket, math.inf) - lookback_days
    ]


def _read_affected_visits(
    store: TableStore, spans: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Read the stored visits that may merge with spans for the same vessel and station."""
    time_bounds = spans.groupBy("mmsi", "station").agg(
        F.min("start_time").alias("earliest"), F.max("end_time").alias("latest")
    )
    partitions = _find_candidate_partitions(store, spans, max_gap_seconds)
    return (
        VISITS.read(store, partitions, among=time_bounds.select("mmsi", "station"))
        .join(time_bounds, ["mmsi", "station"])
        .filter(
            seconds_between(F.col("end_time"), F.col("earliest")) <= max_gap_seconds
        )
        .filter(
            seconds_between(F.col("latest"), F.col("start_time")) <= max_gap_seconds
        )
        .drop("earliest", "latest")
    )


def maintain_visits(
    log: DataFrame,
    root: str,
    interval: str | None = None,
    max_gap_seconds: int = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain ``VISITS`` per vessel and station, splitting on gaps over ``max_gap_seconds``."""

    def merge_batch(store: TableStore, reports: DataFrame) -> None:
        spans = _build_spans(reports, max_gap_seconds)
        with cached(
            _read_affected_visits(store, spans, max_gap_seconds)
        ) as affected_visits:
            merged_visits = _merge_spans(
                affected_visits.unionByName(spans), max_gap_seconds
            )
            VISITS.write(store, merged_visits, removed=affected_visits)

    reports = select_complete_reports(log, "mmsi", "station", instant=fields.instant())
    return start_incremental_query(reports, root, merge_batch, interval)

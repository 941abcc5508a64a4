"""Approximate aggregations using sketches whose size is independent of the log size.

Sketches are merged before the shuffle, so high-volume stations or vessels do not cause skew.
``lg_size`` is the base-2 logarithm of a sketch's size; the default gives errors of about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.operators.vessels.reports import (
    station_day_positions,
    select_complete_reports,
    vessel_positions,
)
from lexwake.scaling.joins import build_dense_matrix
from lexwake.scaling.ranking import top_k_per_group
from lexwake.scaling.scratch import materialize

LG_SIZE = 14
SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _build_hll_sketch(col_name: str, lg_size: int) -> Column:
    # Hash first, because a HyperLogLog sketch would skip empty strings.
    return F.hll_sketch_agg(F.xxhash64(col_name), lg_size)


def approx_positions_per_station_day(
    log: DataFrame, lg_size: int = LG_SIZE
) -> DataFrame:
    """Estimate distinct position counts per station-day as ``(station, date, approx_positions)``."""
    estimate = F.hll_sketch_estimate(_build_hll_sketch("tracked_position", lg_size))
    grouped = station_day_positions(log).groupBy("station", "date")
    return grouped.agg(estimate.alias("approx_positions"))


def approx_most_tracked_vessels(
    log: DataFrame, k: int = 10, lg_size: int = LG_SIZE
) -> DataFrame:
    """Return ``(mmsi, rank, approx_positions)`` for the top ``k`` by estimated distinct positions."""
    estimate = F.hll_sketch_estimate(_build_hll_sketch("tracked_position", lg_size))
    counts = (
        vessel_positions(log).groupBy("mmsi").agg(estimate.alias("approx_positions"))
    )
    top_vessels = top_k_per_group(counts, [], [F.desc("approx_positions"), "mmsi"], k)
    return top_vessels.select("mmsi", "rank", "approx_positions")


def daily_vessel_sketches(log: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """Build a storable HLL sketch of each station-day's vessels as ``(station, date, vessels)``."""
    return (
        select_complete_reports(log, "station", "mmsi", date=fields.day())
        .groupBy("station", "date")
        .agg(_build_hll_sketch("mmsi", lg_size).alias("vessels"))
    )


def estimate_rolling_vessel_counts(
    daily_sketches: DataFrame, days: int = 7
) -> DataFrame:
    """Return ``(station, date, approx_vessels)`` over a trailing window of ``days`` days.

    One window ends on each date that has a sketch. A station-day may have several sketches, so
    late-arriving reports can be appended as new sketches.
    """
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy("station", F.date_add("date", "age").alias("date"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("approx_vessels"),
            F.min("age").alias("newest"),
        )
        .filter(F.col("newest") == 0)
        .drop("newest")
    )


def approx_speed_quantiles(log: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate speed-over-ground quantiles as ``(station, status, n_reports, p50, p90, p99)``."""
    probabilities = list(SPEED_QUANTILES.values())
    quantiles = F.percentile_approx("speed", probabilities, int(1 / rank_error))
    return (
        select_complete_reports(log, "station", "status", speed=fields.speed())
        .groupBy("station", "status")
        .agg(
            F.count("*").alias("n_reports"),
            *(quantiles[i].alias(name) for i, name in enumerate(SPEED_QUANTILES)),
        )
    )


def approx_station_overlap(log: DataFrame, lg_size: int = LG_SIZE) -> DataFrame:
    """Estimate shared vessel-days per station pair as ``(station_a, station_b, approx_shared)``."""
    sketches = materialize(
        select_complete_reports(log, "station", "mmsi", date=fields.day())
        .groupBy("station")
        .agg(F.theta_sketch_agg(F.xxhash64("mmsi", "date"), lg_size).alias("sketch"))
    )
    left, right = (sketches.toDF(f"station_{side}", f"sketch_{side}") for side in "ab")
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return (
        build_dense_matrix(left, right, tile_rows=32)
        .filter(F.col("station_a") < F.col("station_b"))
        .select("station_a", "station_b", overlap.alias("approx_shared"))
    )

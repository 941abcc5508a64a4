"""Anomaly scores per vessel-day, relative to other vessels in the same grid cells.

Each vessel has a total weight of 1 (its vote) per cell and feature, split over its observed values,
so frequent reporters do not dominate the baseline. A report's surprisal is the negative base-2
logarithm of the share of votes for its value, excluding its own vessel's vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.times import utc_day
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.scratch import materialize
from lexwake.sources.sinks import write_table

FEATURES = ("speed", "course", "status")
COURSE_SECTOR_DEGREES = 30

# Pseudo-count, in votes, that smooths each cell's distribution towards the fleet-wide one.
FLEET_PRIOR_WEIGHT = 2.0

_UNKNOWN_CELL = 2**62
_UNKNOWN = "unknown"


def aggregate_observations(log: DataFrame, cells_per_degree: int) -> DataFrame:
    """Aggregate the log to ``(mmsi, date, cell, trait, value, n_reports, vote, own_votes)``.

    ``vote`` is the row's fraction of its vessel's vote; ``own_votes`` sums it over all days.
    """
    speed, status = fields.speed(), F.col("status")
    sector = F.floor(fields.course() / COURSE_SECTOR_DEGREES).cast("string")
    feature_values = {
        "speed": F.floor(2 * F.log2(1 + speed / 2)).cast("string"),
        "course": F.when(speed < 1, "none").otherwise(sector),
        "status": F.when(status.rlike(r"^\d\d?\z"), status),
    }
    cell = geo.point_to_cell_id(
        geo.point(fields.longitude(), fields.latitude()), cells_per_degree
    )
    reports = select_complete_reports(
        log,
        "mmsi",
        date=utc_day(fields.instant()),
        cell=F.coalesce(cell, F.lit(_UNKNOWN_CELL)),
        **{
            feature: F.coalesce(value, F.lit(_UNKNOWN))
            for feature, value in feature_values.items()
        },
    )
    vessel_cell_window = Window.partitionBy("mmsi", "cell", "trait")
    value_window = vessel_cell_window.orderBy("value").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return (
        reports.unpivot(["mmsi", "date", "cell"], list(FEATURES), "trait", "value")
        .groupBy("mmsi", "date", "cell", "trait", "value")
        .agg(F.count("*").alias("n_reports"))
        .withColumn(
            "vote", F.col("n_reports") / F.sum("n_reports").over(vessel_cell_window)
        )
        .withColumn("own_votes", F.sum("vote").over(value_window))
    )


def fit_baselines(observations: DataFrame) -> DataFrame:
    """Return per-cell baselines as ``(cell, trait, value, votes, area_votes, fleet_share)``."""
    votes = observations.groupBy("cell", "trait", "value").agg(
        F.sum("vote").alias("votes")
    )
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("trait"))
    fleet_prior = (
        votes.groupBy("trait", "value")
        .agg(F.sum("votes").alias("votes"))
        .select("trait", "value", share.alias("fleet_share"))
    )
    area_votes = F.sum("votes").over(Window.partitionBy("cell", "trait"))
    # Safe to broadcast: by construction, the three features have under 150 values in total.
    return votes.withColumn("area_votes", area_votes).join(
        F.broadcast(fleet_prior), ["trait", "value"]
    )


def score_vessel_days(observations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each feature's mean surprisal in bits, and their sum, per vessel-day."""
    other_votes = F.greatest(F.col("votes") - F.col("own_votes"), F.lit(0.0))
    n_other_vessels = F.col("area_votes") - 1
    probability = (other_votes + FLEET_PRIOR_WEIGHT * F.col("fleet_share")) / (
        n_other_vessels + FLEET_PRIOR_WEIGHT
    )
    n_reports = F.sum(F.when(F.col("trait") == FEATURES[0], F.col("n_reports")))
    mean_surprisals = [
        (F.sum(F.when(F.col("trait") == feature, F.col("bits"))) / n_reports).alias(
            f"{feature}_bits"
        )
        for feature in FEATURES
    ]
    feature_scores = [
        F.struct(F.col(f"{name}_bits").alias("bits"), F.lit(name).alias("trait"))
        for name in FEATURES
    ]
    return (
        observations.join(baselines, ["cell", "trait", "value"])
        .withColumn(
            "bits", F.greatest(-F.log2(probability), F.lit(0.0)) * F.col("n_reports")
        )
        .groupBy("mmsi", "date")
        .agg(n_reports.alias("n_reports"), *mean_surprisals)
        .withColumn(
            "anomaly_score", sum(F.col(f"{feature}_bits") for feature in FEATURES)
        )
        .withColumn("main_cause", F.greatest(*feature_scores)["trait"])
    )


def route_anomaly_scores(
    log: DataFrame, output_path: str, cells_per_degree: int = 16
) -> DataFrame:
    """Fit and save per-cell baselines, then score every vessel and UTC day against them."""
    observations = materialize(aggregate_observations(log, cells_per_degree))
    return score_vessel_days(
        observations, write_table(fit_baselines(observations), f"{output_path}/model")
    )

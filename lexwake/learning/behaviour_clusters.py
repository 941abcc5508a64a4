"""K-means clustering of vessels by the distribution of their reported speeds."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.operators.vessels.reports import select_complete_reports
from lexwake.scaling.scratch import materialize_and_measure

# Speed bands in knots, with an inclusive lower bound.
SPEED_BANDS = {
    "still": (0, 1),
    "slow": (1, 5),
    "medium": (5, 10),
    "fast": (10, 18),
    "very_fast": (18, math.inf),
}


def build_speed_profiles(log: DataFrame) -> DataFrame:
    """Compute the fraction of reports in each speed band per ``mmsi``."""
    speed = F.col("speed")
    band_fractions = [
        (F.count_if((speed >= low) & (speed < high)) / F.count("*")).alias(name)
        for name, (low, high) in SPEED_BANDS.items()
    ]
    return (
        select_complete_reports(log, "mmsi", speed=fields.speed())
        .groupBy("mmsi")
        .agg(*band_fractions)
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(F.array(*SPEED_BANDS)))


def assign_clusters(model_path: str, profiles: DataFrame) -> DataFrame:
    """Add ``cluster_id`` to each speed profile, using the saved model's nearest centroid."""
    return (
        KMeansModel.load(model_path)
        .transform(_with_features(profiles))
        .drop("features")
    )


def cluster_vessels(
    log: DataFrame, output_path: str, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Fit and save a k-means model, and return each vessel's speed profile and ``cluster_id``."""
    profiles, n_vessels = materialize_and_measure(
        build_speed_profiles(log), F.count("*")
    )
    if n_vessels == 0:
        return profiles.withColumn("cluster_id", F.lit(0))
    k_means = KMeans(k=n_clusters, seed=seed, predictionCol="cluster_id")
    k_means.fit(_with_features(profiles)).save(f"{output_path}/model")
    return assign_clusters(f"{output_path}/model", profiles)

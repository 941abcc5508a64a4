"""Classify a vessel's navigational status from its motion and location.

A decision tree classifies the motion features. Motion cannot separate anchored from moored vessels,
so stationary predictions use a lookup table of the most common stationary status per grid cell.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.fields import STATUS, all_not_null
from lexwake.learning.evaluation import is_held_out, report_metrics
from lexwake.scaling.frames import select_once, repartition_by_keys
from lexwake.scaling.scratch import materialize
from lexwake.sources import filesystem
from lexwake.sources.log import LOG_COLUMNS
from lexwake.sources.sinks import write_table

CLASSES = [
    STATUS[name] for name in ("engine", "anchored", "moored", "fishing", "sailing")
]
AT_REST = [STATUS["anchored"], STATUS["moored"]]
MAP_CELLS_PER_DEGREE = 128

_MISSING_VALUE = -1


def _bucketize(value: Column, scale: float) -> Column:
    """Bucket a value on a log scale so that many reports share the same features."""
    return F.coalesce(F.floor(8 * F.log2(1 + value / scale)), F.lit(_MISSING_VALUE))


def _extract_motion_features(log: DataFrame) -> DataFrame:
    """Return the reports that have an MMSI and a speed, with ``cell`` and ``motion`` added."""
    speed, course = fields.speed(), fields.course()
    drift = geo.angle_between(fields.heading(), course)
    motion = F.array(
        _bucketize(speed, 1), _bucketize(drift, 60), course.isNull().cast("long")
    )
    cell = geo.point_to_cell_id(
        geo.point(fields.longitude(), fields.latitude()), MAP_CELLS_PER_DEGREE
    )
    features_df = select_once(
        log.filter(all_not_null("mmsi")),
        *LOG_COLUMNS,
        cell.alias("cell"),
        motion.alias("motion"),
    )
    return features_df.filter(F.col("motion")[0] != _MISSING_VALUE)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("motion")))


def train(log: DataFrame, model_path: str, max_depth: int = 6) -> None:
    """Fit and save the tree and lookup table, using distinct reports with a status in ``CLASSES``.

    Reports with the same features and label are aggregated into one weighted example, so the cost
    of fitting the tree does not grow with the log.
    """
    status = F.col("status")
    report_counts = materialize(
        _extract_motion_features(log.filter(status.isin(CLASSES)))
        .groupBy(
            "status",
            "motion",
            F.when(status.isin(AT_REST), F.col("cell")).alias("cell"),
        )
        .agg(F.count_distinct(F.xxhash64(*LOG_COLUMNS)).alias("n_reports"))
    )
    stationary_status_by_cell = (
        report_counts.filter(all_not_null("cell"))
        .groupBy("cell", "status")
        .agg(F.sum("n_reports").alias("n_reports"))
        .groupBy("cell")
        .agg(F.max(F.struct("n_reports", "status"))["status"].alias("usual_rest"))
    )
    write_table(stationary_status_by_cell, f"{model_path}/map")
    if report_counts.isEmpty():
        return

    label = (F.array_position(F.lit(CLASSES), status) - 1).alias("label")
    examples = report_counts.groupBy("motion", label).agg(
        F.sum("n_reports").alias("weight")
    )
    # The tree samples rows to find split thresholds; a fixed row order makes this reproducible.
    sorted_examples = repartition_by_keys(examples, "motion").sortWithinPartitions(
        "motion", "label"
    )
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=64, weightCol="weight", seed=1
    )
    tree.fit(_with_features(sorted_examples)).save(f"{model_path}/tree")


def predict(log: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_status`` to the distinct reports with an MMSI and a speed.

    A model trained on empty input has no tree and predicts "under way" for every report.
    """
    features_df = _extract_motion_features(log.select(*LOG_COLUMNS).distinct())
    if not filesystem.exists(log.sparkSession, f"{model_path}/tree"):
        return features_df.select(
            *LOG_COLUMNS, F.lit(CLASSES[0]).alias("predicted_status")
        )
    tree = DecisionTreeClassificationModel.load(f"{model_path}/tree")
    tree.setRawPredictionCol("").setProbabilityCol("")
    scored = tree.transform(_with_features(features_df))
    tree_status = F.get(F.lit(CLASSES), F.col("prediction").cast("int"))
    predicted_status = F.coalesce(
        F.when(tree_status.isin(AT_REST), F.col("usual_rest")), tree_status
    )
    return (
        select_once(scored, *LOG_COLUMNS, "cell", "prediction")
        .join(log.sparkSession.read.parquet(f"{model_path}/map"), "cell", "left")
        .select(*LOG_COLUMNS, predicted_status.alias("predicted_status"))
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return ``(status, n_reports, accuracy)`` per class, plus an overall row with null status."""
    is_correct = (F.col("predicted_status") == F.col("status")).cast("int")
    return (
        predictions.filter(F.col("status").isin(CLASSES))
        .withColumn("is_right", is_correct)
        .rollup("status")
        .agg(F.count("*").alias("n_reports"), F.avg("is_right").alias("accuracy"))
    )


def classify_held_out_reports(log: DataFrame, output_path: str) -> DataFrame:
    """Train without the held-out vessels, label their reports, and report accuracy per class."""
    train(log.filter(~is_held_out("mmsi")), f"{output_path}/model")
    labelled = predict(log.filter(is_held_out("mmsi")), f"{output_path}/model")
    predictions = write_table(labelled, f"{output_path}/predictions")
    report_metrics(evaluate(predictions), output_path)
    return predictions

"""Forecasting of a vessel's position at its next report.

The features are displacement estimates based on the vessel's course, heading and previous leg.
A linear regression fits a weight for each one. The east and north axes share the weights, so the
model has no directional bias.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields, geo
from lexwake.functions.times import HOUR, MINUTE
from lexwake.learning.evaluation import is_held_out, report_metrics
from lexwake.operators.vessels.reports import deduplicate_by_instant
from lexwake.operators.vessels.tracks import MAX_GAP_SECONDS, MAX_SPEED_KMH, leg_kmh
from lexwake.scaling.scratch import materialize
from lexwake.scaling.sequences import gap_seconds, with_recent_previous
from lexwake.sources.sinks import write_table

MIN_GAP_SECONDS = MINUTE

# Errors of about this size are measurement noise in the reported positions.
ERROR_TOLERANCE_KM = 0.02

# Feature weights equivalent to plain dead reckoning. Training fits corrections to these.
DEAD_RECKONING_WEIGHTS = {
    "along_course": 1.0,
    "along_course_per_hour_ahead": 0.0,
    "along_course_when_still": 0.0,
    "towards_heading": 0.0,
    "towards_last_leg": 0.0,
    "last_leg_without_course": 1.0,
}

_AXES = ("east", "north")


def _displacement_features(start: Column, hours: Column, axis: str) -> Column:
    """Build the features in ``DEAD_RECKONING_WEIGHTS`` for one axis, in km; 0 where unavailable."""
    component = F.cos if axis == "north" else F.sin
    motion = start["motion"]
    distance_km = motion["speed"] * geo.KMH_PER_KNOT * hours
    by_course = distance_km * component(F.radians(motion["course"]))
    by_heading = distance_km * component(F.radians(motion["heading"]))
    by_last_leg = start[f"{axis}_kmh"] * hours
    by_course_if_moving = F.when(motion["speed"] >= 1, by_course)
    features = {
        "along_course": by_course_if_moving,
        "along_course_per_hour_ahead": by_course_if_moving * hours,
        "along_course_when_still": F.when(motion["speed"] < 1, by_course),
        "towards_heading": by_heading - by_course_if_moving,
        "towards_last_leg": by_last_leg - by_course_if_moving,
        "last_leg_without_course": F.when(by_course.isNull(), by_last_leg),
    }
    return F.array(
        *(F.coalesce(features[name], F.lit(0.0)) for name in DEAD_RECKONING_WEIGHTS)
    )


def build_forecast_examples(log: DataFrame) -> DataFrame:
    """Return ``(mmsi, start, end, is_plausible, east, north)`` for each leg of 1 to 30 minutes.

    ``east`` and ``north`` are feature arrays. They use only the timestamp of ``end``, so the target
    position does not leak.
    """
    motion = F.struct(
        fields.speed().alias("speed"),
        fields.course().alias("course"),
        fields.heading().alias("heading"),
    )
    fixes = deduplicate_by_instant(
        log, longitude=fields.longitude(), latitude=fields.latitude(), motion=motion
    )
    previous = F.col("previous")
    current = F.col("current")
    seconds = gap_seconds()
    is_plausible = leg_kmh() <= MAX_SPEED_KMH
    velocity = [
        F.when(is_plausible, km / seconds * HOUR).alias(f"{axis}_kmh")
        for axis, km in geo.offset_km(previous, current).items()
    ]
    fixes_with_velocity = with_recent_previous(fixes, "mmsi", MAX_GAP_SECONDS).select(
        "mmsi", "current.*", *velocity
    )

    def select_time_and_position(fix: Column) -> Column:
        return F.struct(
            *(fix[name].alias(name) for name in ("instant", "longitude", "latitude"))
        )

    return (
        with_recent_previous(fixes_with_velocity, "mmsi", MAX_GAP_SECONDS)
        .filter(seconds >= MIN_GAP_SECONDS)
        .select(
            "mmsi",
            select_time_and_position(previous).alias("start"),
            select_time_and_position(current).alias("end"),
            is_plausible.alias("is_plausible"),
            *(
                _displacement_features(previous, seconds / HOUR, axis).alias(axis)
                for axis in _AXES
            ),
        )
    )


def _weighted_sum(features: Column, weights: dict[str, float]) -> Column:
    return sum(
        features[i] * weights[name] for i, name in enumerate(DEAD_RECKONING_WEIGHTS)
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the ``(guess, weight)`` model, falling back to dead reckoning without training data.

    Uses weighted least squares, down-weighting examples with large dead-reckoning residuals so that
    sharp turns and position outliers do not skew the forecast for ordinary legs. The normal
    equations are aggregated in a single pass.
    """
    start, end = F.col("start"), F.col("end")
    per_axis = [
        F.struct(
            F.col(axis).alias("x"),
            (km - _weighted_sum(F.col(axis), DEAD_RECKONING_WEIGHTS)).alias("miss"),
        )
        for axis, km in geo.offset_km(start, end).items()
    ]
    n_features = len(DEAD_RECKONING_WEIGHTS)
    feature_exprs = [f"x[{i}]" for i in range(n_features)]
    products = [
        f"trust * {a} * {b}" for a in feature_exprs for b in (*feature_exprs, "miss")
    ]
    sums = (
        examples.filter("is_plausible")
        .select(F.inline(F.array(*per_axis)))
        .withColumn("trust", 1 / (F.abs("miss") + ERROR_TOLERANCE_KM))
        .selectExpr(*(f"coalesce(sum({product}), 0)" for product in products))
        .first()
    )
    equations = np.reshape(sums, (n_features, n_features + 1))
    corrections = np.linalg.lstsq(
        equations[:, :n_features], equations[:, n_features], rcond=None
    )[0]
    weights = corrections + list(DEAD_RECKONING_WEIGHTS.values())
    model = pa.table({"guess": list(DEAD_RECKONING_WEIGHTS), "weight": weights})
    return examples.sparkSession.createDataFrame(model).coalesce(1)


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add a ``predicted`` column with each example's forecast position."""
    weights = dict(model.collect())
    east, north = (
        _weighted_sum(F.col(axis), weights) / geo.KM_PER_DEGREE for axis in _AXES
    )
    longitude = F.col("start.longitude")
    latitude = F.col("start.latitude")
    predicted = geo.point(
        geo.wrap_longitude(longitude + east / F.cos(F.radians(latitude))),
        F.greatest(F.least(latitude + north, F.lit(90.0)), F.lit(-90.0)),
    )
    return examples.withColumn("predicted", predicted)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the median error in km for the model and for a no-movement baseline."""

    def median_error(position_col: str) -> Column:
        return F.percentile_approx(
            geo.distance_km(F.col(position_col), F.col("end")), 0.5
        )

    return predictions.agg(
        F.count("*").alias("n_forecasts"),
        median_error("predicted").alias("median_error_km"),
        median_error("start").alias("no_movement_error_km"),
    )


def forecast_held_out(log: DataFrame, output_path: str) -> DataFrame:
    """Fit on the training split, forecast the held-out legs, and report the error.

    Returns ``(mmsi, from_time, to_time, predicted_longitude, predicted_latitude)``.
    """
    examples = materialize(build_forecast_examples(log))
    model = write_table(
        train(examples.filter(~is_held_out("mmsi"))), f"{output_path}/model"
    )
    predictions = predict(model, examples.filter(is_held_out("mmsi")))
    report_metrics(evaluate(predictions), output_path)
    return predictions.select(
        "mmsi",
        F.col("start.instant").alias("from_time"),
        F.col("end.instant").alias("to_time"),
        F.col("predicted.longitude").alias("predicted_longitude"),
        F.col("predicted.latitude").alias("predicted_latitude"),
    )

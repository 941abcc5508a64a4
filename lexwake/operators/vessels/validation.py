"""Data quality checks that split reports into valid and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.functions import fields
from lexwake.functions.numbers import number
from lexwake.functions.times import utc_day
from lexwake.scaling.frames import select_once
from lexwake.sources.log import LOG_COLUMNS

VALID = "valid"

_NUMERIC_COLUMNS = (
    "longitude",
    "latitude",
    "speedoverground",
    "courseoverground",
    "heading",
)


def _build_validation_rules() -> dict[str, Column]:
    """Return each column's validation rule, in evaluation order. A null result is a failure."""
    typed = F.col("typed")
    heading = typed["heading"]
    required = {
        "timestamp": typed["timestamp"].isNotNull(),
        "station": F.col("station").isNotNull(),
        "mmsi": F.col("mmsi").rlike(r"^[0-9]{9}\z"),
        "longitude": typed["longitude"].between(-180, 180),
        "latitude": typed["latitude"].between(-90, 90),
    }
    optional = {
        "speedoverground": typed["speedoverground"].between(
            0, fields.SPEED_NOT_AVAILABLE
        ),
        "courseoverground": typed["courseoverground"].between(
            0, fields.COURSE_NOT_AVAILABLE
        ),
        "heading": ((heading >= 0) & (heading < 360))
        | (heading == fields.HEADING_NOT_AVAILABLE),
        "status": F.col("is_known_status"),
    }
    return required | {
        name: F.col(name).isNull() | rule for name, rule in optional.items()
    }


def validate_reports(log: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Add ``verdict`` (the first failing column, or ``valid``) and the parsed ``typed`` struct."""
    typed = F.struct(
        fields.instant().alias("timestamp"),
        *(number(F.col(name)).alias(name) for name in _NUMERIC_COLUMNS),
    )
    # Broadcast the small, fixed lookup; shuffling by status would skew the log into a few tasks.
    status_lookup = F.broadcast(
        status_codes.select("status", F.lit(True).alias("is_known_status"))
    )
    failures = [
        F.when(~rule.eqNullSafe(True), name)
        for name, rule in _build_validation_rules().items()
    ]
    verdict = F.coalesce(*failures, F.lit(VALID)).alias("verdict")
    parsed = select_once(log, *LOG_COLUMNS, typed.alias("typed"))
    return parsed.join(status_lookup, "status", "left").select(
        *LOG_COLUMNS, verdict, "typed"
    )


def select_valid_reports(validated_reports: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`validate_reports` with typed columns and a UTC ``date``."""
    typed_columns = {
        name: F.col("typed")[name] for name in ("timestamp", *_NUMERIC_COLUMNS)
    }
    return (
        validated_reports.filter(F.col("verdict") == VALID)
        .withColumns(typed_columns)
        .select(*LOG_COLUMNS, utc_day(F.col("timestamp")).alias("date"))
    )


def select_rejected_reports(validated_reports: DataFrame) -> DataFrame:
    """Return the invalid rows from :func:`validate_reports` with raw values and a ``verdict``."""
    return validated_reports.filter(F.col("verdict") != VALID).drop("typed")

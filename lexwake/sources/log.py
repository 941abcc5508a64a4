"""CSV reader for the vessel position log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = (
    "timestamp",
    "station",
    "mmsi",
    "longitude",
    "latitude",
    "speedoverground",
    "courseoverground",
    "heading",
    "status",
)
LOG_SCHEMA = ", ".join(f"{name} string" for name in LOG_COLUMNS)


class MissingColumnsError(ValueError):
    """Raised when a log's header is missing required columns."""


def read_log(
    spark: SparkSession, path: str, columns: Sequence[str] = LOG_COLUMNS
) -> DataFrame:
    """Read the given columns of a CSV log as strings, matching header names case-insensitively.

    Empty and missing fields are null. Large files are split across tasks. All files must have the
    same header; a mismatch fails the job so that no file is misread. See
    :mod:`lexwake.sources.deliveries` for files whose headers differ.
    """
    log_df = spark.read.csv(path, header=True, enforceSchema=False)
    original_names = {name.lower(): name for name in log_df.columns}
    missing = [name for name in columns if name not in original_names]
    if missing:
        raise MissingColumnsError(f"the header of {path} lacks {', '.join(missing)}")
    return log_df.select(*(F.col(original_names[name]).alias(name) for name in columns))

"""Streaming file sources.

Each file is read once regardless of age, so it must be complete when it appears and every delivery
needs a unique path. A stream fails if a file has been modified since it was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lexwake.sources.corpus import as_lines
from lexwake.sources.deliveries import DELIVERIES_SCHEMA, as_deliveries
from lexwake.sources.log import LOG_SCHEMA

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# By default Spark skips files a week older than the newest, e.g. backfills that preserve mtimes.
_MAX_FILE_AGE = "36500000d"


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_log_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream reports as string columns from Parquet or from CSV with the standard header."""
    reader = _build_stream_reader(spark, files_per_batch).options(
        header=True, enforceSchema=False
    )
    return reader.load(path, file_format, LOG_SCHEMA)


def read_delivery_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream deliveries from CSV files with any header or from Parquet files of delivery rows."""
    reader = _build_stream_reader(spark, files_per_batch)
    if file_format == "csv":
        return as_deliveries(reader.load(path, "binaryFile", _BINARY_FILE_SCHEMA))
    return reader.load(path, file_format, DELIVERIES_SCHEMA)


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, line)`` rows from UTF-8 text files."""
    return as_lines(_build_stream_reader(spark, files_per_batch).text(path))

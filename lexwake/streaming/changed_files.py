"""Detect source files modified after a stream read them, which Spark would silently ignore."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexwake.sources import filesystem


class ChangedFileError(OSError):
    """Raised when a file was modified in place after a stream read it."""


def _strip_uri_scheme(uri_column: str) -> Column:
    return F.regexp_replace(uri_column, "^[^/]*/+", "").alias("file")


def check_files_unchanged(spark: SparkSession, checkpoint: str) -> None:
    """Raise ``ChangedFileError`` if a file's modification time differs from the checkpoint's.

    Deleted files are ignored, and source file contents are never read.
    """
    if not filesystem.exists(spark, f"{checkpoint}/sources"):
        return
    reader = spark.read.schema("path string, timestamp long").option(
        "recursiveFileLookup", True
    )
    processed_df = reader.json(f"{checkpoint}/sources").dropna()
    parent_uris = (
        processed_df.select(F.regexp_replace("path", "/[^/]*$", ""))
        .distinct()
        .collect()
    )
    folders = [
        unquote(uri) for (uri,) in parent_uris if filesystem.exists(spark, unquote(uri))
    ]
    if not folders:
        return
    files_df = spark.read.format("binaryFile").load(
        list(map(filesystem.literal_pattern, folders))
    )
    changed_file = (
        files_df.select(
            _strip_uri_scheme("_metadata.file_path"), "path", "modificationTime"
        )
        .join(processed_df.select(_strip_uri_scheme("path"), "timestamp"), "file")
        .filter(F.unix_millis("modificationTime") != F.col("timestamp"))
        .first()
    )
    if changed_file:
        raise ChangedFileError(
            f"{changed_file.path} has changed since the stream read it; "
            "take it out of the folder and deliver what is new under a new name"
        )

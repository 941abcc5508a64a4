"""Ingestion of log files that arrive incrementally, each with its own header.

A *delivery* is one row ``(delivery_id, file_name, delivered_at, content)``. The same file name
can be redelivered with additional or corrected data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.scaling.frames import select_once
from lexwake.sources.log import LOG_COLUMNS

DELIVERIES_SCHEMA = (
    "delivery_id long, file_name string, delivered_at timestamp_ntz, content string"
)

CHUNK_LINES = 1000

# Matches a comma followed by a field, either quoted (with "" as an escaped quote) or unquoted.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_BYTE_ORDER_MARK = "\ufeff"


def as_deliveries(files: DataFrame) -> DataFrame:
    """Convert batch or streaming rows from Spark's ``binaryFile`` source to deliveries.

    ``file_name`` is the full path, so a file only supersedes an earlier one at the same path.
    """
    delivered_at = F.convert_timezone(None, F.lit("UTC"), F.col("modificationTime"))
    return files.select(
        F.xxhash64("path", "modificationTime", "length").alias("delivery_id"),
        F.col("path").alias("file_name"),
        delivered_at.alias("delivered_at"),
        F.col("content").cast("string"),
    )


def read_deliveries(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one delivery per matching file, timestamped with the file's modification time."""
    return as_deliveries(spark.read.format("binaryFile").load(pattern))


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Most lines have none and use a plain split."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def _split_into_chunks(deliveries: DataFrame) -> DataFrame:
    """Split each delivery's data lines into chunks, with the header indices of the log columns."""
    lines = F.filter(F.split("content", r"\r?\n"), lambda line: line.rlike(r"\S"))
    first_line = F.ltrim(F.get("lines", 0), F.lit(_BYTE_ORDER_MARK))
    header = F.transform(
        _split_csv_line(first_line), lambda field: F.lower(_unquote_field(field))
    )
    col_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in LOG_COLUMNS)
    )
    chunk_starts = F.sequence(F.lit(2), F.size("lines"), F.lit(CHUNK_LINES))
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, CHUNK_LINES)
    )
    return (
        select_once(deliveries, "delivery_id", lines.alias("lines"))
        .filter(F.size("lines") > 1)
        .withColumn("header", header)
        .select(
            "delivery_id", col_indices.alias("places"), F.explode(chunks).alias("lines")
        )
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's data lines into ``delivery_id`` and the nine log columns.

    Columns are resolved from each file's own header, ignoring case and order. Unknown columns and
    extra fields are dropped, missing and empty fields are null, and values are not trimmed. Lines
    are rebalanced across tasks in chunks before parsing, so a large file causes no straggler task.
    """
    lines = (
        _split_into_chunks(deliveries)
        .hint("rebalance")
        .withColumn("line", F.explode("lines"))
    )
    tokenized = select_once(
        lines, "delivery_id", "places", _split_csv_line(F.col("line")).alias("fields")
    )
    raw_records = tokenized.select(
        "delivery_id",
        *(
            F.get("fields", F.get("places", i)).alias(name)
            for i, name in enumerate(LOG_COLUMNS)
        ),
    )
    return select_once(
        raw_records,
        "delivery_id",
        *(_unquote_field(F.col(name)).alias(name) for name in LOG_COLUMNS),
    )

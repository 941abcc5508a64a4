"""Result writers. Each returns a DataFrame read back from its output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexwake.sources import filesystem

# Score line format, with literal angle brackets and no escaping: <category>;<stem>;<score>
_OPEN, _BETWEEN, _CLOSE = "<", ">;<", ">"


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(category, stem, jaccard_index)`` from a directory of score lines.

    A stem may contain any characters. A category containing the delimiter ``>;<`` cannot be
    separated correctly from its stem.
    """
    line = F.col("value")
    head = F.substring_index(line, _BETWEEN, 1)
    tail = F.substring_index(line, _BETWEEN, -1)
    stem_length = F.length(line) - F.length(head) - F.length(tail) - 2 * len(_BETWEEN)
    return spark.read.text(path).select(
        F.substr(head, F.lit(len(_OPEN) + 1)).alias("category"),
        F.substr(line, F.length(head) + len(_BETWEEN) + 1, stem_length).alias("stem"),
        F.rtrim(tail, F.lit(_CLOSE)).cast("double").alias("jaccard_index"),
    )


def write_score_lines(scores: DataFrame, path: str) -> DataFrame:
    """Write ``(category, stem, jaccard_index)`` as text; fails if the directory exists.

    Scores use the JVM's formatting for doubles, so 0.0001 becomes ``1.0E-4``.
    """
    values = F.concat_ws(
        _BETWEEN, "category", "stem", F.col("jaccard_index").cast("string")
    )
    lines = scores.select(F.concat(F.lit(_OPEN), values, F.lit(_CLOSE)))
    lines.write.mode("errorifexists").text(path)
    return read_score_lines(scores.sparkSession, path)


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, partition_by: str | None
) -> None:
    """Raise if ``path`` contains anything but Spark output, to prevent data loss from a typo."""
    spark_prefixes = (
        "part-",
        "_",
        ".",
        *([f"{partition_by}="] if partition_by else []),
    )
    unexpected = [
        name
        for name in filesystem.list_names(spark, path)
        if not name.startswith(spark_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected[0]}"
        )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV without a header, overwriting any previous output.

    Leading and trailing whitespace is kept, because ``"8006 "`` and ``"8006"`` are different ids.
    """
    _check_safe_to_overwrite(df.sparkSession, path, None)
    df.write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return df.sparkSession.read.csv(path, schema=df.schema, multiLine=True)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> DataFrame:
    """Write a Parquet table; mode ``overwrite`` replaces all partitions of an existing table."""
    if mode == "overwrite":
        _check_safe_to_overwrite(df.sparkSession, path, partition_by)
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode, partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

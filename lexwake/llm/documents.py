"""Shared helpers for document operators: word splitting, row keys and joining results back.

*Documents* are a DataFrame with an integer ``doc_id``, a ``text`` and any other columns. Ids may be
null or duplicated, so rows are keyed by their id and a hash of their text. Rows with the same key
are duplicates and get the same result. An operator's output columns replace input columns of the
same name; all other columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), func)[0]


def row_key() -> list[Column]:
    """Return the two ``ROW_KEY`` columns of a document."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(text_or_empty())
    return [doc_id.alias("doc_id"), text_hash.alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_hash, text)``, replacing null text with an empty string."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def wrap_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``ROW_KEY`` and ``extra_cols``, nesting the input in ``row`` to avoid name clashes."""
    return docs.select(*row_key(), *extra_cols, F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct back into columns, adding or replacing ``output_cols``."""
    row = F.col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, but treat null join keys as equal."""
    conditions = [F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) for key in on]
    joined = left.alias("l").join(right.alias("r"), conditions, how)
    return joined.select(
        "l.*", *(f"r.{name}" for name in right.columns if name not in on)
    )

"""Column expressions for parsing whitespace-delimited corpus lines."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexwake.functions.numbers import number


def tokens(line: Column) -> Column:
    """Split a line on ASCII whitespace into non-empty tokens."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def has_one_token(line: Column) -> Column:
    """Check whether a line contains exactly one token."""
    return line.rlike(r"^\s*+\S++\s*+\z")


def has_two_tokens(line: Column) -> Column:
    """Check whether a line contains at least two tokens, without tokenizing the whole line."""
    return line.rlike(r"^\s*+\S++\s++\S")


def _null_to_empty(text: Column) -> Column:
    # Spark adds a null check below each join on a nullable key. Plan branches that differ in those
    # checks cannot reuse a shuffle, so each would parse the input again.
    return F.coalesce(text, F.lit(""))


def token_at(items: Column, index: int) -> Column:
    """Return the token at a zero-based index, which is assumed to be in bounds."""
    return _null_to_empty(F.get(items, index))


def array_tail(items: Column) -> Column:
    """Return an array without its first element."""
    return F.slice(items, 2, F.size(items))


def term_id(entry: Column) -> Column:
    """Extract the term id (the text before the first colon) from a ``term:weight`` entry."""
    return _null_to_empty(F.substring_index(entry, ":", 1))


def term_weight(entry: Column) -> Column:
    """Parse the weight of a ``term:weight`` entry; null unless it is a finite positive number."""
    colon_pos = F.instr(entry, ":")
    weight = number(F.when(colon_pos > 0, F.substr(entry, colon_pos + 1)))
    return F.when((weight > 0) & (weight < math.inf), weight)

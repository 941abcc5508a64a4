"""Numeric parsing and range checks for unvalidated string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number(text: Column) -> Column:
    """Parse ``text`` as a double; null for non-numeric text, ``NaN``, decimal commas and units."""
    # A plain cast would treat the unit in "12d" or "12f" as a type suffix, and accept "Inf".
    has_d_or_f = (
        text.contains("d")
        | text.contains("D")
        | text.contains("f")
        | text.contains("F")
    )
    return F.nanvl(F.when(~has_d_or_f, text).try_cast("double"), F.lit(None))


def null_outside_closed_range(value: Column, low: float, high: float) -> Column:
    """Return ``value`` if it is in the closed range ``[low, high]``, otherwise null."""
    # Use explicit comparisons instead of between() so that Spark evaluates the value only once.
    return F.when((value >= low) & (value <= high), value)


def null_outside_half_open_range(value: Column, limit: float) -> Column:
    """Return ``value`` if it is in the half-open range ``[0, limit)``, otherwise null."""
    return F.when((value >= 0) & (value < limit), value)


def parse_float32(text: Column) -> Column:
    """Parse ``text`` as a 32-bit float with no range check; null if invalid, ``NaN`` is kept."""
    return text.try_cast("float")

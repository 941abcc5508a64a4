"""Measures of association, computed from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def jaccard(n_both: Column, n_a: Column, n_b: Column) -> Column:
    """Compute the Jaccard index; 0 if the union size is 0, which only duplicates can cause."""
    n_union = n_a + n_b - n_both
    return F.when(n_union == 0, 0.0).otherwise(n_both / n_union)


def lift(n_both: Column, n_a: Column, n_b: Column, n_total: Column) -> Column:
    """Compute the ratio of observed co-occurrences to those expected under independence."""
    return n_total.cast("double") * n_both / (n_a.cast("double") * n_b)


def chi_square(n_both: Column, n_a: Column, n_b: Column, n_total: Column) -> Column:
    """Compute Pearson's chi-square for a 2x2 contingency table; null if a marginal total is 0."""
    # The two products can overflow 64 bits and nearly cancel, so subtract them as exact decimals.
    decimal_type = "decimal(19, 0)"
    determinant = (
        n_total.cast(decimal_type) * n_both - n_a.cast(decimal_type) * n_b
    ).cast("double")
    marginal_product = n_a.cast("double") * n_b * (n_total - n_a) * (n_total - n_b)
    return F.try_divide(n_total * determinant**2, marginal_product)

"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexwake.plans import (
    audits,
    categories,
    corpus_counts,
    corpus_scores,
    fleet,
    models,
    movement,
    stations,
    two_stations,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    corpus_counts,
    corpus_scores,
    categories,
    audits,
    fleet,
    two_stations,
    stations,
    movement,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}

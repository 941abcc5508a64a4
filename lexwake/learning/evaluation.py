"""Train/test splitting and reporting of evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexwake.sources.sinks import write_table

logger = logging.getLogger(__name__)

HELD_OUT_ID_SUFFIXES = ("0", "5")


def is_held_out(id_column: str) -> Column:
    """Return whether an id is in the deterministic test split (about 20% of numeric ids)."""
    return F.substring(id_column, -1, 1).isin(*HELD_OUT_ID_SUFFIXES)


def report_metrics(metrics: DataFrame, output_path: str) -> None:
    """Write a small metrics DataFrame alongside the model and log its rows."""
    for row in write_table(metrics, f"{output_path}/metrics").collect():
        logger.info("%s: %s", output_path, row.asDict())

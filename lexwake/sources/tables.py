"""Raw input tables, stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.sources.corpus import LINES_SCHEMA
from lexwake.sources.deliveries import DELIVERIES_SCHEMA
from lexwake.sources.log import LOG_SCHEMA

SCHEMAS = {
    "positions": LOG_SCHEMA,
    "shared_id_reports": LOG_SCHEMA,
    "log_files": DELIVERIES_SCHEMA,
    "status_codes": "status string, meaning string",
    "category_lines": LINES_SCHEMA,
    "vector_lines": LINES_SCHEMA,
    "stem_lines": LINES_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table listed in ``SCHEMAS`` from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

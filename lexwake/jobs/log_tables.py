"""Jobs that load raw position reports into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexwake.operators.vessels import estimates, validation
from lexwake.scaling.frames import cached
from lexwake.scaling.tasks import small_tasks
from lexwake.sources.deliveries import parse_deliveries
from lexwake.sources.sinks import write_table


def ingest_deliveries(deliveries: DataFrame, table_path: str) -> DataFrame:
    """Load delivered CSV files, whose headers may differ, into one new table of string columns."""
    return write_table(parse_deliveries(deliveries), table_path)


def validate_log(
    log: DataFrame, status_codes: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid reports, typed and partitioned by UTC date; quarantine the rest with a verdict.

    A rerun overwrites both tables. Returns ``(station, verdict, n_reports)``, aggregated from the
    written tables.
    """
    with small_tasks(log), cached(
        validation.validate_reports(log, status_codes)
    ) as validated:
        rebalanced = validation.select_valid_reports(validated).hint(
            "rebalance", "date"
        )
        valid = write_table(rebalanced, valid_path, "overwrite", "date")
        rejected = write_table(
            validation.select_rejected_reports(validated), quarantine_path, "overwrite"
        )
    return (
        valid.select("station", F.lit(validation.VALID).alias("verdict"))
        .unionByName(rejected.select("station", "verdict"))
        .groupBy("station", "verdict")
        .agg(F.count("*").alias("n_reports"))
    )


def store_vessel_sketches(log: DataFrame, table_path: str) -> DataFrame:
    """Append one vessel sketch per station and day to a table, and return the whole table.

    Sketches count distinct vessels, so reprocessing the same reports does not change the estimates.
    """
    return write_table(estimates.daily_vessel_sketches(log), table_path, "append")

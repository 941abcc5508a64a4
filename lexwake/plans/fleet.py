"""Queries about vessels, their positions and their statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.operators.vessels import (
    estimates,
    headings,
    positions,
    reports,
    statuses,
    traffic,
)
from lexwake.plans.inputs import REPORTS_SQL, log
from lexwake.sources.tables import load_table


def position_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log with longitude and latitude replaced by a single string key."""
    return reports.with_position_key(log(spark, data_dir))


POSITION_KEY_SQL = """
SELECT * EXCLUDE (longitude, latitude), concat_ws(',', longitude, latitude) AS tracked_position
FROM positions
"""


def positions_per_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct positions per vessel and rank vessels by that count."""
    return positions.positions_per_vessel(log(spark, data_dir))


POSITIONS_PER_VESSEL_SQL = """
SELECT mmsi, count(DISTINCT longitude || ',' || latitude) AS no_tracked_positions,
       rank() OVER (ORDER BY no_tracked_positions DESC) AS rank
FROM positions WHERE mmsi || longitude || latitude IS NOT NULL GROUP BY mmsi
"""


def approx_most_tracked_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vessels by approximate distinct position count."""
    return estimates.approx_most_tracked_vessels(log(spark, data_dir))


def top_vessels_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vessels per station and day by distinct position count."""
    return positions.top_vessels_per_station_day(log(spark, data_dir))


TOP_VESSELS_PER_STATION_DAY_SQL = f"""WITH {REPORTS_SQL}
SELECT station, date,
       row_number() OVER (PARTITION BY station, date ORDER BY n DESC, mmsi)::INT AS rank,
       mmsi, n AS no_tracked_positions
FROM (SELECT station, date, mmsi, count(DISTINCT tracked_position) AS n FROM reports
      WHERE station || mmsi || longitude || latitude IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 3
"""


def vessel_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's median heading-to-course angle to detect faulty compasses."""
    return headings.vessel_median_deviation(log(spark, data_dir))


VESSEL_MEDIAN_DEVIATION_SQL = f"""WITH {REPORTS_SQL}
SELECT mmsi, count(*) AS n_reports, median(angle) AS median_deviation
FROM reports WHERE mmsi IS NOT NULL AND speed >= 2 AND angle IS NOT NULL GROUP BY ALL
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and vessels per navigational status and join the status description."""
    return statuses.status_counts(
        log(spark, data_dir), load_table(spark, data_dir, "status_codes")
    )


STATUS_COUNTS_SQL = """
SELECT status, meaning, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels
FROM positions LEFT JOIN status_codes USING (status)
WHERE mmsi IS NOT NULL AND status IS NOT NULL GROUP BY ALL
"""


def vessel_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vessel's status history as validity intervals (SCD Type 2)."""
    return statuses.status_spells(log(spark, data_dir))


VESSEL_STATUS_SPELLS_SQL = f"""WITH {REPORTS_SQL},
declared AS (
    SELECT mmsi, instant, min(status) AS status FROM reports
    WHERE mmsi IS NOT NULL AND status IS NOT NULL AND instant IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi ORDER BY instant)
            - row_number() OVER (PARTITION BY mmsi, status ORDER BY instant) AS spell
    FROM declared)
SELECT mmsi, min(instant) AS valid_from,
       lead(valid_from) OVER (PARTITION BY mmsi ORDER BY valid_from) AS valid_to,
       status, count(*) AS n_instants
FROM numbered GROUP BY mmsi, status, spell
"""


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report count, vessel count and mean speed per 1/16-degree grid cell."""
    return traffic.traffic_density_grid(log(spark, data_dir))


TRAFFIC_DENSITY_GRID_SQL = f"""WITH {REPORTS_SQL}
SELECT floor(lon * 16)::INT AS cell_x, floor(lat * 16)::INT AS cell_y, count(*) AS n_reports,
       count(DISTINCT mmsi) AS n_vessels, avg(speed) AS avg_sog
FROM reports WHERE mmsi IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL GROUP BY ALL
"""

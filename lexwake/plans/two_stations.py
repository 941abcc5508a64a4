"""Queries about vessels observed by both stations 8006 and 10003 on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.operators.vessels import two_stations
from lexwake.plans.inputs import REPORTS_SQL, log


def filter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports received by either of the two stations."""
    return two_stations.filter_by_stations(log(spark, data_dir))


FILTER_STATIONS_SQL = "SELECT * FROM positions WHERE station IN ('8006', '10003')"


def stations_per_vessel_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the two stations observed each vessel on each day."""
    return two_stations.stations_per_vessel_day(log(spark, data_dir))


STATIONS_PER_VESSEL_DAY_SQL = f"""WITH {REPORTS_SQL}
SELECT mmsi, date, count(DISTINCT station)::INT AS n_stations FROM reports
WHERE station IN ('8006', '10003') AND timestamp IS NOT NULL AND speedoverground IS NOT NULL
GROUP BY ALL ORDER BY n_stations DESC
"""


def vessel_days_at_both_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel-days observed by both stations."""
    return two_stations.qualifying_vessel_days(log(spark, data_dir))


VESSEL_DAYS_AT_BOTH_STATIONS_SQL = f"""
SELECT mmsi, date FROM ({STATIONS_PER_VESSEL_DAY_SQL}) WHERE n_stations = 2 AND mmsi IS NOT NULL
"""


def reports_of_qualifying_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of every vessel observed by both stations on the same day."""
    return two_stations.reports_of_qualifying_vessels(log(spark, data_dir))


REPORTS_OF_QUALIFYING_VESSELS_SQL = f"""
SELECT * FROM positions SEMI JOIN ({VESSEL_DAYS_AT_BOTH_STATIONS_SQL}) USING (mmsi)
"""


def same_day_sog_at_both_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed from the two stations' reports for each vessel-day observed by both."""
    return two_stations.same_day_sog(log(spark, data_dir))


SAME_DAY_SOG_AT_BOTH_STATIONS_SQL = f"""WITH {REPORTS_SQL}
SELECT mmsi, date, count(*) AS n_reports, avg(speed) AS avg_sog FROM reports
WHERE station IN ('8006', '10003') AND mmsi IS NOT NULL AND date IS NOT NULL AND speed IS NOT NULL
GROUP BY mmsi, date HAVING count(DISTINCT station) = 2
"""

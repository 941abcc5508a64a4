"""Queries about the receiving stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.jobs.log_tables import store_vessel_sketches
from lexwake.operators.vessels import (
    estimates,
    headings,
    reception,
    stations,
    statuses,
    traffic,
)
from lexwake.plans.inputs import REPORTS_SQL, distance_sql, log
from lexwake.scaling.scratch import make_scratch_path

_HEARD_SQL = f"""{REPORTS_SQL},
heard AS (FROM reports WHERE station IS NOT NULL AND mmsi IS NOT NULL)
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, vessels and positions by station and day, with exact subtotals."""
    return traffic.traffic_rollup(log(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""WITH {_HEARD_SQL}
SELECT ['station_day', 'station', 'day', 'total'][grouping(station, date) + 1] AS level,
       station, date, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT longitude || ',' || latitude) AS n_positions
FROM heard WHERE date IS NOT NULL GROUP BY CUBE (station, date) HAVING count(*) > 0
"""


def station_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the main navigational statuses per station."""
    return statuses.station_status_mix(log(spark, data_dir))


STATION_STATUS_MIX_SQL = """
SELECT station, count(*) AS n_reports,
       avg((status = '0')::INT) AS engine, avg((status = '1')::INT) AS anchored,
       avg((status = '5')::INT) AS moored, avg((status = '7')::INT) AS fishing,
       avg((status = '8')::INT) AS sailing, avg((status = '15')::INT) AS undefined,
       avg((status NOT IN ('0', '1', '5', '7', '8', '15'))::INT) AS other
FROM positions WHERE station || mmsi || status IS NOT NULL GROUP BY ALL
"""


def circular_heading_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean circular difference between heading and course per station."""
    return headings.circular_deviation_per_station(log(spark, data_dir))


CIRCULAR_HEADING_DEVIATION_SQL = f"""WITH {REPORTS_SQL}
SELECT station, count(*) AS n_reports, count(angle) AS n_usable, avg(angle) AS avg_deviation
FROM reports WHERE station IS NOT NULL GROUP BY ALL
"""


def station_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vessel-days shared by each pair of stations."""
    return stations.station_pair_overlap(log(spark, data_dir))


STATION_PAIR_OVERLAP_SQL = f"""WITH {_HEARD_SQL},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY station) AS size
    FROM (SELECT DISTINCT station, mmsi, date FROM heard WHERE date IS NOT NULL))
SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_vessel_days,
       count(DISTINCT mmsi) AS n_vessels,
       n_vessel_days / (a.size + b.size - n_vessel_days) AS jaccard_index
FROM seen a JOIN seen b USING (mmsi, date) WHERE a.station < b.station
GROUP BY a.station, b.station, a.size, b.size
"""


def station_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each station's signals that no other station received."""
    return stations.station_redundancy(log(spark, data_dir))


STATION_REDUNDANCY_SQL = f"""WITH {_HEARD_SQL},
signals AS (
    SELECT station, count(*) OVER (PARTITION BY mmsi, instant) AS n_stations
    FROM (SELECT DISTINCT station, mmsi, instant FROM heard WHERE instant IS NOT NULL))
SELECT station, count(*) AS n_signals, count(*) FILTER (n_stations = 1) AS n_sole,
       n_sole / n_signals AS sole_share
FROM signals GROUP BY station
"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reception gaps of more than an hour at each station."""
    return stations.station_outages(log(spark, data_dir))


STATION_OUTAGES_SQL = f"""WITH {REPORTS_SQL}
SELECT station, lag(instant) OVER (PARTITION BY station ORDER BY instant) AS last_heard,
       instant AS next_heard, date_sub('second', last_heard, next_heard) AS gap_seconds
FROM reports WHERE station IS NOT NULL AND instant IS NOT NULL
QUALIFY next_heard > last_heard + INTERVAL 1 HOUR
"""


def station_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vessel handovers from one station to another."""
    return stations.station_handovers(log(spark, data_dir))


STATION_HANDOVERS_SQL = f"""WITH {_HEARD_SQL},
signals AS (
    SELECT mmsi, instant, min(station) AS station
    FROM heard WHERE instant IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT mmsi, lag(station) OVER w AS from_station, station AS to_station
    FROM signals WINDOW w AS (PARTITION BY mmsi ORDER BY instant)
    QUALIFY instant <= lag(instant) OVER w + INTERVAL 30 MINUTE)
SELECT from_station, to_station, count(*) AS n_handovers, count(DISTINCT mmsi) AS n_vessels
FROM steps WHERE from_station <> to_station GROUP BY ALL
"""


def approx_positions_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct position count per station and day."""
    return estimates.approx_positions_per_station_day(log(spark, data_dir))


def approx_weekly_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per station over a rolling week from stored daily sketches."""
    sketches = store_vessel_sketches(
        log(spark, data_dir), make_scratch_path(spark, "vessel-sketches")
    )
    return estimates.estimate_rolling_vessel_counts(sketches)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of speed per station and status."""
    return estimates.approx_speed_quantiles(log(spark, data_dir))


def approx_station_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vessel-days shared by each station pair, using one sketch per station."""
    return estimates.approx_station_overlap(log(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's coverage centre and its reception range per compass sector."""
    return reception.station_coverage(log(spark, data_dir))


STATION_COVERAGE_SQL = f"""WITH {REPORTS_SQL},
places AS (
    SELECT *, median(lon) OVER w AS centre_longitude, median(lat) OVER w AS centre_latitude
    FROM (SELECT DISTINCT station, lon, lat FROM reports
          WHERE station IS NOT NULL AND lon + lat IS NOT NULL)
    WINDOW w AS (PARTITION BY station)),
measured AS (
    SELECT *, radians(lon - centre_longitude) AS east, radians(centre_latitude) AS a,
           radians(lat) AS b,
           atan2(sin(east) * cos(b), cos(a) * sin(b) - sin(a) * cos(b) * cos(east)) AS bearing,
           {distance_sql("centre_longitude", "centre_latitude", "lon", "lat")} AS km
    FROM places)
SELECT station,
       {reception.COMPASS_POINTS}[floor(degrees(bearing) / 45 + 8.5)::INT % 8 + 1] AS sector,
       centre_longitude, centre_latitude, count(*) AS n_positions,
       list(km ORDER BY km)[(95 * count(*) + 99) // 100] AS reach_km
FROM measured GROUP BY ALL
"""

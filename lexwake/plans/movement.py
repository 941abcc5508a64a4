"""Queries about vessel movements and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.operators.vessels import (
    encounters,
    reception,
    sea_graph,
    simplification,
    stops,
    tracks,
)
from lexwake.plans.inputs import LEGS_SQL, REPORTS_SQL, distance_sql, log


def vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each vessel's fixes into continuous tracks with time ranges and distances."""
    return tracks.vessel_tracks(log(spark, data_dir))


VESSEL_TRACKS_SQL = f"""WITH {LEGS_SQL},
numbered AS (
    SELECT *, (seconds <= 1800 AND km / (seconds / 3600) <= 120) IS TRUE AS joined,
           count(*) FILTER (NOT joined) OVER (PARTITION BY mmsi ORDER BY instant) AS track
    FROM legs)
SELECT mmsi, min(instant) AS start_time, max(instant) AS end_time, count(*) AS n_fixes,
       sum(if(joined, km, 0)) AS distance_km
FROM numbered GROUP BY mmsi, track
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs between consecutive fixes that imply an implausible speed."""
    return tracks.position_jumps(log(spark, data_dir))


POSITION_JUMPS_SQL = f"""WITH {LEGS_SQL}
SELECT mmsi, from_time, instant AS to_time, km AS distance_km, km / (seconds / 3600) AS speed_kmh
FROM legs WHERE km > 1 AND speed_kmh > 120
"""


def track_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vessel positions at 10-minute intervals."""
    return tracks.resample_tracks(log(spark, data_dir))


TRACK_RESAMPLING_SQL = f"""WITH {LEGS_SQL},
marks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTE, from_time) + INTERVAL 10 MINUTE,
                           instant, INTERVAL 10 MINUTE)) AS mark_time
    FROM legs WHERE seconds <= 1800)
SELECT mmsi, mark_time, from_lon + (lon - from_lon) * progress AS longitude,
       from_lat + (lat - from_lat) * progress AS latitude, true AS interpolated
FROM (SELECT *, epoch(mark_time - from_time) / seconds AS progress FROM marks)
UNION ALL
SELECT mmsi, instant, lon, lat, false FROM fixes
WHERE instant = time_bucket(INTERVAL 10 MINUTE, instant)
"""


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each vessel's daily track to the fixes needed to preserve its shape."""
    return simplification.simplify_tracks(log(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when vessels were stationary for at least 20 minutes."""
    return stops.vessel_stops(log(spark, data_dir))


VESSEL_STOPS_SQL = f"""WITH {REPORTS_SQL},
samples AS (
    SELECT mmsi, instant, speed, lon, lat FROM reports
    WHERE mmsi IS NOT NULL AND instant IS NOT NULL AND speed + lon + lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, instant ORDER BY speed, lon, lat) = 1),
flagged AS (
    SELECT *,
           lag(speed) OVER w < 1 AND instant <= lag(instant) OVER w + INTERVAL 30 MINUTE AS joined
    FROM samples WINDOW w AS (PARTITION BY mmsi ORDER BY instant)),
numbered AS (
    SELECT *, count(*) FILTER (joined IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY instant) AS run
    FROM flagged WHERE speed < 1)
SELECT mmsi, min(instant) AS start_time, max(instant) AS end_time, count(*) AS n_samples,
       arg_min(lon, instant) AS longitude, arg_min(lat, instant) AS latitude
FROM numbered GROUP BY mmsi, run HAVING end_time >= start_time + INTERVAL 20 MINUTE
"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips between stops by origin and destination cell, with their mean duration."""
    return stops.origin_destination_flows(stops.vessel_stops(log(spark, data_dir)))


ORIGIN_DESTINATION_FLOWS_SQL = f"""WITH
passages AS (
    SELECT mmsi, floor(lag(longitude) OVER w * 16)::INT AS from_x,
           floor(lag(latitude) OVER w * 16)::INT AS from_y,
           floor(longitude * 16)::INT AS to_x, floor(latitude * 16)::INT AS to_y,
           epoch(start_time - lag(end_time) OVER w) / 3600 AS hours
    FROM ({VESSEL_STOPS_SQL}) WINDOW w AS (PARTITION BY mmsi ORDER BY start_time))
SELECT from_x, from_y, to_x, to_y, count(*) AS n_passages, count(DISTINCT mmsi) AS n_vessels,
       avg(hours) AS avg_hours
FROM passages WHERE from_x <> to_x OR from_y <> to_y GROUP BY ALL
"""


def harbour_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrivals, vessel-hours and peak occupancy for each grid cell with stops."""
    return stops.harbour_occupancy(stops.vessel_stops(log(spark, data_dir)))


HARBOUR_OCCUPANCY_SQL = f"""WITH
days AS (
    SELECT *, unnest(range(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) AS midnight
    FROM ({VESSEL_STOPS_SQL})),
stays AS (
    SELECT floor(longitude * 16)::INT AS cell_x, floor(latitude * 16)::INT AS cell_y,
           midnight::DATE AS date, start_time, greatest(start_time, midnight) AS since,
           least(end_time, midnight + INTERVAL 1 DAY) AS until
    FROM days),
counted AS (
    SELECT *, (SELECT count(*) FROM stays other
               WHERE other.cell_x = own.cell_x AND other.cell_y = own.cell_y
                 AND other.since <= own.since AND own.since < other.until) AS present
    FROM stays own)
SELECT cell_x, cell_y, date, count(*) FILTER (since = start_time) AS n_arrivals,
       sum(epoch(until - since)) / 3600 AS vessel_hours, max(present) AS peak_vessels,
       first(since ORDER BY present DESC, since) AS peak_time
FROM counted GROUP BY ALL
"""


def vessel_dark_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps in which a vessel moved, checking coverage against nearby vessels."""
    return reception.dark_periods(log(spark, data_dir))


VESSEL_DARK_PERIODS_SQL = f"""WITH {LEGS_SQL},
dark AS (
    SELECT *, floor(epoch(from_time) / 600) + 1 AS first_slot,
           floor(epoch(instant) / 600) - 1 AS last_slot
    FROM legs WHERE seconds > 1800 AND km > 1 AND km / (seconds / 3600) <= 120)
SELECT dark.mmsi, from_time AS last_seen, dark.instant AS next_seen, km AS distance_km,
       (last_slot - first_slot + 1)::BIGINT AS n_slots, count(DISTINCT slot) AS n_covered,
       2 * n_covered > n_slots AS suspect
FROM dark LEFT JOIN (SELECT *, floor(epoch(instant) / 600) AS slot FROM fixes) other
  ON floor(other.lon * 4) = floor(from_lon * 4) AND floor(other.lat * 4) = floor(from_lat * 4)
 AND other.mmsi <> dark.mmsi AND slot BETWEEN first_slot AND last_slot
GROUP BY 1, 2, 3, 4, 5
"""


def vessel_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vessels that were within 500 metres of each other in the same minute."""
    return encounters.vessel_encounters(log(spark, data_dir))


VESSEL_ENCOUNTERS_SQL = f"""WITH {REPORTS_SQL},
places AS (
    SELECT mmsi, date_trunc('minute', instant) AS minute, arg_min(lon, instant) AS lon,
           arg_min(lat, instant) AS lat
    FROM fixes GROUP BY ALL),
pairs AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, minute::DATE AS date,
           {distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS km
    FROM places a JOIN places b USING (minute) WHERE a.mmsi < b.mmsi)
SELECT mmsi_a, mmsi_b, date, count(*) AS n_minutes, min(km) AS min_distance_km
FROM pairs WHERE km <= 0.5 GROUP BY ALL
"""


def anchorage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent cells with anchored or moored vessels into harbours and anchorages."""
    return stops.anchorage_clusters(log(spark, data_dir))


ANCHORAGE_CLUSTERS_SQL = f"""WITH RECURSIVE {REPORTS_SQL},
busy AS (
    SELECT floor(lon * 128)::INT AS cell_x, floor(lat * 128)::INT AS cell_y,
           count(DISTINCT mmsi) AS n_vessels
    FROM reports WHERE status IN ('1', '5') AND lon IS NOT NULL AND lat IS NOT NULL
    GROUP BY 1, 2 HAVING n_vessels >= 2),
reach AS (
    SELECT *, cell_x AS x, cell_y AS y FROM busy
    UNION
    SELECT reach.cell_x, reach.cell_y, reach.n_vessels, busy.cell_x, busy.cell_y
    FROM reach JOIN busy ON abs(busy.cell_x - x) <= 1 AND abs(busy.cell_y - y) <= 1)
SELECT cell_x, cell_y, n_vessels, min(x) AS patch_x, first(y ORDER BY x, y) AS patch_y,
       count(*) AS patch_cells
FROM reach GROUP BY ALL
"""


def sea_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each grid cell in the vessel movement graph."""
    return sea_graph.sea_cell_rank(log(spark, data_dir))


def sea_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest sailing distance from the busiest cell to every other cell."""
    return sea_graph.sea_route_distances(log(spark, data_dir))

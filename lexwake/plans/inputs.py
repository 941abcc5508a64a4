"""Parsed query inputs, defined both as DataFrames and as DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.sources import corpus
from lexwake.sources.log import LOG_COLUMNS
from lexwake.sources.tables import load_table


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position log."""
    return load_table(spark, data_dir, "positions")


class Corpus:
    """The corpus tables in a data directory, each parsed on access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def _lines(self, table_name: str) -> DataFrame:
        return load_table(self._spark, self._data_dir, table_name)

    @property
    def categories(self) -> DataFrame:
        """Document category labels as ``(category, doc_id)``."""
        return corpus.parse_doc_categories(self._lines("category_lines"))

    @property
    def terms(self) -> DataFrame:
        """Document terms as ``(term_id, doc_id)``."""
        return corpus.parse_doc_terms(self._lines("vector_lines"))

    @property
    def weighted_terms(self) -> DataFrame:
        """Weighted document terms as ``(term_id, doc_id, weight)``."""
        return corpus.parse_weighted_doc_terms(self._lines("vector_lines"))

    @property
    def vectors(self) -> DataFrame:
        """Document term vectors as ``(doc_id, terms)``."""
        return corpus.parse_doc_vectors(self._lines("vector_lines"))

    @property
    def stems(self) -> DataFrame:
        """Term-to-stem lookup table as ``(term_id, stem)``."""
        return corpus.parse_term_stems(self._lines("stem_lines"))


def _tokens_sql(table_name: str) -> str:
    return rf"(SELECT regexp_extract_all(line, '[^\s\v]+') AS t FROM {table_name}) WHERE len(t) > 1"


# CTEs for the parsed corpus. doc_categories, doc_terms and term_stems retain duplicates, while
# labels and postings are deduplicated. Pair counts and scores are computed for both variants.
CORPUS_SQL = f"""
doc_categories AS (SELECT t[1] AS category, t[2] AS doc_id FROM {_tokens_sql("category_lines")}),
term_stems AS (SELECT t[2] AS term_id, t[1] AS stem FROM {_tokens_sql("stem_lines")}),
entries AS (SELECT t[1] AS doc_id, unnest(t[2:]) AS entry FROM {_tokens_sql("vector_lines")}),
doc_terms AS (SELECT split_part(entry, ':', 1) AS term_id, doc_id FROM entries),
labels AS (SELECT DISTINCT * FROM doc_categories),
postings AS (SELECT DISTINCT * FROM doc_terms),
term_totals AS (SELECT term_id, count(*) AS n_t FROM doc_terms GROUP BY ALL),
category_totals AS (SELECT category, count(*) AS n_c FROM doc_categories GROUP BY ALL),
cooccurrence AS (
    SELECT term_id, category, count(*) AS n_tc
    FROM doc_terms JOIN doc_categories USING (doc_id) GROUP BY ALL),
pair_scores AS (
    SELECT term_id, category, n_t, n_c, n_tc,
           coalesce(n_tc / nullif(n_t + n_c - n_tc, 0), 0) AS jaccard_index
    FROM cooccurrence JOIN term_totals USING (term_id) JOIN category_totals USING (category)),
set_scores AS (
    SELECT term_id, category, n_tc / (n_t + n_c - n_tc) AS jaccard_index
    FROM (SELECT term_id, category, count(*) AS n_tc
          FROM postings JOIN labels USING (doc_id) GROUP BY ALL)
    JOIN (SELECT term_id, count(*) AS n_t FROM postings GROUP BY ALL) USING (term_id)
    JOIN (SELECT category, count(*) AS n_c FROM labels GROUP BY ALL) USING (category))
"""

LOG_COLUMNS_SQL = ", ".join(LOG_COLUMNS)

WRITTEN_DAY_SQL = r"TRY_CAST(regexp_extract(trim(timestamp), '^(\d{4}-\d\d-\d\d)([ T]|$)', 1) AS DATE)"

# CTEs for typed reports (invalid values become null) and deduplicated position fixes.
REPORTS_SQL = rf"""
parsed AS (
    SELECT *, TRY_CAST(longitude AS DOUBLE) AS x, TRY_CAST(latitude AS DOUBLE) AS y,
           TRY_CAST(speedoverground AS DOUBLE) AS v, TRY_CAST(heading AS DOUBLE) AS h,
           TRY_CAST(courseoverground AS DOUBLE) AS c,
           regexp_extract(trim(timestamp),
               '^(\d{{4}}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)'
               || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$', ['clock', 'sign', 'hh', 'mm']) AS iso
    FROM positions),
reports AS (
    SELECT {LOG_COLUMNS_SQL}, {WRITTEN_DAY_SQL} AS date,
           TRY_CAST(iso.clock AS TIMESTAMP) - to_minutes(if(iso.sign = '-', -1, 1)
               * (60 * ('0' || iso.hh)::INT + ('0' || iso.mm)::INT)) AS instant,
           concat_ws(',', longitude, latitude) AS tracked_position,
           if(x BETWEEN -180 AND 180, x, NULL) AS lon, if(y BETWEEN -90 AND 90, y, NULL) AS lat,
           if(v >= 0 AND v < 102.3, v, NULL) AS speed,
           if(h >= 0 AND h < 360 AND c >= 0 AND c < 360,
              least(abs(h - c), 360 - abs(h - c)), NULL) AS angle,
           abs(TRY_CAST(heading AS FLOAT) - TRY_CAST(courseoverground AS FLOAT)) AS deviation
    FROM parsed),
fixes AS (
    SELECT mmsi, instant, lon, lat FROM reports
    WHERE mmsi IS NOT NULL AND instant IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mmsi, instant ORDER BY lon, lat) = 1)
"""


def distance_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build SQL for the great-circle distance in km between points given as SQL expressions."""
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({lat_b} - {lat_a}) / 2) ^ 2
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * sin(radians({lon_b} - {lon_a}) / 2) ^ 2)))"""


# Each fix with the time and distance from the previous one; seconds is null for a vessel's first.
LEGS_SQL = f"""{REPORTS_SQL},
legs AS (
    SELECT *, (epoch_us(instant) - epoch_us(from_time)) / 1e6 AS seconds,
           {distance_sql("from_lon", "from_lat", "lon", "lat")} AS km
    FROM (SELECT *, lag(instant) OVER w AS from_time, lag(lon) OVER w AS from_lon,
                 lag(lat) OVER w AS from_lat
          FROM fixes WINDOW w AS (PARTITION BY mmsi ORDER BY instant)))
"""

_BOUND_COLUMNS_SQL = ",\n           ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in LOG_COLUMNS
)

# CTEs for reports from all deliveries (delivered) and the latest per file name (standing).
DELIVERED_SQL = rf"""
file_lines AS (
    SELECT delivery_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT delivery_id, regexp_split_to_array(content, '\r?\n') AS lines FROM log_files)),
file_fields AS (
    SELECT delivery_id, line_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM file_lines WHERE regexp_matches(line, '\S')),
delivered AS (
    SELECT delivery_id,
           {_BOUND_COLUMNS_SQL}
    FROM (SELECT delivery_id, min(line_no) AS header_no,
                 [lower(name) FOR name IN arg_min(fields, line_no)] AS header
          FROM file_fields GROUP BY delivery_id)
    JOIN file_fields USING (delivery_id) WHERE line_no > header_no),
standing AS (
    SELECT * FROM delivered WHERE delivery_id IN (
        SELECT first(delivery_id ORDER BY delivered_at DESC, delivery_id DESC)
        FROM log_files GROUP BY file_name))
"""

"""Small synthetic test datasets, including intentionally malformed rows."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexwake.sources.corpus import LINES_SCHEMA
from lexwake.sources.deliveries import DELIVERIES_SCHEMA
from lexwake.sources.log import LOG_COLUMNS, LOG_SCHEMA
from lexwake.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 9)
CSV_HEADER = ",".join(LOG_COLUMNS)


def make_timestamp(minutes: float) -> datetime:
    """Return ``START_TIME`` offset by ``minutes``."""
    return START_TIME + timedelta(minutes=minutes)


def report(minutes: float = 0, **values: object) -> tuple:
    """Build a valid position report at the given time offset, with optional column overrides."""
    row = {
        "timestamp": make_timestamp(minutes),
        "station": "8006",
        "mmsi": "111111111",
        "longitude": 1.0,
        "latitude": -37.0,
        "speedoverground": 10.0,
        "courseoverground": 90.0,
        "heading": 90,
        "status": "0",
    }
    assert set(values) <= set(row)
    return tuple(
        None if value is None else str(value) for value in (row | values).values()
    )


def format_reports_csv(reports: Iterable[tuple]) -> str:
    """Format reports as CSV text with the standard header."""
    return (
        "\n".join(
            [CSV_HEADER, *(",".join(value or "" for value in row) for row in reports)]
        )
        + "\n"
    )


def make_delivery(
    delivery_id: int, file_name: str, minutes: float, *reports: tuple
) -> tuple:
    """Build a delivery row containing the given reports as CSV."""
    return delivery_id, file_name, make_timestamp(minutes), format_reports_csv(reports)


def _create_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, treating naive timestamps as UTC."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _create_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def create_log_df(spark: SparkSession, reports: Iterable[tuple]) -> DataFrame:
    return create_df(spark, reports, LOG_SCHEMA)


def create_deliveries_df(spark: SparkSession, deliveries: Iterable[tuple]) -> DataFrame:
    return create_df(spark, deliveries, DELIVERIES_SCHEMA)


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_df(spark, [("file", line) for line in lines], LINES_SCHEMA)


def generate_random_documents(
    seed: int, n_docs: int, n_terms: int
) -> dict[str, set[str]]:
    """Generate documents with skewed lengths and correlated terms, plus one with every base term."""
    rng = random.Random(seed)
    vocabulary = [str(term) for term in range(n_terms)]
    weights = [1 / (rank + 2) for rank in range(n_terms)]
    documents = {"everything": set(vocabulary)}
    for doc in range(n_docs):
        terms = set(rng.choices(vocabulary, weights, k=int(2 * rng.paretovariate(1.2))))
        documents[f"d{doc}"] = terms | {
            f"{term}x" for term in sorted(terms) if rng.random() < 0.45
        }
    return documents


def create_postings_df(
    spark: SparkSession, documents: Mapping[str, Iterable[str]]
) -> DataFrame:
    rows = [(term, doc) for doc, terms in documents.items() for term in terms]
    return create_df(spark, rows, "term_id string, doc_id string")


def create_labels_df(
    spark: SparkSession, labels: Mapping[str, Iterable[str]]
) -> DataFrame:
    return create_postings_df(spark, labels).withColumnRenamed("term_id", "category")


def _make_edge_case_reports() -> list[tuple]:
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-03-09T23:30:00-03:30",
        "2024-03-10T03:00:00Z",
        "2024-03-10T05:00:00+0200",
        " 2024-03-10 03:10:00 ",
        "2024-03-10 03:10:00.250",
        "2024-03-10 03:20",
        "2024-03-10T05:21+02:00",
        "2024-03-10",
        "2024-03-10 25:00:00",
        "2024-3-9 1:2:3",
        "2024",
        "2023-02-29 10:00:00",
        "1969-12-31 23:55:00",
        "1970-01-01 00:05:00",
        "now",
    ]
    rows = [
        report(timestamp=t, station=s) for t in timestamps for s in ("8006", "10003")
    ]
    rows += [report(5, **{name: None}) for name in LOG_COLUMNS] + [
        (None,) * len(LOG_COLUMNS)
    ] * 2
    numeric_edge_cases = [
        "NaN",
        "Infinity",
        "-0.0",
        "1e1",
        " 7 ",
        "1,5",
        "360",
        "511",
        "102.3",
        "-180",
        "91",
    ]
    rows += [
        report(10 + index, mmsi="222222220", station="08006", **{name: text})
        for index, text in enumerate(numeric_edge_cases)
        for name in LOG_COLUMNS[3:]
    ]
    non_ascii = ["é", "\U0001f6a2", "\uff5e"]
    rows += [report(1, station="8006 ", mmsi=text, status=text) for text in non_ascii]
    # Nearby positions on opposite sides of the antimeridian and of the pole.
    coordinates = [(179.9990, 10), (-179.9990, 10), (0, 89.999), (180, 89.999)]
    rows += [
        report(mmsi=f"far{i}", longitude=x, latitude=y)
        for i, (x, y) in enumerate(coordinates)
    ]
    # A vessel that is stationary for two days, and a duplicated report making up a fifth of the log.
    rows += [
        report(30 * i, mmsi="333333335", speedoverground=0.1, status="5")
        for i in range(97)
    ]
    return rows + [report(7, mmsi="119000417")] * 1000


def _make_edge_case_deliveries() -> list[tuple]:
    quoted_csv = 'Status,remark,"MMSI",timestamp\r\n\r\n"5","a, ""b""",77\r\n"",,"7""7", x ,surplus'
    return [
        (9001, "empty.csv", make_timestamp(0), ""),
        (9002, "header.csv", make_timestamp(0), CSV_HEADER),
        (9003, "quoted.csv", make_timestamp(0), quoted_csv),
        (
            9004,
            "blank-first.csv",
            make_timestamp(0),
            "\n\n" + format_reports_csv([report(1)]) + format_reports_csv([report(2)]),
        ),
        make_delivery(
            9006, "tie.csv", 1, report(3, longitude=2), report(7, mmsi="119000417")
        ),
        make_delivery(9005, "tie.csv", 1, report(4, longitude=3)),
        make_delivery(9007, "corrected.csv", 0, report(50_000), report(3, longitude=2)),
        make_delivery(9008, "corrected.csv", 90_000, report(3, longitude=2)),
        make_delivery(
            9009, "long.csv", 2, *(report(i, longitude=i / 1e4) for i in range(2500))
        ),
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return malformed and edge-case rows, keyed by table name."""
    wide_doc_labels = [f"W{i} wide 1" for i in range(30)]
    lines = {
        "category_lines": [
            "",
            " \t",
            "lonely",
            "\tA\t\t7 ",
            "a 07 0 x",
            "B no-terms",
            "W3 wide",
        ]
        + wide_doc_labels
        + ["A 7 1"] * 150,
        "vector_lines": [
            "",
            "8",
            " 7  a:1 a:2 :0.5 b c:x d:-1 e:1e-3 f:inf g:1:2\t",
            "07 a:0",
        ]
        + [f"wide a:0.{i} w{i % 3}:1" for i in range(1, 50)],
        "stem_lines": [
            "",
            "lonely",
            "semi;colon a",
            "no\u00a0break a 1",
            "x>;<y b",
            "x>;<y c",
        ],
    }
    tables = {name: [("odd", line) for line in rows] for name, rows in lines.items()}
    return tables | {
        "positions": _make_edge_case_reports(),
        "log_files": _make_edge_case_deliveries(),
    }


def write_tables(
    output_dir: Path,
    source_dir: Path,
    extra_rows: Mapping[str, list[tuple]],
    keep_rows: bool,
) -> str:
    """Copy the source tables (schemas only, unless ``keep_rows``) and append ``extra_rows``."""
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        parts = [
            table if keep_rows else table[:0],
            _create_arrow_table(extra_rows.get(name, []), table.schema),
        ]
        pq.write_table(pa.concat_tables(parts), output_dir / f"{name}.parquet")
    return str(output_dir)

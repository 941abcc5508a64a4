import csv
import io
import math
import os
import random
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from lexwake.sources import deliveries, sinks
from lexwake.sources.log import LOG_COLUMNS, MissingColumnsError, read_log
from tests.compare import assert_rows
from tests.samples import (
    make_timestamp,
    format_reports_csv,
    create_deliveries_df,
    create_df,
    report,
)


def read_output_lines(output_dir):
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_read_log_resolves_columns_by_name_ignoring_case(spark, tmp_path):
    (tmp_path / "log.csv").write_text('STATUS,note,Mmsi\n05,"a, b",007 \n,x,""\n1\n')
    log_df = read_log(spark, str(tmp_path), ["mmsi", "status"])
    assert_rows(log_df, [("007 ", "05"), (None, None), (None, "1")])


def test_read_log_rejects_missing_required_columns(spark, tmp_path):
    (tmp_path / "log.csv").write_text("mmsi,status\n1,2\n")
    with pytest.raises(MissingColumnsError, match="station"):
        read_log(spark, str(tmp_path))


def test_read_log_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("mmsi,status\n1,2\n")
    (tmp_path / "b.csv").write_text("status,mmsi\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_log(spark, str(tmp_path), ["mmsi", "status"]).collect()


def test_parse_deliveries_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    values = ["", " ", "7", "a,b", '"', 'say "hi", twice', ",", "é\\", " x "]
    files, expected = [], []
    for delivery_id in range(30):
        columns = rng.sample([*LOG_COLUMNS, "remark"], rng.randint(2, 10))
        n_rows = 2 * deliveries.CHUNK_LINES if delivery_id == 0 else rng.randint(0, 5)
        rows = [
            rng.choices(values, k=rng.randint(2, len(columns) + 1))
            for _ in range(n_rows)
        ]
        buffer = io.StringIO()
        csv_options = {
            "lineterminator": rng.choice(["\n", "\r\n", "\n\n"]),
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        }
        csv.writer(buffer, **csv_options).writerows(
            [[name.title() for name in columns], *rows]
        )
        files.append((delivery_id, "f.csv", make_timestamp(0), buffer.getvalue()))
        for row in rows:
            record = dict(zip(columns, row))
            expected.append(
                (delivery_id, *(record.get(name) or None for name in LOG_COLUMNS))
            )
    assert_rows(
        deliveries.parse_deliveries(create_deliveries_df(spark, files)), expected
    )


def test_read_deliveries_loads_files_from_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeff" + format_reports_csv([report()]))
    os.utime(tmp_path / "a.csv", (86400, 86400))
    deliveries_df = deliveries.read_deliveries(spark, str(tmp_path))
    expected = (f"file:{tmp_path}/a.csv", datetime(1970, 1, 2))
    assert_rows(deliveries_df.select("file_name", "delivered_at"), [expected])
    assert_rows(
        deliveries.parse_deliveries(deliveries_df).drop("delivery_id"), [report()]
    )


def test_write_score_lines_formats_rows_and_rejects_existing_path(spark, tmp_path):
    rows = [("A", "x;y", 0.0001), ("<B>", "a>;<b>", 0.5), ("C", "é", -6.0)]
    scores_df = create_df(
        spark, rows, "category string, stem string, jaccard_index double"
    )
    assert_rows(sinks.write_score_lines(scores_df, str(tmp_path / "out")), rows)
    expected_lines = ["<<B>>;<a>;<b>>;<0.5>", "<A>;<x;y>;<1.0E-4>", "<C>;<é>;<-6.0>"]
    assert read_output_lines(tmp_path / "out") == expected_lines
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_score_lines(scores_df, str(tmp_path / "out"))


def test_write_csv_overwrites_previous_output_and_round_trips(spark, tmp_path):
    path = str(tmp_path / "out")
    schema = "id string, day date, value double"
    sinks.write_csv(create_df(spark, [("old", date(2024, 1, 2), 1.0)], schema), path)
    assert read_output_lines(tmp_path / "out") == ["old,2024-01-02,1.0"]
    rows = [
        (" 8006 ", None, math.nan),
        ('#a,"b"\\', None, None),
        ("two\nlines", None, 0.1),
    ]
    assert_rows(sinks.write_csv(create_df(spark, rows, schema), path), rows)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("precious")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError, match="not an earlier result"):
            sinks.write_csv(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "precious"

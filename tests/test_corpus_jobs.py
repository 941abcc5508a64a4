"""End-to-end tests for the corpus jobs, using a synthetic corpus small enough to score by hand."""

import pytest

from lexwake import cli
from lexwake.jobs import corpus as jobs
from lexwake.sources.sinks import read_score_lines
from tests.compare import assert_rows

INPUT_FILES = {
    "labels.txt": "A 1 1\nA 2 1\n B 2 0\nB\t3\t1 \n\nA 4\nC 6 1\nstray\n",
    "first.dat": "1  10:0.5 20:0.1\r\n2  10:0.2 30:0.7 \r\n",
    "second.dat": "3  30:0 40:0.9\n\n5  10\n6",
    "stems.txt": "alpha 10 1.1\nbeta 20\ngämma 30 3.3\nunused 50 4.4\n",
}

# Document 4 has no terms and document 5 no category, but both count in a Jaccard union. Term 40 has no stem.
EXPECTED_SCORES = [
    ("A", "alpha", 2 / 4),
    ("A", "beta", 1 / 3),
    ("A", "gämma", 1 / 4),
    ("B", "alpha", 1 / 4),
    ("B", "gämma", 2 / 2),
]


@pytest.fixture
def inputs(tmp_path):
    for name, text in INPUT_FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return [str(tmp_path / name) for name in ("labels.txt", "*.dat", "stems.txt")]


def test_scoring_writes_scores_and_logs_malformed_lines(
    spark, inputs, tmp_path, caplog
):
    assert cli.main(["score-corpus", *inputs, str(tmp_path / "out")], spark) == 0
    assert_rows(read_score_lines(spark, str(tmp_path / "out")), EXPECTED_SCORES)
    assert "1 one-token line(s), such as 'stray'" in caplog.text


def test_strict_scoring_fails_before_writing_output(spark, inputs, tmp_path):
    with pytest.raises(jobs.MalformedLinesError, match="labels.txt"):
        jobs.score_corpus(spark, *inputs, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_existing_output_directory_is_not_overwritten(spark, inputs, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "earlier").write_text("result")
    assert cli.main(["score-corpus", *inputs, str(tmp_path / "out")], spark) == 1
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["earlier"]


def test_ingest_quarantines_malformed_lines_with_source_path(spark, inputs, tmp_path):
    assignments_df = jobs.ingest_assignments(
        spark, inputs[0], f"{tmp_path}/table", f"{tmp_path}/rejects"
    )
    assert_rows(assignments_df, zip("AABBAC", "122346"))
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert_rows(rejects_df, [(f"file:{inputs[0]}", "stray")])


def test_ingest_vectors_and_dictionary(spark, inputs, tmp_path):
    occurrences_df = jobs.ingest_vectors(spark, inputs[1], f"{tmp_path}/terms")
    assert_rows(occurrences_df, zip("10 20 10 30 30 40 10".split(), "1122335"))
    stems_df = jobs.ingest_dictionary(
        spark, inputs[2], f"{tmp_path}/t", f"{tmp_path}/r", strict=True
    )
    assert_rows(
        stems_df, [("10", "alpha"), ("20", "beta"), ("30", "gämma"), ("50", "unused")]
    )

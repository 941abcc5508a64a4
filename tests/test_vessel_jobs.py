"""End-to-end tests for the log jobs, using a synthetic log small enough to verify by hand."""

from datetime import date

import pytest

from lexwake import cli
from lexwake.jobs import log_tables
from lexwake.jobs.vessel_report import answer_question, vessel_report
from lexwake.sources.log import MissingColumnsError
from tests.compare import assert_rows
from tests.costs import stage_costs
from tests.samples import CSV_HEADER, make_timestamp, create_df, create_log_df, report

LOG_CSV = f"""{CSV_HEADER}
2024-01-01 08:00:00,8006,111,25.1,37.1,10,350,10,0
2024-01-01 09:00:00,8006,111,25.1,37.1,12,90,100,0
2024-01-01 10:00:00,10003,111,25.10,37.1,14,100,511,0
2024-01-02 08:00:00,9000,111,25.3,37.3,4,20,20,5
2024-01-01 08:00:00,8006,222,26.0,38.0,5,10,40,5
2024-01-02 08:00:00,10003,222,26.0,38.0,7,10,abc,5
2024-01-01 11:00:00,8006,333,,,3,0,20,1
2024-01-01 12:00:00,10003,333,24.0,36.0,,50,41,0
2024-01-01 13:00:00,8006,,27.0,39.0,9,10,10,15
junk,9000,444,23.0,35.0,1,,5,1
2024-01-02 09:00:00,,444,23.5,35.0,2,0,90,7
"""

EXPECTED_OUTPUTS = {
    "Q1": ["10003,2024-01-01,2", "10003,2024-01-02,1", "8006,2024-01-01,3"]
    + ["9000,,1", "9000,2024-01-02,1"],
    "Q2": ["111,3"],
    "Q3": ["111,10.0"],
    "Q4": ["10003,210.0", "8006,80.0", "9000,0.0"],
    "Q5": ["0,4", "1,2", "5,3"],
}


@pytest.fixture
def log_path(tmp_path):
    (tmp_path / "log.csv").write_text(LOG_CSV)
    return str(tmp_path / "log.csv")


def read_csv_outputs(output_dir):
    return {
        folder.name: sorted(
            "".join(part.read_text() for part in folder.glob("*.csv")).split()
        )
        for folder in output_dir.iterdir()
    }


def test_report_writes_all_five_outputs_and_overwrites_on_rerun(
    spark, log_path, tmp_path
):
    output_dir = tmp_path / "out"
    report_df = vessel_report(spark, log_path, str(output_dir))
    assert read_csv_outputs(output_dir) == EXPECTED_OUTPUTS
    expected_vessel_rows = [("Q2", "111", None, 3.0), ("Q3", "111", None, 10.0)]
    assert_rows(report_df.filter("subject = '111'"), expected_vessel_rows)

    (output_dir / "Q4" / "_temporary").mkdir()
    cli.main(
        ["report-vessels", log_path, str(output_dir), "--stations", "8006", "9000"],
        spark,
    )
    assert read_csv_outputs(output_dir) == EXPECTED_OUTPUTS | {"Q3": []}


def test_missing_columns_fail_report_but_not_unaffected_questions(spark, tmp_path):
    (tmp_path / "log.csv").write_text("status,mmsi\n9,1\n10,1\n8,1\n7,1\n")
    with pytest.raises(MissingColumnsError):
        vessel_report(spark, f"{tmp_path}/log.csv", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
    tied_statuses_df = answer_question(
        spark, "Q5", f"{tmp_path}/log.csv", f"{tmp_path}/out"
    )
    assert_rows(tied_statuses_df, [("10", 1), ("7", 1), ("8", 1)])


def test_validation_casts_valid_reports_and_overwrites_both_tables_on_rerun(
    spark, tmp_path
):
    codes_df = create_df(spark, [("0", "under way")], "status string, meaning string")
    paths = f"{tmp_path}/valid", f"{tmp_path}/quarantine"
    log_tables.validate_log(
        create_log_df(spark, [report(9999), report(station=None)]), codes_df, *paths
    )

    valid = report(timestamp="2024-03-10T01:00:00+02:00", heading=511, status=None)
    invalid = report(longitude="1,5", status="05")
    summary_df = log_tables.validate_log(
        create_log_df(spark, [valid, invalid, invalid]), codes_df, *paths
    )
    assert_rows(summary_df, [("8006", "valid", 1), ("8006", "longitude", 2)])
    typed_row = (
        make_timestamp(23 * 60),
        "8006",
        "111111111",
        1.0,
        -37.0,
        10.0,
        90.0,
        511.0,
        None,
    )
    assert_rows(spark.read.parquet(paths[0]), [(*typed_row, date(2024, 3, 9))])
    assert_rows(spark.read.parquet(paths[1]), [(*invalid, "longitude")] * 2)


def test_validation_processes_at_most_one_input_split_per_task(
    spark, large_log, configured, tmp_path
):
    codes_df = create_df(spark, [("0", "under way")], "status string, meaning string")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}), stage_costs(
        spark
    ) as stages:
        summary_df = log_tables.validate_log(
            large_log, codes_df, f"{tmp_path}/a", f"{tmp_path}/b"
        )
    assert_rows(summary_df, [("8006", "valid", 1200)])
    assert [stage.n_tasks for stage in stages if stage.shuffled_rows == 1200] == [12]

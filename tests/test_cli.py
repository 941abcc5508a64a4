"""Tests for CLI commands not covered by the job and streaming tests."""

import pytest

from lexwake import cli
from tests.compare import assert_rows
from tests.samples import format_reports_csv, report


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(command.format(tmp_path).split(), spark)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_includes_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__ in " ".join(capsys.readouterr().out.split())


def test_run_query_writes_results(spark, run, dirty_dir, tmp_path):
    assert run(f"run-query audit_nulls {dirty_dir} {{0}}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6


def test_file_modified_in_place_is_merged_again(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    assert run("export merged-log {0}/store {0}/out") == 1
    for reports in ([report(1), report(2)], [report(3)]):
        (tmp_path / "in" / "feed.csv").write_text(format_reports_csv(reports))
        assert run("merge-deliveries {0}/in {0}/store") == 0
    assert run("export merged-log {0}/store {0}/out") == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/out").drop("delivery_id"), [report(3)])


def test_same_named_files_in_different_directories_are_both_merged(
    spark, run, tmp_path
):
    for number in (1, 2):
        (tmp_path / f"s{number}").mkdir()
        (tmp_path / f"s{number}" / "log.csv").write_text(
            format_reports_csv([report(number)])
        )
    assert run("merge-deliveries {0}/s?/log.csv {0}/store") == 0
    assert run("export merged-log {0}/store {0}/out") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").drop("delivery_id"),
        [report(1), report(2)],
    )


@pytest.mark.parametrize(
    ("command", "result", "totals"),
    [
        (
            "merge-deliveries",
            "merged-log",
            ["count_if(delivery_id IS NULL)", "count(*)"],
        ),
        (
            "update-counts",
            "station-day-counts",
            ["sum(previous_count)", "sum(unique_tracked_pos)"],
        ),
    ],
)
def test_initial_log_can_be_loaded_after_deliveries(
    spark, run, tmp_path, command, result, totals
):
    (tmp_path / "late.csv").write_text(
        format_reports_csv(report(longitude=x) for x in (1, 2))
    )
    (tmp_path / "log.csv").write_text(
        format_reports_csv(report(longitude=x) for x in (2, 3))
    )
    assert run(f"{command} {{0}}/late.csv {{0}}/store") == 0
    assert run(f"{command} {{0}}/late.csv {{0}}/store --initial-log {{0}}/log.csv") == 0
    assert run(f"export {result} {{0}}/store {{0}}/out") == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/out").selectExpr(*totals), [(2, 3)])

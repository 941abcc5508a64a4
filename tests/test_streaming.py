"""Test each stream across micro-batches, with a crash between the store and checkpoint commits."""

import os
import threading
import time
from datetime import date

import pytest

from lexwake import cli
from lexwake.sources.store import TableStore
from lexwake.streaming import (
    changelog,
    cooccurrence,
    fleet,
    log_ingest,
    stations,
    visits,
)
from tests.compare import assert_rows
from tests.samples import make_timestamp, format_reports_csv, create_df, report

MINUTES_PER_DAY = 24 * 60
TODAY = date(2024, 3, 9)


@pytest.fixture
def follow(spark, tmp_path, failing_commit):
    """Run a command once per ``(files, expected rows)`` step, and check a table after each.

    ``files`` maps folders to file contents, or lists the reports for one CSV file in ``in``.
    The first run fails after its batch is committed to the store but before Spark checkpoints it,
    so the next run replays that batch. Each step's files are backdated by one more month.
    """

    def run_steps(command, table, *steps):
        args = [*command.format(tmp_path).split(), f"{tmp_path}/store"]
        for step_index, (files, expected) in enumerate(steps):
            contents = (
                files if isinstance(files, dict) else {"in": format_reports_csv(files)}
            )
            for folder, text in contents.items():
                (tmp_path / folder).mkdir(exist_ok=True)
                (tmp_path / folder / f"{step_index}.txt").write_text(text)
                mtime = time.time() - step_index * 30 * MINUTES_PER_DAY * 60
                os.utime(tmp_path / folder / f"{step_index}.txt", (mtime, mtime))
            if step_index == 0:
                with failing_commit(after_writing=True):
                    cli.main(args, spark)
            else:
                cli.main(args, spark)
            assert_rows(table.read(TableStore(spark, f"{tmp_path}/store")), expected)

    return run_steps


def test_log_ingest_deduplicates_reports(follow):
    dated = report()
    undated = report(timestamp="x", status=None)
    expected = [(*dated, TODAY), (*undated, None)]
    follow(
        "stream-deliveries {}/in",
        log_ingest.REPORTS,
        ([dated, undated, dated], expected),
        ([undated, report(1)], [*expected, (*report(1), TODAY)]),
    )


def test_position_counts_deduplicate_across_batches(follow):
    undated = report(timestamp="x", longitude=None, latitude=None)
    follow(
        "stream-log position-counts {}/in",
        stations.POSITION_COUNTS,
        ([report(), undated], [("8006", TODAY, 1), ("8006", None, 1)]),
        (
            [report(9), undated, report(longitude="1.00")],
            [("8006", TODAY, 2), ("8006", None, 1)],
        ),
    )


def test_alert_is_emitted_once_when_both_stations_have_reported(follow):
    def make_report_pair(mmsi, **overrides):
        return [
            report(mmsi=mmsi, station=station, **overrides)
            for station in ("8006", "10003")
        ]

    follow(
        "stream-log both-station-alerts {}/in",
        stations.ALERTS,
        (
            [
                *make_report_pair("a"),
                make_report_pair("b")[1],
                *make_report_pair("c", timestamp="x"),
                report(9 * MINUTES_PER_DAY),
            ],
            [("a", TODAY)],
        ),
        (
            [*make_report_pair("a"), make_report_pair("b")[0]],
            [("a", TODAY), ("b", TODAY)],
        ),
    )


def test_late_reports_update_their_windows(follow):
    initial_windows = [
        ("8006", make_timestamp(minute), 1, None) for minute in (-45, -30, -15, 0)
    ]
    updated_windows = [
        ("8006", make_timestamp(minute), 2, 10.0) for minute in (-45, -30, -15)
    ]
    follow(
        "stream-log deviation-windows {}/in",
        stations.DEVIATION_WINDOWS,
        ([report(0, heading=None)], initial_windows),
        (
            [report(-1, heading=100)],
            [
                ("8006", make_timestamp(-60), 1, 10.0),
                *updated_windows,
                initial_windows[-1],
            ],
        ),
    )


def test_late_report_updates_first_seen_time_but_not_latest_position(follow):
    unchanged_row = ("b", make_timestamp(0), make_timestamp(0), 1.0, -37.0)
    follow(
        "stream-log latest-positions {}/in",
        fleet.LATEST_POSITIONS,
        (
            [report(5, mmsi="a"), report(mmsi="b")],
            [("a", make_timestamp(5), make_timestamp(5), 1.0, -37.0), unchanged_row],
        ),
        (
            [report(2, mmsi="a", longitude=0), report(5, mmsi="a", longitude=2)],
            [("a", make_timestamp(2), make_timestamp(5), 1.0, -37.0), unchanged_row],
        ),
    )


def test_status_counts_increment_and_decrement(follow):
    follow(
        "stream-log status-counts {}/in",
        fleet.STATUS_COUNTS,
        (
            [report(5, mmsi="a", status=1), report(5, mmsi="b", status=5)],
            [("1", 1), ("5", 1)],
        ),
        ([report(6, mmsi="a", status=5), report(4, mmsi="b", status=0)], [("5", 2)]),
    )


def test_reports_arriving_days_late_merge_visits(follow):
    def make_visit(start, end, n_reports):
        return (
            "111111111",
            "8006",
            make_timestamp(start),
            make_timestamp(end),
            n_reports,
        )

    multi_day_reports = [
        report(minute) for minute in range(60, 3 * MINUTES_PER_DAY + 1, 30)
    ]
    later_visits = [
        make_visit(day * MINUTES_PER_DAY, day * MINUTES_PER_DAY, 1) for day in (5, 6, 7)
    ]
    follow(
        "stream-log visits {}/in",
        visits.VISITS,
        (
            [
                report(0),
                *multi_day_reports,
                *(report(day * MINUTES_PER_DAY) for day in (5, 6, 7)),
            ],
            [
                make_visit(0, 0, 1),
                make_visit(60, 3 * MINUTES_PER_DAY, len(multi_day_reports)),
                *later_visits,
            ],
        ),
        (
            [report(30), report(30)],
            [
                make_visit(0, 3 * MINUTES_PER_DAY, len(multi_day_reports) + 3),
                *later_visits,
            ],
        ),
        (
            [report(timestamp="x")],
            [
                make_visit(0, 3 * MINUTES_PER_DAY, len(multi_day_reports) + 3),
                *later_visits,
            ],
        ),
    )


def test_vectors_and_assignments_join_in_either_arrival_order(follow):
    follow(
        "stream-corpus {0}/labels {0}/vectors",
        cooccurrence.PAIR_COUNTS,
        ({"labels": "A 1 1\nB 3 1", "vectors": "1 x:1\n2 y:1 y:1"}, [("x", "A", 1)]),
        (
            {"labels": "A 2 1\nA 1 1", "vectors": "3 z:1\n1 x:1\n4 x:1"},
            [("x", "A", 4), ("y", "A", 2), ("z", "B", 1)],
        ),
    )


def test_file_modified_in_place_is_rejected_until_renamed(spark, tmp_path, caplog):
    (tmp_path / "in box").mkdir()
    input_file = tmp_path / "in box" / "100% é.csv"
    store_path = f"{tmp_path}/store"
    args = ["stream-deliveries", str(input_file.parent), store_path]
    input_file.write_text(format_reports_csv([report(0)]))
    assert cli.main(args, spark) == 0
    input_file.write_text(format_reports_csv([report(0), report(1)]))
    assert cli.main(args, spark) == 1
    assert "has changed" in caplog.text
    input_file.rename(input_file.with_name("completed.csv"))
    assert cli.main(args, spark) == 0
    assert TableStore(spark, store_path).read(log_ingest.REPORTS).count() == 2


@pytest.fixture
def second_batch(monkeypatch):
    """Track per-table row counts for the second transaction under ``read`` and ``wrote``."""
    totals = {"read": {}, "wrote": {}}

    def track_row_counts(method, counts):
        def wrapper(store, table, *args):
            df = method(store, table, *args)
            if (
                store.n_commits == 1
                and threading.current_thread() is not threading.main_thread()
            ):
                counts[table.name] = counts.get(table.name, 0) + df.count()
            return df

        return wrapper

    monkeypatch.setattr(
        TableStore, "read", track_row_counts(TableStore.read, totals["read"])
    )
    monkeypatch.setattr(
        TableStore, "replace", track_row_counts(TableStore.replace, totals["wrote"])
    )
    return totals


def test_single_vessel_update_does_not_scan_or_rewrite_full_day_of_visits(
    follow, second_batch
):
    fleet_visits = [
        (str(mmsi), "8006", make_timestamp(0), make_timestamp(0), 1)
        for mmsi in range(400)
    ]
    follow(
        "stream-log visits {}/in",
        visits.VISITS,
        ([report(mmsi=mmsi) for mmsi in range(400)], fleet_visits),
        (
            [report(5, mmsi=0)],
            [("0", "8006", make_timestamp(0), make_timestamp(5), 2), *fleet_visits[1:]],
        ),
    )
    assert second_batch["read"]["visits"] < 100
    assert second_batch["wrote"] == {"visits": 2}


def test_latest_positions_writes_only_updated_vessels(follow, second_batch):
    def make_positions(n_updated):
        return [
            (
                str(n),
                make_timestamp(0),
                make_timestamp(5 if n < n_updated else 0),
                1.0,
                -37.0,
            )
            for n in range(1000)
        ]

    follow(
        "stream-log latest-positions {}/in",
        fleet.LATEST_POSITIONS,
        ([report(0, mmsi=mmsi) for mmsi in range(1000)], make_positions(0)),
        ([report(5, mmsi=mmsi) for mmsi in range(100)], make_positions(100)),
    )
    assert second_batch == {"read": {}, "wrote": {"latest_positions": 100}}


def test_log_ingest_does_not_read_stored_reports(follow, second_batch):
    expected = [(*report(minute), TODAY) for minute in range(50)]
    follow(
        "stream-deliveries {}/in",
        log_ingest.REPORTS,
        ([report(minute) for minute in range(49)], expected[:49]),
        ([report(48), report(49)], expected),
    )
    assert second_batch == {"read": {}, "wrote": {"reports": 1}}


def test_mixed_length_doc_ids_read_only_matching_id_ranges(follow, second_batch):
    doc_ids = [997, 1000, *range(10_001, 300_000, 5_000)]
    initial_files = {
        "labels": "\n".join(f"A {doc} 1" for doc in doc_ids),
        "vectors": "\n".join(f"{doc} x:1" for doc in doc_ids),
    }
    expected = [("x", "A", len(doc_ids)), ("x", "B", 1), ("y", "A", 1)]
    follow(
        "stream-corpus {0}/labels {0}/vectors",
        cooccurrence.PAIR_COUNTS,
        (initial_files, expected[:1]),
        ({"labels": "B 997 1", "vectors": "1000 y:1"}, expected),
    )
    assert (second_batch["read"]["vectors"], second_batch["read"]["assignments"]) == (
        2,
        3,
    )


def test_changelog_compaction_drops_only_stale_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "CHANGES_PER_COMPACTION", 2)
    schema = "key int, value int"
    store = TableStore(spark, str(tmp_path))
    log = changelog.Changelog("log", schema, ["key"], "key div 10")
    for upserts, deletes in [
        ([(1, 9), (2, 9)], []),
        ([(1, 5)], [(1, 9), (2, 9)]),
        ([(3, 1)], []),
    ]:
        with store.transaction():
            log.write(
                store,
                create_df(spark, upserts, schema),
                create_df(spark, deletes, schema),
            )
    assert_rows(log.read(store), [(1, 5), (3, 1)])
    assert store.read(log.table).count() == 2

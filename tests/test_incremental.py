from datetime import date

import pytest

from lexwake.incremental import merged_log, station_day_counts, term_scores
from lexwake.sources.store import TableStore
from tests.compare import assert_rows
from tests.costs import stage_costs
from tests.samples import (
    create_deliveries_df,
    make_delivery,
    create_labels_df,
    create_log_df,
    report,
)

MINUTES_PER_DAY = 24 * 60
LOGGED, SHARED = report(0), report(1, longitude=2)
WITHDRAWN = report(5 * MINUTES_PER_DAY)
UNDATED = report(timestamp="x", heading=None)

INITIAL_DELIVERY = make_delivery(1, "a.csv", 0, LOGGED, SHARED, WITHDRAWN, WITHDRAWN)
OTHER_FILE_DELIVERY = make_delivery(2, "b.csv", 1, SHARED, UNDATED)
CORRECTED_DELIVERY = make_delivery(3, "a.csv", 2, UNDATED)


@pytest.fixture
def store(spark, tmp_path):
    """Return a factory that reopens the store on each call to simulate separate job runs."""
    return lambda: TableStore(spark, str(tmp_path / "store"))


def test_redelivered_file_replaces_previous_version(spark, store, failing_commit):
    merged_log.start(store(), create_log_df(spark, [LOGGED, LOGGED]))
    merged_log.merge(
        store(), create_deliveries_df(spark, [INITIAL_DELIVERY, OTHER_FILE_DELIVERY])
    )
    with failing_commit():
        merged_log.merge(store(), create_deliveries_df(spark, [CORRECTED_DELIVERY]))
    committed_rows = [(*LOGGED, None), (*SHARED, 1), (*WITHDRAWN, 1), (*UNDATED, 2)]
    assert_rows(merged_log.read(store()), committed_rows)

    for batch in (
        [CORRECTED_DELIVERY],
        [INITIAL_DELIVERY],
        [CORRECTED_DELIVERY, OTHER_FILE_DELIVERY],
    ):
        merged_log.start(store(), create_log_df(spark, [LOGGED]))
        merged_log.merge(store(), create_deliveries_df(spark, batch))
        assert_rows(
            merged_log.read(store()), [(*LOGGED, None), (*SHARED, 2), (*UNDATED, 2)]
        )


def test_initial_log_is_deduplicated_per_input_split(spark, store, large_log):
    with stage_costs(spark) as stages:
        merged_log.start(store(), large_log)
    assert merged_log.read(store()).count() == 1200
    assert (stages[0].n_tasks, stages[0].shuffled_rows) == (12, 1200)


def test_merge_aggregates_delivered_reports_once(spark, store):
    merged_log.start(store(), create_log_df(spark, [LOGGED]))
    deliveries_df = create_deliveries_df(
        spark, [make_delivery(1, "a.csv", 0, *map(report, range(1, 501)))]
    )
    with stage_costs(spark) as stages:
        merged_log.merge(store(), deliveries_df)
    assert merged_log.read(store()).count() == 501
    assert sum(stage.read_rows == stage.shuffled_rows == 500 for stage in stages) == 1


def test_empty_redelivery_retracts_malformed_reports_without_rewriting_other_partitions(
    spark, store
):
    # Synthetic bad input: an all-null report and a duplicate delivery.
    null_report = (None,) * len(LOGGED)
    bad_delivery = make_delivery(
        1, "a.csv", 0, null_report, UNDATED, WITHDRAWN, null_report
    )
    merged_log.start(store(), create_log_df(spark, [UNDATED]))
    merged_log.merge(
        store(),
        create_deliveries_df(
            spark, [bad_delivery, bad_delivery, make_delivery(2, "b.csv", 0, SHARED)]
        ),
    )
    retained_rows = [(*UNDATED, None), (*SHARED, 2)]
    assert_rows(
        merged_log.read(store()), [*retained_rows, (*null_report, 1), (*WITHDRAWN, 1)]
    )

    unaffected_files = store().read(merged_log.MERGED, ["2024-03-09"]).inputFiles()
    for batch in ([], [make_delivery(3, "a.csv", 1)]):
        merged_log.merge(store(), create_deliveries_df(spark, batch))
    assert_rows(merged_log.read(store()), retained_rows)
    assert store().read(merged_log.MERGED).inputFiles() == unaffected_files


def test_station_day_counts_reflect_latest_deliveries(spark, store):
    station_day_counts.start(
        store(), create_log_df(spark, [LOGGED, report(MINUTES_PER_DAY)])
    )
    unaffected_files = (
        store().read(station_day_counts.COUNTS, ["2024-03-10"]).inputFiles()
    )
    expected = [
        ("8006", date(2024, 3, 9), 1, 2, "updated"),
        ("8006", date(2024, 3, 10), 1, 1, "unchanged"),
        ("8006", date(2024, 3, 14), None, 1, "inserted"),
    ]
    for _ in range(2):
        station_day_counts.update(
            store(), create_deliveries_df(spark, [INITIAL_DELIVERY])
        )
        assert_rows(station_day_counts.read(store()), expected)

    station_day_counts.update(
        store(), create_deliveries_df(spark, [CORRECTED_DELIVERY])
    )
    corrected_rows = [
        ("8006", date(2024, 3, 9), 1, 1, "unchanged"),
        ("8006", None, None, 1, "inserted"),
    ]
    assert_rows(station_day_counts.read(store()), [*corrected_rows, expected[1]])
    assert (
        store().read(station_day_counts.COUNTS, ["2024-03-10"]).inputFiles()
        == unaffected_files
    )


def test_vector_files_are_ingested_exactly_once(spark, store, tmp_path, failing_commit):
    pattern = f"{tmp_path}/*.dat"
    first_file = tmp_path / "odd [name], 100%.dat"
    term_scores.start(
        store(), create_labels_df(spark, {"1": ["A"], "2": ["A", "B"], "9": ["A"]})
    )
    first_file.write_text("1 x:1 y:1\n3 x:1\n")
    assert len(term_scores.add_vector_files(store(), pattern)) == 1

    first_file.write_text("1 would-show-if-read-again:1\n")
    (tmp_path / "second.dat").write_text("2 x:1\n")
    with failing_commit():
        term_scores.add_vector_files(store(), pattern)
    assert len(term_scores.add_vector_files(store(), pattern)) == 1
    assert term_scores.add_vector_files(store(), pattern) == []
    assert_rows(
        term_scores.read(store()),
        [
            ("x", "A", 3, 3, 2, 2 / 4),
            ("x", "B", 3, 1, 1, 1 / 3),
            ("y", "A", 1, 3, 1, 1 / 3),
        ],
    )

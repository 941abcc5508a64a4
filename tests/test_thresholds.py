"""Boundary tests for each analysis, using synthetic rows and hand-calculated expected results."""

import math
from datetime import date

import pytest

from lexwake.operators.corpus import categories, coverage, jaccard, profiles
from lexwake.operators.vessels import (
    reception,
    stations,
    statuses,
    stops,
    tracks,
    traffic,
)
from tests.compare import assert_rows
from tests.samples import (
    make_timestamp,
    create_df,
    create_labels_df,
    create_log_df,
    create_postings_df,
    report,
)

MINUTES_PER_DAY = 24 * 60
SECOND_IN_MINUTES = 1 / 60
TODAY = date(2024, 3, 9)
TOMORROW = date(2024, 3, 10)
KM_PER_DEGREE = math.radians(6371)
STOPS_SCHEMA = "mmsi string, start_time timestamp, end_time timestamp, longitude double, latitude double"


@pytest.fixture
def heard(spark):
    """Return a factory that builds a log DataFrame from ``(minute, mmsi, station)`` rows."""
    return lambda *rows: create_log_df(
        spark, [report(t, mmsi=m, station=s) for t, m, s in rows]
    )


@pytest.fixture
def on_equator(spark):
    """Return a factory that builds a log DataFrame at latitude 0 from ``(minute, mmsi, longitude)`` rows."""
    return lambda *rows: create_log_df(
        spark, [report(t, mmsi=mmsi, longitude=x, latitude=0) for t, mmsi, x in rows]
    )


@pytest.fixture
def corpus(spark):
    return (
        create_postings_df(spark, {"1": "xxy", "2": "yz", "3": "xz"}),
        create_labels_df(spark, {"1": "AAB", "2": "A", "4": "B"}),
        create_df(
            spark,
            [("x", "s"), ("y", "s"), ("w", "unused")],
            "term_id string, stem string",
        ),
    )


def test_outage_requires_gap_over_sixty_minutes(heard):
    log_df = heard(
        (10, "a", "s"),
        (70, "a", "s"),
        (130 + SECOND_IN_MINUTES, "a", "s"),
        (100, "a", "other"),
    )
    assert_rows(
        stations.station_outages(log_df),
        [("s", make_timestamp(70), make_timestamp(130 + SECOND_IN_MINUTES), 3601)],
    )


def test_handover_allows_gap_up_to_thirty_minutes(heard):
    log_df = heard(
        (345, "a", "p"),
        (375, "a", "q"),
        (375, "a", "r"),
        (405 + SECOND_IN_MINUTES, "a", "p"),
    )
    assert_rows(stations.station_handovers(log_df), [("p", "q", 1, 1)])


def test_station_overlap_and_redundancy(heard):
    log_df = heard(
        (0, "a", "p"),
        (0, "a", "p"),
        (0, "a", "q"),
        (MINUTES_PER_DAY, "a", "p"),
        (MINUTES_PER_DAY - 1, "b", "q"),
    )
    assert_rows(stations.station_pair_overlap(log_df), [("p", "q", 1, 1, 1 / 3)])
    assert_rows(
        stations.station_redundancy(log_df), [("p", 2, 1, 0.5), ("q", 2, 1, 0.5)]
    )


def test_rollup_recomputes_distinct_counts_at_each_level(heard):
    expected = [
        ("station_day", "p", TODAY, 1, 1, 1),
        ("station_day", "q", TODAY, 2, 2, 1),
        ("station", "p", None, 1, 1, 1),
        ("station", "q", None, 2, 2, 1),
        ("day", None, TODAY, 3, 2, 1),
        ("total", None, None, 3, 2, 1),
    ]
    log_df = heard((0, "a", "p"), (1, "a", "q"), (2, "b", "q"))
    assert_rows(traffic.traffic_rollup(log_df), expected)


def test_position_at_resample_timestamp_is_not_interpolated(on_equator):
    log_df = on_equator(
        (0, "a", 0), (25, "a", 5), (55 + SECOND_IN_MINUTES, "a", 7), (60, "a", 8)
    )
    expected = [(0, 0.0, False), (10, 2.0, True), (20, 4.0, True), (60, 8.0, False)]
    assert_rows(
        tracks.resample_tracks(log_df),
        [
            ("a", make_timestamp(t), x, 0.0, interpolated)
            for t, x, interpolated in expected
        ],
    )


def test_position_jump_must_exceed_distance_and_speed_thresholds(on_equator):
    log_df = on_equator(
        (0, "a", 0), (60, "a", 1), (90, "a", 2), (90 + SECOND_IN_MINUTES, "a", 2.008)
    )
    assert_rows(
        tracks.position_jumps(log_df),
        [
            (
                "a",
                make_timestamp(60),
                make_timestamp(90),
                KM_PER_DEGREE,
                2 * KM_PER_DEGREE,
            )
        ],
    )


def test_status_persists_across_reporting_gaps(spark):
    status_events = [
        (0, 5),
        (3 * MINUTES_PER_DAY, 5),
        (4 * MINUTES_PER_DAY, 5),
        (4 * MINUTES_PER_DAY, 0),
    ]
    log_df = create_log_df(
        spark, [report(t, mmsi="a", status=status) for t, status in status_events]
    )
    expected = [
        ("a", make_timestamp(0), make_timestamp(4 * MINUTES_PER_DAY), "5", 2),
        ("a", make_timestamp(4 * MINUTES_PER_DAY), None, "0", 1),
    ]
    assert_rows(statuses.status_spells(log_df), expected)


def test_origin_destination_flows_exclude_same_cell_trips(spark):
    stop_rows = [(0, 20, -0.01), (80, 100, -0.0625), (220, 240, 0.0)]
    stops_df = create_df(
        spark,
        [
            ("a", make_timestamp(start), make_timestamp(end), x, 0.0)
            for start, end, x in stop_rows
        ],
        STOPS_SCHEMA,
    )
    assert_rows(stops.origin_destination_flows(stops_df), [(-1, 0, 0, 0, 1, 1, 2.0)])


def test_occupancy_includes_stop_start_and_excludes_stop_end(spark):
    stop_rows = [
        ("a", MINUTES_PER_DAY - 120, MINUTES_PER_DAY),
        ("b", MINUTES_PER_DAY - 60, MINUTES_PER_DAY + 30),
        ("c", MINUTES_PER_DAY + 30, 2 * MINUTES_PER_DAY),
    ]
    stops_df = create_df(
        spark,
        [
            (m, make_timestamp(start), make_timestamp(end), 0.0, 0.0)
            for m, start, end in stop_rows
        ],
        STOPS_SCHEMA,
    )
    expected = [
        (0, 0, TODAY, 2, 3.0, 2, make_timestamp(MINUTES_PER_DAY - 60)),
        (0, 0, TOMORROW, 1, 24.0, 1, make_timestamp(MINUTES_PER_DAY)),
    ]
    assert_rows(stops.harbour_occupancy(stops_df), expected)


def test_anchorage_cells_connect_diagonally_but_not_through_sparse_cells(spark):
    moored_vessels = [("ab", 0), ("ab", 1), ("aa", 2), ("abc", 3)]
    reports = [
        report(mmsi=mmsi, longitude=cell / 128, latitude=cell / 128, status=5)
        for vessels, cell in moored_vessels
        for mmsi in vessels
    ]
    expected = [(0, 0, 2, 0, 0, 2), (1, 1, 2, 0, 0, 2), (3, 3, 3, 3, 3, 1)]
    assert_rows(stops.anchorage_clusters(create_log_df(spark, reports)), expected)


def test_station_range_is_95th_percentile_distance(on_equator):
    log_df = on_equator(*((0, "a", x) for x in [*range(-20, 21), "20.0"]))
    sectors = [
        ("N", 1, 0.0),
        ("E", 20, 19 * KM_PER_DEGREE),
        ("W", 20, 19 * KM_PER_DEGREE),
    ]
    expected = [("8006", sector, 0.0, 0.0, n, km) for sector, n, km in sectors]
    assert_rows(reception.station_coverage(log_df), expected)


def test_dark_period_with_half_coverage_is_not_suspect(on_equator):
    other_vessel_rows = [(minute, "w", 0.2) for minute in (9, 10, 25, 50)]
    log_df = on_equator(
        (0, "a", 0), (50, "a", 0.5), (0, "b", 0), (49, "b", 0.5), *other_vessel_rows
    )
    expected = [("a", 50, 4, False), ("b", 49, 3, True)]
    assert_rows(
        reception.dark_periods(log_df),
        [
            (
                m,
                make_timestamp(0),
                make_timestamp(end),
                KM_PER_DEGREE / 2,
                n,
                2,
                suspect,
            )
            for m, end, n, suspect in expected
        ],
    )


def test_parent_category_must_cover_ninety_percent_of_child(spark):
    members = {
        "P": range(20),
        "C": range(11, 21),
        "N": range(12, 21),
        "X": range(12, 22),
    }
    labels = {
        str(doc): [name for name in members if doc in members[name]]
        for doc in range(22)
    }
    expected = [
        ("P", 20, None, "P", 0),
        ("C", 10, "P", "P", 1),
        ("N", 9, "C", "P", 2),
        ("X", 10, None, "X", 0),
    ]
    assert_rows(
        categories.category_hierarchy(create_labels_df(spark, labels)), expected
    )


def test_itemset_with_exactly_half_percent_support_is_frequent(spark):
    baskets = 5 * ["AB"] + 4 * ["AC"] + 991 * ["A"]
    labels_df = create_labels_df(
        spark, {str(doc): basket for doc, basket in enumerate(baskets)}
    )
    assert_rows(categories.frequent_category_sets(labels_df), [(["A", "B"], 5, 0.005)])


def test_jaccard_scores_count_distinct_documents(corpus):
    terms_df, labels_df, _ = corpus
    expected_stem_scores = [("A", "s", 2, 3, 2 / 3), ("B", "s", 1, 4, 0.25)]
    assert_rows(jaccard.stem_set_jaccard(*corpus), expected_stem_scores)
    expected_top_terms = [("A", 1, "y", "s", 1.0), ("B", 1, "x", "s", 1 / 3)]
    assert_rows(jaccard.top_terms(*corpus, k=1), expected_top_terms)
    expected_suggestions = [("3", 1, "A", 2 / 3), ("3", 2, "B", 1 / 3)]
    assert_rows(jaccard.suggest_categories(terms_df, labels_df), expected_suggestions)


def test_coverage_audit_counts_records_excluded_from_scoring(corpus):
    terms_df, *other_dfs = corpus
    vectors_df = terms_df.selectExpr("doc_id", "array(term_id) AS terms")
    assert_rows(
        coverage.audit_coverage(vectors_df, *other_dfs), [(3, 2, 6, 5, 2, 1, 1, 1, 1)]
    )


def test_weight_profiles_treat_missing_terms_as_zero(spark):
    rows = [("x", "1", 0.2), ("x", "1", 0.6), ("y", "2", 1.0), ("y", "3", None)]
    terms_df = create_df(spark, rows, "term_id string, doc_id string, weight double")
    labels_df = create_labels_df(spark, {"1": "AA", "2": "A", "3": "A"})
    assert_rows(
        profiles.weight_profiles(terms_df, labels_df),
        [("A", "x", 1, 0.3), ("A", "y", 1, 0.5)],
    )

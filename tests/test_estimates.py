"""Compare estimates with exact results on sets large enough that the sketches are lossy."""

import itertools
import random

import pytest

from lexwake.jobs.log_tables import store_vessel_sketches
from lexwake.operators.corpus import estimates as corpus_estimates
from lexwake.operators.vessels import estimates
from lexwake.plans import corpus_scores
from lexwake.plans.inputs import CORPUS_SQL
from tests import brute_force
from tests.compare import collect_rows, sql_rows
from tests.samples import (
    make_timestamp,
    create_df,
    create_labels_df,
    create_log_df,
    create_postings_df,
    report,
)


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in rows}


@pytest.fixture(scope="module")
def busy_log(spark):
    """Build a log with a range of vessel IDs per station and day, and a unique position per vessel."""
    id_ranges = [
        ("a", 0, 0, 60_000),
        ("a", 6, 30_000, 90_000),
        ("a", 7, 0, 5),
        ("b", 0, 40_000, 80_000),
    ]
    id_ranges += [("c", 0, 100_000, 100_003)] * 2
    rows = [
        (station, str(make_timestamp(day * 1440)), low, high - 1)
        for station, day, low, high in id_ranges
    ]
    return (
        create_df(spark, rows, "station string, timestamp string, low int, high int")
        .selectExpr("*", "explode(sequence(low, high)) AS n")
        .selectExpr(
            "*", "string(n) AS mmsi", "string(n) AS longitude", "'1' AS latitude"
        )
    )


def index_by_station_and_day(df):
    return {
        (station, (day - make_timestamp(0).date()).days): n
        for station, day, n in collect_rows(df)
    }


def test_positions_per_station_day(busy_log):
    estimated = index_by_station_and_day(
        estimates.approx_positions_per_station_day(busy_log)
    )
    exact = {
        ("a", 0): 60_000,
        ("a", 6): 60_000,
        ("a", 7): 5,
        ("b", 0): 40_000,
        ("c", 0): 3,
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_null_position_is_counted(spark):
    log_df = create_log_df(
        spark, [report(longitude=None, latitude=None, timestamp="x")]
    )
    assert collect_rows(estimates.approx_positions_per_station_day(log_df)) == [
        ("8006", None, 1)
    ]


def test_weekly_vessel_counts_from_sketches_of_overlapping_batches(busy_log, tmp_path):
    store_vessel_sketches(busy_log.filter("n < 50000"), str(tmp_path))
    sketches_df = store_vessel_sketches(busy_log.filter("n > 20000"), str(tmp_path))
    exact = {
        ("a", 0): 60_000,
        ("a", 6): 90_000,
        ("a", 7): 60_005,
        ("b", 0): 40_000,
        ("c", 0): 3,
    }
    assert index_by_station_and_day(
        estimates.estimate_rolling_vessel_counts(sketches_df)
    ) == pytest.approx(exact, rel=0.03)


def test_station_overlap(busy_log):
    estimated = index_by_key(collect_rows(estimates.approx_station_overlap(busy_log)))
    assert estimated == pytest.approx(
        {("a", "b"): 20_000, ("a", "c"): 0, ("b", "c"): 0}, rel=0.07
    )


def test_most_tracked_vessels(busy_log):
    log_df = busy_log.drop("mmsi").withColumnRenamed("station", "mmsi")
    estimated = index_by_key(
        collect_rows(estimates.approx_most_tracked_vessels(log_df, k=2))
    )
    assert estimated == pytest.approx({("a", 1): 90_000, ("b", 2): 40_000}, rel=0.03)


def test_speed_quantiles(busy_log):
    log_df = busy_log.filter("station = 'b'").selectExpr(
        "station", "'0' AS status", "string((n - 40000) / 400) AS speedoverground"
    )
    (row,) = estimates.approx_speed_quantiles(log_df.repartition(8)).collect()
    assert row[2:] == pytest.approx((40_000, 50, 90, 99), abs=0.5)


def assert_recall_and_error_bounds(
    estimated, exact, recall_threshold, min_exact_score, error, recall
):
    relevant_pairs = [
        pair for pair, score in exact.items() if score >= recall_threshold
    ]
    assert (
        sum(pair in estimated for pair in relevant_pairs)
        >= recall * len(relevant_pairs)
        > 0
    )
    assert all(
        exact[pair] >= min_exact_score and 0 <= estimated[pair] <= 1
        for pair in estimated
    )
    assert sum(
        abs(estimated[pair] - exact[pair]) <= error for pair in estimated
    ) >= 0.95 * len(estimated)


@pytest.fixture(scope="module")
def large_sets():
    """Generate groups of document ID sets with varying overlap."""
    rng = random.Random(8)
    return {
        f"{group}-{fraction}": {
            str(5000 * group + n) for n in range(8000) if rng.random() < fraction
        }
        for group in range(4)
        for fraction in (0.02, 0.3, 0.6, 0.8, 1.0)
    }


def test_term_category_jaccard_on_large_sets(spark, large_sets):
    documents = brute_force.build_inverted_index(large_sets)
    result_df = corpus_estimates.approx_term_category_jaccard(
        create_postings_df(spark, documents), create_labels_df(spark, documents)
    )
    pairs = itertools.product(large_sets, repeat=2)
    exact = {
        (a, b): brute_force.jaccard(large_sets[a], large_sets[b]) for a, b in pairs
    }
    assert_recall_and_error_bounds(
        index_by_key(collect_rows(result_df)), exact, 0.2, 0.05, error=0.05, recall=0.95
    )


def test_similar_terms_on_large_sets(spark, large_sets):
    postings_df = create_postings_df(
        spark, brute_force.build_inverted_index(large_sets)
    )
    pairs = itertools.combinations(sorted(large_sets), 2)
    exact = {
        (a, b): brute_force.jaccard(large_sets[a], large_sets[b]) for a, b in pairs
    }
    estimated = index_by_key(
        collect_rows(corpus_estimates.approx_similar_terms(postings_df))
    )
    assert_recall_and_error_bounds(estimated, exact, 0.5, 0.25, error=0.1, recall=0.9)


def test_term_category_jaccard_on_corpus(spark, medium_dir):
    estimated = index_by_key(
        collect_rows(corpus_scores.approx_term_category_jaccard(spark, medium_dir))
    )
    exact = index_by_key(sql_rows(f"WITH {CORPUS_SQL} FROM set_scores", medium_dir))
    assert_recall_and_error_bounds(estimated, exact, 0.2, 0.05, error=0.05, recall=0.95)


def test_similar_terms_on_corpus(spark, medium_dir):
    exact_pairs_sql = f"""WITH {CORPUS_SQL},
        sized AS (FROM postings SELECT *, count(*) OVER (PARTITION BY term_id) AS n QUALIFY n >= 3)
        SELECT a.term_id, b.term_id, count(*) / (max(a.n + b.n) - count(*)) AS score
        FROM sized a JOIN sized b USING (doc_id) WHERE a.term_id < b.term_id
        GROUP BY 1, 2 HAVING score >= 0.25"""
    estimated = index_by_key(
        collect_rows(corpus_scores.approx_similar_terms(spark, medium_dir))
    )
    assert_recall_and_error_bounds(
        estimated,
        index_by_key(sql_rows(exact_pairs_sql, medium_dir)),
        0.5,
        0.25,
        error=0.1,
        recall=0.9,
    )

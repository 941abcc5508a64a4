"""Test the ML models on held-out data and on synthetic data with known patterns."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexwake.learning import (
    anomalies,
    behaviour_clusters,
    position_forecast,
    topic_model,
)
from lexwake.learning.category_classifier import classify_held_out_documents
from lexwake.learning.document_clusters import (
    assign_clusters,
    cluster_documents,
    index_terms,
)
from lexwake.learning.evaluation import is_held_out
from lexwake.learning.shared_ids import separate_shared_ids
from lexwake.learning.shipping_lanes import shipping_lanes
from lexwake.learning.status_classifier import CLASSES, classify_held_out_reports
from lexwake.plans.inputs import CORPUS_SQL, LEGS_SQL, Corpus, log
from lexwake.sources.corpus import parse_weighted_doc_terms
from tests import brute_force
from tests.compare import assert_rows, collect_rows, sql_rows
from tests.costs import stage_costs
from tests.samples import (
    make_timestamp,
    create_df,
    create_lines_df,
    create_log_df,
    create_postings_df,
    report,
)


def read_metrics(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/metrics").collect()


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    corpus = Corpus(spark, medium_dir)
    terms_df = corpus.terms.union(create_postings_df(spark, {"unknown terms 0": ["?"]}))
    result_df = classify_held_out_documents(
        terms_df, corpus.categories, f"{tmp_path}/a"
    )
    predicted = {row[:2] for row in collect_rows(result_df)}

    held_out_sql = f"WITH {CORPUS_SQL} SELECT DISTINCT doc_id, category FROM postings "
    held_out_sql += "LEFT JOIN labels USING (doc_id) WHERE doc_id[-1] IN ('0', '5')"
    expected = set(sql_rows(held_out_sql, medium_dir))
    assert {doc for doc, _ in predicted} == {doc for doc, _ in expected} | {
        "unknown terms 0"
    }
    expected = {(doc, category) for doc, category in expected if category}
    evaluated = {pair for pair in predicted if pair[0] in dict(expected)}
    f1 = 2 * len(evaluated & expected) / (len(evaluated) + len(expected))
    assert f1 > 0.75
    assert read_metrics(spark, f"{tmp_path}/a")[0].f1 == pytest.approx(f1)

    train_labels_df = corpus.categories.filter(~is_held_out("doc_id"))
    assert_rows(
        classify_held_out_documents(terms_df, train_labels_df, f"{tmp_path}/b"),
        collect_rows(result_df),
    )


def test_document_clusters_align_with_categories(spark, medium_dir, tmp_path):
    corpus = Corpus(spark, medium_dir)
    edge_case_lines_df = create_lines_df(
        spark, ["unweighted 1 2:x", "huge 1:1e308 2:1e308"]
    )
    terms_df = corpus.weighted_terms.union(parse_weighted_doc_terms(edge_case_lines_df))
    clusters = dict(
        collect_rows(cluster_documents(terms_df, corpus.categories, str(tmp_path)))
    )
    assert len(clusters) == terms_df.select("doc_id").distinct().count()
    assert len(set(clusters.values())) >= 10

    labels = sql_rows(f"WITH {CORPUS_SQL} FROM labels", medium_dir)
    labels = [(category, doc) for category, doc in labels if doc in clusters]

    def mean_shared_categories(get_cluster):
        cluster_sizes = Counter(map(get_cluster, {doc for _, doc in labels}))
        category_counts = Counter(
            (get_cluster(doc), category) for category, doc in labels
        )
        weighted_pairs = (
            n * (n - 1) / (cluster_sizes[key] - 1)
            for (key, _), n in category_counts.items()
            if n > 1
        )
        return sum(weighted_pairs) / cluster_sizes.total()

    expected = mean_shared_categories(clusters.get), mean_shared_categories(
        lambda doc: 0
    )
    assert expected[0] > 2 * expected[1]
    assert read_metrics(spark, tmp_path)[0] == pytest.approx(expected)

    unseen_doc_df = parse_weighted_doc_terms(
        create_lines_df(spark, ["newcomer never-seen:1"])
    )
    assignments = dict(
        collect_rows(
            assign_clusters(f"{tmp_path}/model", terms_df.union(unseen_doc_df))
        )
    )
    assert assignments.pop("newcomer") in range(20) and assignments == clusters


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(9)
    documents = {
        f"{subject}{n}": {f"{subject}{term}" for term in rng.sample(range(30), 12)}
        for subject in "abc"
        for n in range(50)
    }
    stems_df = create_df(
        spark, [(f"a{n}", f"A{n}") for n in range(30)], "term_id string, stem string"
    )
    postings_df = create_postings_df(spark, documents | {"stranger": {"?"}})
    rows = collect_rows(
        topic_model.model_topics(postings_df, stems_df, str(tmp_path), n_topics=3)
    )
    mixtures = {doc: (topic, weights) for doc, topic, weights, _ in rows if doc}
    top_stems = {topic: stems for doc, topic, _, stems in rows if not doc}

    assert set(mixtures) == {*documents, "stranger"} and len(rows) == len(mixtures) + 3
    assert all(math.isclose(sum(weights), 1) for _, weights in mixtures.values())
    for doc in documents:
        topic, weights = mixtures[doc]
        assert weights[topic] > 0.8
        assert {stem[0] for stem in top_stems[topic]} == {doc[0].replace("a", "A")}


def test_topic_training_uses_every_document_and_term(spark):
    terms_expr = (
        "array_compact(array('common', 'own' || id, if(id < 5, 'rare', NULL))) AS terms"
    )
    vectorizer, lda_model = topic_model.train(
        spark.range(13_000).selectExpr(terms_expr), 2, 2, 1
    ).stages
    weights = dict(
        zip(vectorizer.vocabulary, lda_model.topicsMatrix().toArray().sum(axis=1))
    )
    singleton_terms = {f"own{doc}": 1 for doc in range(13_000)}
    assert weights == pytest.approx(singleton_terms | {"common": 13_000, "rare": 5})


def test_topic_training_shuffles_model_but_not_documents(spark):
    terms_expr = "array('a' || id % 7, 'b' || id % 11) AS terms"
    with stage_costs(spark) as stages:
        topic_model.train(
            spark.range(20_000, numPartitions=4).selectExpr(terms_expr), 2, 3, 1
        )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < 1000


def test_index_terms_assigns_unique_feature_indices(spark):
    postings_df = create_postings_df(spark, {"doc": map(str, range(40_000))})
    indices = [index for _, index in collect_rows(index_terms(postings_df))]
    assert sorted(indices) == list(range(1, 40_001))


def test_classifies_held_out_vessel_statuses_without_label_leakage(
    spark, medium_dir, tmp_path
):
    reports_df = log(spark, medium_dir)
    rows = collect_rows(classify_held_out_reports(reports_df, f"{tmp_path}/a"))
    expected_sql = (
        f"WITH {LEGS_SQL} SELECT DISTINCT {', '.join(reports_df.columns)} FROM reports "
    )
    expected_sql += "WHERE mmsi[-1] IN ('0', '5') AND speed IS NOT NULL"
    assert Counter(row[:-1] for row in rows) == Counter(
        sql_rows(expected_sql, medium_dir)
    )
    assert {row[-1] for row in rows} == set(CLASSES)

    accuracy = statistics.mean(row[-1] == row[-2] for row in rows if row[-2] in CLASSES)
    reported_accuracy = {
        row.status: row.accuracy for row in read_metrics(spark, f"{tmp_path}/a")
    }
    assert accuracy > 0.85
    assert reported_accuracy[None] == pytest.approx(accuracy)

    masked_status = F.when(~is_held_out("mmsi"), F.col("status"))
    masked_result_df = classify_held_out_reports(
        reports_df.withColumn("status", masked_status), f"{tmp_path}/b"
    )
    assert_rows(masked_result_df.drop("status"), {(*row[:-2], row[-1]) for row in rows})


def test_behaviour_clusters_explain_most_variance(spark, medium_dir, tmp_path):
    result_df = behaviour_clusters.cluster_vessels(
        log(spark, medium_dir), str(tmp_path)
    )
    matrix = np.array([row[1:] for row in collect_rows(result_df)])
    profiles, clusters = matrix[:, :-1], matrix[:, -1]
    assert profiles.sum(axis=1) == pytest.approx(1)
    assert set(clusters) == set(range(5))
    groups = [profiles[clusters == cluster] for cluster in range(5)]
    within_cluster_sse = sum(group.var(axis=0).sum() * len(group) for group in groups)
    assert within_cluster_sse < 0.5 * profiles.var(axis=0).sum() * len(profiles)


def test_forecast_outperforms_last_position_baseline(spark, medium_dir, tmp_path):
    result_df = position_forecast.forecast_held_out(
        log(spark, medium_dir), str(tmp_path)
    )
    forecasts = {row[:3]: row[3:] for row in collect_rows(result_df)}
    held_out_sql = (
        f"WITH {LEGS_SQL} SELECT mmsi, from_time, instant, lon, lat, km FROM legs "
    )
    held_out_sql += "WHERE mmsi[-1] IN ('0', '5') AND seconds BETWEEN 60 AND 1800"
    actuals = {row[:3]: row[3:] for row in sql_rows(held_out_sql, medium_dir)}
    assert forecasts.keys() == actuals.keys()

    error = statistics.median(
        brute_force.distance_km(forecasts[k], actuals[k][:2]) for k in actuals
    )
    baseline_error = statistics.median(km for _, _, km in actuals.values())
    assert error < baseline_error / 10
    assert read_metrics(spark, tmp_path)[0][1:] == pytest.approx(
        (error, baseline_error), rel=0.02
    )


def test_forecast_has_no_target_leakage(spark, tmp_path):
    start = {"longitude": 179.99, "latitude": 0}
    reports = [report(0, mmsi=mmsi, **start) for mmsi in ("10", "15")]
    reports += [
        report(6, mmsi="10"),
        report(6, mmsi="15", latitude=5, speedoverground=0),
    ]
    result_df = position_forecast.forecast_held_out(
        create_log_df(spark, reports), str(tmp_path)
    )
    lon_one_nmi_east = 179.99 + math.degrees(1.852 / 6371) - 360
    assert_rows(
        result_df,
        [
            (mmsi, make_timestamp(0), make_timestamp(6), lon_one_nmi_east, 0.0)
            for mmsi in ("10", "15")
        ],
    )


def test_detects_anomalous_vessels_regardless_of_report_count(spark, tmp_path):
    reports = [
        report(minute, mmsi=vessel) for vessel in range(20) for minute in range(3)
    ]
    reports += [
        report(n, mmsi="against the flow", courseoverground=270) for n in range(900)
    ]
    reports += [
        report(mmsi="racing", speedoverground=40),
        report(mmsi="nowhere", latitude=None),
    ]
    scores = anomalies.route_anomaly_scores(
        create_log_df(spark, reports), str(tmp_path)
    ).collect()
    assert len(scores) == 23
    outliers = {row.mmsi: row.main_cause for row in scores if row.anomaly_score > 3}
    assert outliers == {"against the flow": "course", "racing": "speed"}


def make_voyage_reports(mmsi, peak_lat_offset, backwards):
    """Yield reports for a two-hour antimeridian crossing with a stop at each end."""
    for minute in range(-30, 151, 2):
        progress = min(1, max(0, minute / 120))
        yield report(
            minute,
            mmsi=mmsi,
            longitude=(179.72 + 0.5 * (1 - progress if backwards else progress) + 180)
            % 360
            - 180,
            latitude=0.03 + peak_lat_offset * math.sin(math.pi * progress),
            speedoverground=15 if 0 < progress < 1 else 0,
        )


def test_distinct_routes_between_same_harbours_form_separate_lanes(spark):
    lat_offsets = [-0.01, -0.005, 0.0, 0.005, 0.01, 0.25, 0.25, 0.25, -0.3]
    reports = [
        row
        for n, offset in enumerate(lat_offsets)
        for row in make_voyage_reports(n, offset, backwards=n % 2)
    ]
    reports += [
        row
        for row in make_voyage_reports("silent for two hours", 0, False)
        if row[5] == "0"
    ]
    reports += [
        report(n, mmsi="round trip", speedoverground=9 * (n == 30)) for n in range(60)
    ]
    lanes_df = shipping_lanes(create_log_df(spark, reports))
    unassigned, straight, curved = lanes_df.orderBy("length_km").collect()
    assert (straight.n_voyages, straight.n_vessels, curved.n_voyages) == (6, 6, 3)
    assert (unassigned.lane_id, unassigned.n_voyages, unassigned.centre_line) == (
        "unassigned",
        2,
        None,
    )
    assert (straight.length_km, straight.avg_hours) == pytest.approx(
        (55.6, 2), rel=0.01
    )
    assert curved.width_km < 0.1 < 1.5 < straight.width_km < 2.3
    assert max(point.latitude for point in curved.centre_line) == pytest.approx(
        0.28, abs=0.005
    )


def test_separates_vessels_sharing_an_mmsi(spark):
    def make_track(mmsi, vessel_no, latitude, minutes):
        return [
            (mmsi, vessel_no, make_timestamp(minute), minute / 400, latitude)
            for minute in minutes
        ]

    shared_id_fixes = [
        *make_track("shared", 1, -37.0, [*range(300, 420, 3), *range(700, 800, 3)]),
        *make_track("shared", 2, -30.0, range(330, 760, 5)),
        *make_track("shared", None, -33.0, [401]),
    ]
    # Negative cases: one vessel with many position outliers, and two that use an MMSI sequentially.
    other_fixes = [
        *make_track("strays", 1, -37.0, range(0, 600, 2)),
        *(
            ("strays", None, make_timestamp(minute), 3.0, minute / 30)
            for minute in range(1, 600, 40)
        ),
        *make_track("handed on", 1, -37.0, range(0, 60, 2)),
        *make_track("handed on", 2, -30.0, range(61, 120, 2)),
    ]
    fixes = shared_id_fixes + other_fixes
    reports = [
        report(mmsi=m, timestamp=t, longitude=x, latitude=y) for m, _, t, x, y in fixes
    ]
    assert_rows(separate_shared_ids(create_log_df(spark, reports * 2)), shared_id_fixes)


def test_reports_are_not_materialized_for_ids_without_position_jumps(spark):
    rng = random.Random(3)
    reports = [
        report(minute, longitude=rng.random() / 1000) for minute in range(20_000)
    ]
    with stage_costs(spark) as stages:
        assert separate_shared_ids(create_log_df(spark, reports)).isEmpty()
    assert sum(stage.written_bytes for stage in stages) < 4 * len(reports)


def test_stationary_vessels_are_not_replicated_to_all_neighbouring_cells(spark):
    reports = [
        report(minute, longitude=vessel, latitude=vessel + 1, speedoverground=0)
        for vessel in range(50)
        for minute in range(40)
    ]
    with stage_costs(spark) as stages:
        rows = collect_rows(separate_shared_ids(create_log_df(spark, reports)))
    assert Counter((row[1], row[3]) for row in rows) == {
        (n + 1, n): 40 for n in range(50)
    }
    assert max(stage.shuffled_rows for stage in stages) < 3 * len(reports)


def test_separates_hundreds_of_crossing_tracks_sharing_an_mmsi(spark):
    degrees_per_minute = math.degrees(10 * 1.852 / 60 / 6371)
    reports, vessel_by_fix = [], {}
    for vessel in range(300):
        crossing, northbound = divmod(vessel, 2)
        for minute in range(northbound, 90, 3):
            offset = (minute - 45.2) * degrees_per_minute
            longitude = crossing // 10 / 8 + offset * (not northbound)
            latitude = crossing % 10 / 8 + offset * northbound
            position = {"longitude": longitude, "latitude": latitude}
            reports.append(
                report(minute, courseoverground=90 * (not northbound), **position)
            )
            vessel_by_fix[make_timestamp(minute), longitude, latitude] = vessel
    rows = collect_rows(separate_shared_ids(create_log_df(spark, reports)))
    assert len(rows) == len(reports)
    assert sorted(
        vessel_no for vessel_no, _ in {(row[1], vessel_by_fix[row[2:]]) for row in rows}
    ) == [*range(1, 301)]

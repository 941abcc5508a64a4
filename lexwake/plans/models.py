"""Model training queries. Models and metrics are saved to the shared checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexwake.learning import anomalies
from lexwake.learning.behaviour_clusters import cluster_vessels
from lexwake.learning.category_classifier import classify_held_out_documents
from lexwake.learning.document_clusters import cluster_documents
from lexwake.learning.position_forecast import forecast_held_out
from lexwake.learning.shared_ids import separate_shared_ids
from lexwake.learning.shipping_lanes import shipping_lanes
from lexwake.learning.status_classifier import classify_held_out_reports
from lexwake.learning.topic_model import model_topics
from lexwake.plans.inputs import Corpus, log
from lexwake.scaling.scratch import make_scratch_path
from lexwake.sources.tables import load_table


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for the held-out documents."""
    corpus = Corpus(spark, data_dir)
    output_path = make_scratch_path(spark, "category-classifier")
    return classify_held_out_documents(corpus.terms, corpus.categories, output_path)


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 20 clusters learned from the term vectors."""
    corpus = Corpus(spark, data_dir)
    output_path = make_scratch_path(spark, "document-clusters")
    return cluster_documents(corpus.weighted_terms, corpus.categories, output_path)


def corpus_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's topic distribution, with the top stems of each topic."""
    corpus = Corpus(spark, data_dir)
    return model_topics(
        corpus.terms, corpus.stems, make_scratch_path(spark, "topic-model")
    )


def status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict navigational status from movement for the reports of held-out vessels."""
    return classify_held_out_reports(
        log(spark, data_dir), make_scratch_path(spark, "status-classifier")
    )


def vessel_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's speed profile and assign it to one of five behaviour clusters."""
    return cluster_vessels(
        log(spark, data_dir), make_scratch_path(spark, "behaviour-clusters")
    )


def next_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next reported positions of held-out vessels."""
    return forecast_held_out(
        log(spark, data_dir), make_scratch_path(spark, "position-forecast")
    )


def route_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vessel-day for speed, course and status anomalies against area baselines."""
    return anomalies.route_anomaly_scores(
        log(spark, data_dir), make_scratch_path(spark, "area-norms")
    )


def shipping_lane_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shipping lanes, each with its centre line, width and traffic volume."""
    return shipping_lanes(log(spark, data_dir))


def shared_id_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign positions to individual vessels where several use the same ID concurrently."""
    return separate_shared_ids(log(spark, data_dir))


def crowded_id_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate vessels in a skewed log where most IDs are shared, one by hundreds of vessels."""
    return separate_shared_ids(load_table(spark, data_dir, "shared_id_reports"))

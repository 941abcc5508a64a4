"""Document clustering by spherical k-means on weighted term vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexwake.learning.evaluation import report_metrics
from lexwake.operators.corpus.documents import collect_category_sets
from lexwake.scaling.frames import create_empty_dataframe
from lexwake.scaling.joins import broadcast_if_small
from lexwake.scaling.scratch import make_scratch_path
from lexwake.sources.sinks import write_table

# Lower bound on a term's weight, relative to the maximum weight in its document. Also the default
# for terms without a usable weight.
MIN_WEIGHT = 1e-3

_BASELINE_CLUSTER_ID = -1
_TERM_BUCKETS = 1024


def index_terms(doc_terms: DataFrame) -> DataFrame:
    """Build a 1-based ``(term_id, dimension)`` index, numbering the hash buckets in parallel."""
    bucket = F.pmod(F.hash("term_id"), F.lit(_TERM_BUCKETS))
    terms = doc_terms.select("term_id").distinct().withColumn("bucket", bucket)
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets = terms.groupBy("bucket").count().withColumn("before", bucket_offset)
    dimension = F.col("before") + F.row_number().over(
        Window.partitionBy("bucket").orderBy("term_id")
    )
    return terms.join(offsets, "bucket").select(
        "term_id", dimension.cast("int").alias("dimension")
    )


def build_feature_vectors(doc_terms: DataFrame, term_index: DataFrame) -> DataFrame:
    """Merge each document's rows into a sparse vector and materialize ``(doc_id, features)``.

    Terms missing from the stored ``term_index`` map to dimension 0, where every centroid is zero.
    """
    entries = (
        doc_terms.join(broadcast_if_small(term_index), "term_id", "left")
        .groupBy("doc_id", F.coalesce("dimension", F.lit(0)).alias("dimension"))
        .agg(F.max("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "weight"))).alias(
                "entries"
            ),
            F.max("weight").alias("heaviest"),
        )
    )
    values = F.transform(
        "entries.weight",
        lambda weight: F.greatest(weight / F.col("heaviest"), F.lit(MIN_WEIGHT)),
    )
    # No SQL function builds a sparse vector, so round-trip a VectorUDT-shaped struct through Parquet.
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(term_index.count() + 1).alias("size"),
        F.col("entries.dimension").alias("indices"),
        values.alias("values"),
    )
    spark = doc_terms.sparkSession
    path = make_scratch_path(spark, "features")
    entries.select("doc_id", sparse_vector.alias("features")).write.parquet(path)
    schema = StructType().add("doc_id", "string").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def _predict_clusters(model_path: str, features: DataFrame) -> DataFrame:
    model = KMeansModel.load(f"{model_path}/centres")
    return model.transform(features).select("doc_id", "cluster_id")


def assign_clusters(model_path: str, doc_terms: DataFrame) -> DataFrame:
    """Return ``(doc_id, cluster_id)`` using the saved term index and centroids."""
    term_index = doc_terms.sparkSession.read.parquet(f"{model_path}/terms")
    return _predict_clusters(model_path, build_feature_vectors(doc_terms, term_index))


def compute_category_agreement(
    clusters: DataFrame, doc_categories: DataFrame
) -> DataFrame:
    """Compute the mean number of categories a labelled document shares with another in its cluster.

    ``shared_by_chance`` is the baseline: the same metric with all documents in a single cluster.
    """
    members = clusters.join(collect_category_sets(doc_categories), "doc_id").select(
        F.explode(F.array("cluster_id", F.lit(_BASELINE_CLUSTER_ID))).alias(
            "cluster_id"
        ),
        "categories",
    )
    n = F.col("n").cast("double")
    per_cluster = (
        members.select("cluster_id", F.posexplode("categories").alias("at", "category"))
        .groupBy("cluster_id", "category")
        .agg(F.count("*").alias("n"), F.count_if(F.col("at") == 0).alias("n_docs"))
        .groupBy("cluster_id")
        .agg(
            F.try_divide(F.sum(n * (n - 1)), F.sum("n_docs") - 1).alias("shared"),
            F.sum("n_docs").alias("n_docs"),
        )
    )
    is_baseline = F.col("cluster_id") == _BASELINE_CLUSTER_ID
    return per_cluster.agg(
        (F.sum(F.when(~is_baseline, F.col("shared"))) / F.max("n_docs")).alias(
            "shared_in_cluster"
        ),
        (F.sum(F.when(is_baseline, F.col("shared"))) / F.max("n_docs")).alias(
            "shared_by_chance"
        ),
    )


def cluster_documents(
    doc_terms: DataFrame,
    doc_categories: DataFrame,
    output_path: str,
    n_clusters: int = 20,
    iterations: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster documents by their weighted terms and return ``(doc_id, cluster_id)``.

    The categories are used only for evaluation.
    """
    model_path = f"{output_path}/model"
    term_index = write_table(index_terms(doc_terms), f"{model_path}/terms")
    features = build_feature_vectors(doc_terms, term_index)
    if features.isEmpty():
        return create_empty_dataframe(
            features.sparkSession, "doc_id string, cluster_id int"
        )
    k_means = KMeans(
        k=n_clusters,
        maxIter=iterations,
        seed=seed,
        distanceMeasure="cosine",
        # Sparse documents are roughly equidistant, so k-means|| initialization gains nothing.
        initMode="random",
        predictionCol="cluster_id",
    )
    k_means.fit(features).save(f"{model_path}/centres")
    clusters = write_table(
        _predict_clusters(model_path, features), f"{output_path}/clusters"
    )
    report_metrics(compute_category_agreement(clusters, doc_categories), output_path)
    return clusters

"""Test MaxScore and vantage-point tree search against brute-force scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexwake.llm import max_score, vp_tree
from tests.llm.brute_force import cosine, inner_product, exact_top_k
from tests.llm.corpora import assign_doc_ids

SPARSE_VECTOR_SCHEMA = "vec_id long, vector array<struct<term:long,weight:long>>"
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(2)
    return df.withColumns(
        {name: F.lit(0) for name in ("vector", "shard", "block", "score")}
    )


def generate_random_vectors(n, dimensions):
    return (
        np.random.default_rng(0)
        .normal(size=(n, dimensions))
        .astype(np.float32)
        .tolist()
    )


def test_sparse_signed_vectors_with_many_ties(spark):
    rng = random.Random(0)
    vectors = {
        i: {
            int(rng.paretovariate(0.5)): rng.randint(-3, 6)
            for _ in range(rng.randint(0, 12))
        }
        for i in range(400)
    }
    df = spark.createDataFrame(
        [(i, list(x.items())) for i, x in vectors.items()], SPARSE_VECTOR_SCHEMA
    )
    actual = max_score.top_k(
        df.filter("vec_id < 90"), df, 7, shard_rows=150, block_queries=40
    )
    assert sorted(actual.collect()) == exact_top_k(vectors, range(90), inner_product, 7)


def test_quantized_embeddings_with_edge_case_rows(spark):
    valid_rows = assign_doc_ids(
        generate_random_vectors(12, 8) + [[0.0] * 8, [-0.001] * 8, [0.5], []]
    )
    edge_case_rows = assign_doc_ids([*INVALID_VECTORS, [3e38, 1.0]], 100) + [
        valid_rows[0],
        (1, [9.0]),
        (None, [1.0]),
    ]
    quantized = max_score.quantize(
        create_embeddings_df(spark, valid_rows + edge_case_rows), 64
    )
    vectors = {
        i: dict(enumerate(math.floor(64 * x) for x in vector))
        for i, vector in valid_rows
    }
    expected = exact_top_k(vectors, vectors, inner_product, 20)
    assert sorted(max_score.top_k(quantized, quantized, 20).collect()) == expected


def test_non_essential_terms_are_probed_only_for_competitive_rows():
    common = {"term": 0, "weight": 1}
    rare = {"term": 1, "weight": 50}
    index = max_score.InvertedIndex(pa.array(995 * [[common]] + 5 * [[common, rare]]))
    probe_sizes = []
    original_probe = index.postings[0].probe
    index.postings[0].probe = lambda rows: probe_sizes.append(
        len(rows)
    ) or original_probe(rows)
    rows, scores = index.top([common, rare], np.arange(1000), 3)
    assert (rows.tolist(), scores.tolist()) == ([995, 996, 997], [2501] * 3)
    assert probe_sizes == [3, 5]


def test_search_without_relaxation_is_exact_with_ties_and_edge_case_rows(spark):
    valid_rows = assign_doc_ids(
        generate_random_vectors(200, 4)
        + 100 * [[1.0, 2.0, 3.0, 4.0]]
        + [[2.0**120, 1.0]]
    )
    edge_case_rows = assign_doc_ids([*INVALID_VECTORS, [0.0, 0.0], []], 900) + [
        valid_rows[0],
        (None, [1.0]),
    ]
    embeddings = create_embeddings_df(spark, valid_rows + edge_case_rows)
    actual = vp_tree.nearest_neighbours(
        embeddings,
        embeddings,
        5,
        relaxation=1,
        leaf_rows=4,
        shard_rows=120,
        block_queries=200,
    )
    actual, expected = sorted(actual.collect()), exact_top_k(
        dict(valid_rows), dict(valid_rows), cosine, 5
    )
    assert [x[:3] for x in actual] == [x[:3] for x in expected]
    assert [x[3] for x in actual] == pytest.approx([x[3] for x in expected], abs=1e-14)


def test_relaxation_reduces_comparisons_and_default_maintains_recall_on_full_shard():
    values = np.array(generate_random_vectors(vp_tree.SHARD_ROWS, 64))
    vectors = vp_tree.Vectors(
        np.arange(len(values)), values, np.linalg.norm(values, axis=1)
    )
    queries = vectors.take(np.arange(200))
    tree = vp_tree.build_tree(vectors, vp_tree.LEAF_ROWS)
    nearest = np.argsort(-(queries.values @ values.T) / vectors.lengths)[:, 1:6]
    ground_truth = {
        (query_id, vec_id)
        for query_id, neighbours in enumerate(nearest)
        for vec_id in neighbours
    }

    def measure_recall_and_comparisons(relaxation):
        search = vp_tree.TreeSearch(queries, 5, relaxation)
        return (
            len(ground_truth & set(zip(*search.run(tree)[:2]))) / len(ground_truth),
            search.n_compared,
        )

    exact, default, relaxed = map(
        measure_recall_and_comparisons, (1, vp_tree.RELAXATION, 20)
    )
    assert exact[0] == 1 and default[0] >= 0.9
    assert relaxed[1] < default[1] < exact[1]


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_than_k_candidates(spark, n_rows):
    embeddings = create_embeddings_df(
        spark, assign_doc_ids(generate_random_vectors(n_rows, 3))
    )
    quantized = max_score.quantize(embeddings, 64)
    assert (
        vp_tree.nearest_neighbours(embeddings, embeddings, 5, shard_rows=1).count()
        == n_rows
    )
    assert max_score.top_k(quantized, quantized, 5, shard_rows=1).count() == n_rows
    assert vp_tree.nearest_neighbours(embeddings.limit(0), embeddings, 5).isEmpty()

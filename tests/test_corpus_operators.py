import itertools
import random

import pytest

from lexwake.operators.corpus import counts, jaccard
from lexwake.operators.corpus.keyword_rules import keyword_rules
from lexwake.operators.corpus.term_pairs import similar_term_pairs
from lexwake.sources import corpus
from tests import brute_force
from tests.compare import assert_rows, get_physical_plan
from tests.costs import stage_costs
from tests.samples import (
    create_labels_df,
    create_lines_df,
    create_postings_df,
    generate_random_documents,
)


def test_term_category_jaccard_does_not_deduplicate_input(spark):
    # Each case is (assignment count, term count, expected score).
    cases = {"a": (1, 1, 1.0), "b": (2, 1, 2.0), "c": (2, 2, 0.0), "d": (2, 3, -6.0)}
    label_lines = [
        f"{name} {name} 1" for name, case in cases.items() for _ in range(case[0])
    ]
    vector_lines = [name + f" {name}:1" * case[1] for name, case in cases.items()]
    scores_df = jaccard.term_category_jaccard(
        corpus.parse_doc_vectors(create_lines_df(spark, vector_lines)),
        corpus.parse_doc_categories(create_lines_df(spark, label_lines)),
        corpus.parse_term_stems(
            create_lines_df(spark, [f"stem {name}" for name in cases])
        ),
    )
    assert_rows(scores_df, [(name, "stem", case[2]) for name, case in cases.items()])


def test_cooccurrence_count_uses_skew_join_for_hot_key(spark, configured):
    vectors_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, string(id), 'hot') AS doc_id",
        "array('t', sha1(string(id))) AS terms",
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(skew_join_conf):
        labels_df = create_labels_df(spark, {"hot": ["A"] * 500, "3": ["B"]})
        result_df = counts.count_cooccurrences(vectors_df, labels_df).filter(
            "term_id = 't'"
        )
        assert_rows(result_df, [("t", "A", 2000 * 500), ("t", "B", 1)])
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(("min_docs", "min_jaccard"), [(3, 0.3), (1, 0.1), (2, 0.5)])
def test_pruning_preserves_all_similar_pairs(spark, min_docs, min_jaccard):
    documents = generate_random_documents(seed=min_docs, n_docs=500, n_terms=120)
    docs_by_term = brute_force.build_inverted_index(documents)
    scored_pairs = [
        (
            a,
            b,
            len(docs_by_term[a] & docs_by_term[b]),
            brute_force.jaccard(docs_by_term[a], docs_by_term[b]),
        )
        for a, b in itertools.combinations(sorted(docs_by_term), 2)
    ]
    expected = [
        pair for pair in scored_pairs if pair[2] >= min_docs and pair[3] >= min_jaccard
    ]
    assert len(expected) > 20
    result_df = similar_term_pairs(
        create_postings_df(spark, documents), min_docs, min_jaccard
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize(("only_a", "only_b"), [(35, 35), (20, 50), (0, 70), (70, 0)])
def test_finds_pair_at_threshold_cooccurring_only_in_longest_documents(
    spark, only_a, only_b
):
    documents = {f"a{n}": ["a"] for n in range(only_a)} | {
        f"b{n}": ["b"] for n in range(only_b)
    }
    for n in range(30):
        documents[f"both{n}"] = [
            "a",
            "b",
            *(f"{n}-{k}" for k in range(int(10 * 1.12**n))),
        ]
    assert_rows(
        similar_term_pairs(create_postings_df(spark, documents)), [("a", "b", 30, 0.3)]
    )


def test_term_pairs_ignore_duplicates_and_null_terms_but_count_null_doc_id(spark):
    documents = {"1": ["", "x", "x", None], "": ["", "x", None], None: ["", "x", None]}
    postings_df = create_postings_df(spark, documents | {"2": ["x"], "3": [None]})
    assert_rows(
        similar_term_pairs(postings_df.union(postings_df)), [("", "x", 3, 0.75)]
    )
    assert_rows(similar_term_pairs(postings_df.filter("doc_id = '3'")), [])


def test_low_overlap_pairs_with_frequent_terms_are_pruned_before_lookup(spark):
    # Two groups of 20 terms (190 pairs each) that co-occur in 1/16 of the documents.
    documents = {}
    for doc in range(448):
        terms = [f"rare{k}" for k in range(20) if doc % 16 < 4]
        terms += [f"common{k}" for k in range(20) if doc % 16 >= 3]
        length = 70 if doc % 7 < 2 else 40
        documents[str(doc)] = terms + [f"{doc}-{k}" for k in range(length - len(terms))]
    pairs_df = similar_term_pairs(create_postings_df(spark, documents))
    with stage_costs(spark) as lookup_stages:
        assert len(pairs_df.collect()) == 2 * 190
    long_documents_per_term = 32, 104
    assert max(stage.shuffled_rows for stage in lookup_stages) <= 190 * sum(
        long_documents_per_term
    )


def test_keyword_rules_match_reference_greedy_search(spark):
    rng = random.Random(5)
    documents = generate_random_documents(seed=5, n_docs=150, n_terms=40)
    labels = {
        doc: set(rng.choices("ABCD", [9, 4, 2, 1], k=rng.randint(0, 2)))
        for doc in documents
    }
    labels |= {"without terms": {"A", "only here"}, "d3": {"rare"}}
    docs_by_term = brute_force.build_inverted_index(documents)
    expected = [
        (category, *step)
        for category, category_docs in brute_force.build_inverted_index(labels).items()
        for step in brute_force.keyword_rule(category_docs, docs_by_term)
    ]
    postings_df = create_postings_df(spark, documents)
    assert_rows(
        keyword_rules(postings_df.union(postings_df), create_labels_df(spark, labels)),
        expected,
    )

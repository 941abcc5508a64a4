"""Test weighted fair queueing against a reference water-filling allocation."""

from collections import Counter

import pytest

from lexwake.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests.llm.corpora import create_documents_df, split, collect_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight double"
MAX_DOC_TOKENS = 9


def compute_water_filling_allocation(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        active_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / (sum(active_weights.values()) or 1)
        newly_capped = {
            x: max_epochs * sizes[x]
            for x in active_weights
            if level * active_weights[x] > max_epochs * sizes[x]
        }
        if not newly_capped:
            return capped | {
                source: level * weight for source, weight in active_weights.items()
            }
        capped |= newly_capped


def test_sources_meet_targets_throughout_stream(spark):
    doc_counts = {"B": 20, "a": 900, "a0": 150, "é": 400, None: 300}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    rows = [
        (i, "w " * (1 + i % MAX_DOC_TOKENS), source) for i, source in enumerate(sources)
    ]
    docs = create_documents_df(spark, rows, "source string")
    weights = cyclic_weights(docs, (3, 1, 2))
    assert dict(weights.collect()) == dict(zip(doc_counts, (3, 1, 2, 3, 1)))

    sizes = Counter(source for _, text, source in rows for _ in split(text))
    budget = 1.5 * sizes.total()
    targets = compute_water_filling_allocation(
        sizes, dict(weights.collect()), budget, 2
    )
    plan = plan_mix(docs, weights, 1.5, max_epochs=2).collect()
    assert {x.source: x.source_size for x in plan} == sizes
    assert {x.source: x.target for x in plan} == pytest.approx(targets)
    assert max(len(x.positions) for x in plan) == 2

    emitted_tokens = Counter()
    stream = sorted((offset, x.size, x.source) for x in plan for offset in x.positions)
    for position, size, source in stream:
        assert position == emitted_tokens.total()
        emitted_tokens[source] += size
        assert (
            emitted_tokens[None] == targets[None]
            or abs(emitted_tokens["a"] - emitted_tokens[None]) <= MAX_DOC_TOKENS
        )
    assert emitted_tokens == pytest.approx(targets, abs=2 * MAX_DOC_TOKENS)

    repartitioned_plan = plan_mix(
        docs.repartition(5), weights, 1.5, max_epochs=2
    ).collect()
    assert sorted(repartitioned_plan, key=repr) == sorted(plan, key=repr)


def test_edge_case_rows_with_budget_exceeding_available_tokens(spark):
    rows = [(1, None, "a"), (2, " ", "a"), (None, "x y", "a"), (4, "w " * 200_000, "a")]
    rows += 2 * [(3, "twice", "a")] + [
        (5, "x", "zero"),
        (6, "x", "unlisted"),
        (7, "x", "null"),
    ]
    docs = create_documents_df(spark, rows, "source string")
    weights = spark.createDataFrame(
        [("a", 1.0), ("zero", 0.0), ("null", None)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(docs, weights, 10, max_epochs=2)
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    expected = {(None, "mine"): 2, (3, "mine"): 4, (4, "mine"): 2}
    assert Counter(collect_sorted_tuples(mixed, "doc_id", "position")) == expected
    assert (0,) in collect_sorted_tuples(apply_mix(docs, plan, "position"), "position")


def test_empty_input(spark):
    docs = create_documents_df(spark, [], "source string")
    assert plan_mix(docs, cyclic_weights(docs, [1]), 1).isEmpty()

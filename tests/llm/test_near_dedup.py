"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from lexwake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from lexwake.llm.shingles import MinHash, ShingleSets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_random_text,
    collect_sorted_tuples,
)


def make_corpus(width):
    words = generate_random_text(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 8)
    ]
    edited_variants = [
        apply_random_edits(generate_random_text(2, 50 * width), n, 1 + n % 5)
        for n in range(70)
    ]
    at_threshold = [
        generate_random_text(3, 39 + width),
        generate_random_text(3, 49 + width),
    ]
    below_threshold = [
        generate_random_text(4, 39 + width),
        generate_random_text(4, 50 + width),
    ]
    short_texts = ["One", "oNE\n", "one two", "É", "é", "", None, "go " * 9, "go " * 90]
    texts = (
        EDGE_CASE_TEXTS
        + sliding_windows[::-1]
        + edited_variants
        + at_threshold
        + below_threshold
        + short_texts
    )
    texts += 30 * [generate_random_text(5, 20)] + [
        generate_random_text(6, 40_000),
        apply_random_edits(generate_random_text(6, 40_000), 0, 100),
    ]
    id_edge_cases = 2 * [(900, generate_random_text(7, 20))] + [
        (900, "other"),
        (None, generate_random_text(5, 20)),
        (None, "alone"),
    ]
    return assign_doc_ids(texts) + id_edge_cases


def test_signatures_estimate_jaccard_similarity_regardless_of_batch():
    texts = [
        generate_random_text(1, 500),
        apply_random_edits(generate_random_text(1, 500), 0, 40),
    ]
    minhash = MinHash(shingle_words=2, bands=400)
    signature_a, signature_b = minhash.signatures(ShingleSets(pa.array(texts), 2))
    a, b = (brute_force.shingles(text, 2) for text in texts)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(a & b) / len(a | b), abs=0.03
    )
    other_batch = ShingleSets(
        pa.array(["", generate_random_text(2, 32_500), texts[0]]), 2
    )
    assert (minhash.signatures(other_batch)[2] == signature_a).all()


@pytest.mark.parametrize(("width", "block_nodes"), [(2, 3), (5, 128)])
def test_groups_match_brute_force(spark, width, block_nodes):
    rows = make_corpus(width)
    groups = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHash(width), block_nodes
    )
    expected = sorted(brute_force.near_duplicate_groups(rows, width), key=repr)
    assert (
        collect_sorted_tuples(groups, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_keeps_one_row_per_group(spark):
    text = generate_random_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (None, text),
        (5, None),
        (6, ""),
    ] + 2 * [(4, "a b")]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in (2, 4, 5, 6)
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()

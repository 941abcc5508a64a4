"""Test suffix sorting against ``sorted`` and duplicate span removal against brute force."""

import numpy as np
import pytest

from lexwake.llm.suffix_dedup import STRETCH_WINDOWS, remove_repeats
from lexwake.llm.suffix_sort import (
    HASH_BASE,
    HashedText,
    _merge_sort,
    build_suffix_array,
)
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_random_text,
)

DATA = (
    np.random.default_rng(0)
    .choice([0, 1, 255], 3000, p=[0.7, 0.2, 0.1])
    .astype(np.uint8)
)
WINDOW_BYTES = 11
START_OFFSETS = np.arange(len(DATA) - WINDOW_BYTES + 1)


def extract_windows(starts):
    return [
        (start // 700, DATA[start : start + WINDOW_BYTES].tobytes()) for start in starts
    ]


def test_merge_sort_orders_suffixes_using_hash_comparisons():
    sorted_offsets = _merge_sort(
        HashedText(DATA, WINDOW_BYTES), START_OFFSETS, START_OFFSETS // 700
    )
    assert extract_windows(sorted_offsets) == sorted(extract_windows(START_OFFSETS))


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["sound hash", "hash that collides"]
)
def test_suffix_array_is_unaffected_by_hash_collisions(base):
    sorted_offsets, is_duplicate = build_suffix_array(
        HashedText(DATA, WINDOW_BYTES, base), START_OFFSETS, START_OFFSETS // 700
    )
    actual = extract_windows(sorted_offsets)
    assert actual == sorted(extract_windows(START_OFFSETS))
    assert is_duplicate.tolist() == [a == b for a, b in zip([None, *actual], actual)]


def assert_matches_reference(spark, rows, min_bytes, **options):
    actual = remove_repeats(
        create_documents_df(spark, rows), min_bytes, **options
    ).collect()
    reference_results = remove_duplicate_spans([text for _, text in rows], min_bytes)
    expected = [(*row, *result, "mine") for row, result in zip(rows, reference_results)]
    actual = [
        (x.doc_id, x.text, list(map(tuple, x.spans)), bytes(x.kept), x.start)
        for x in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_boundaries_overlaps_and_edge_case_rows(spark):
    ascii_text = generate_random_text(1, 600).replace("é", "e")
    at_threshold = ascii_text[:400]
    below_threshold = ascii_text[400:799]
    split_passage = ascii_text[800:1400]
    long_text = generate_random_text(2, STRETCH_WINDOWS // 3)
    cross_chunk_span = long_text.encode()[STRETCH_WINDOWS - 300 : STRETCH_WINDOWS + 500]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"A{at_threshold}é",
            f"B{at_threshold}è",
            f"A{below_threshold}A",
            f"B{below_threshold}B",
            below_threshold,
            below_threshold,
        ],
        *[split_passage, split_passage[:300], split_passage[300:]],
        *[
            "z" * 400,
            "y" * 401,
            "xw" * 201,
            f"{generate_random_text(3, 90)}|{generate_random_text(4, 9)}|{generate_random_text(3, 90)}",
        ],
        *[
            long_text,
            cross_chunk_span.decode(errors="ignore"),
            apply_random_edits(generate_random_text(5, 900), 0, 8),
            generate_random_text(5, 900),
        ],
    ]
    id_edge_cases = 2 * [(50, generate_random_text(6, 100))] + [
        (50, generate_random_text(7, 100)),
        (None, f"no id {at_threshold}"),
    ]
    assert_matches_reference(spark, assign_doc_ids(texts) + id_edge_cases, 400)


def test_skewed_buckets_are_split_without_missing_duplicates(spark):
    passage = generate_random_text(1, 12)
    texts = [
        f"{generate_random_text(n % 50 + 2, 6)} {passage} {generate_random_text(n + 100, 6)}"
        for n in range(150)
    ]
    texts += ["ab " * n for n in range(10, 40)] + 20 * [generate_random_text(999, 30)]
    assert_matches_reference(spark, assign_doc_ids(texts), 40, bucket_windows=30)


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()

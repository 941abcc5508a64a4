"""Test the predefined queries and the pipeline on the smallest sample tables."""

import hashlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lexwake.llm import queries
from lexwake.llm.steps import store
from tests.compare import (
    PYTHON_OPERATORS,
    assert_matches_sql,
    assert_plan_excludes,
    writes_without,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def rows(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_token_digests_and_offsets(spark, small_dir, rows, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = {row["doc_id"]: tokenizer.encode(row["text"]).ids for row in rows}
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    lengths = [len(ids) + 1 for ids in encoded.values()]
    offsets = queries.token_file_checksums(spark, small_dir).drop("ids_crc32")
    assert sorted(offsets.collect()) == list(
        zip(encoded, accumulate(lengths, initial=0), lengths)
    )


def test_repeated_passages(spark, small_dir, rows):
    results = brute_force.remove_duplicate_spans([row["text"] for row in rows], 400)
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == [
        (
            row["doc_id"],
            n := len(row["text"].encode()),
            n - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for row, (spans, remaining) in zip(rows, results)
    ]


def test_top_k_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, small_dir), queries.EXACT_TOP_K_SQL, small_dir
    )


def test_approximate_neighbours_recall_is_at_least_90_percent(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    ground_truth = brute_force.exact_top_k(
        vectors, range(0, max(vectors) + 1, 50), brute_force.cosine, 5
    )
    actual = collect_sorted_tuples(
        queries.approximate_neighbours(spark, small_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(ground_truth)
    assert len(
        set(actual) & {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize("query", [queries.without_template_lines, queries.source_mix])
def test_returns_one_row_per_document_without_python_operators(
    spark, small_dir, rows, query
):
    with writes_without(PYTHON_OPERATORS):
        result = query(spark, small_dir)
    assert sorted(row.doc_id for row in result.collect()) == [
        row["doc_id"] for row in rows
    ]
    assert_plan_excludes(result, PYTHON_OPERATORS)


def test_each_pipeline_stage_with_edge_case_rows(
    spark, small_dir, rows, word_tokenizer
):
    edge_case_rows = assign_doc_ids(EDGE_CASE_TEXTS, 1000) + [(None, rows[0]["text"])]
    input_rows = [tuple(row.values()) for row in rows + rows[:3]] + [
        (*x, None, None, None) for x in edge_case_rows
    ]
    docs = create_documents_df(
        spark, input_rows, "lang string, source string, n_chars long"
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], small_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, filtered, cleaned, deduplicated, mixed = (
        Counter(collect_sorted_tuples(x, "doc_id", "text")) for x in results[:-1]
    )

    assert filtered < raw and filtered.total() > 0.85 * raw.total()
    assert cleaned.total() == filtered.total() and cleaned != filtered
    assert results[2].filter("n_chars != length(text)").isEmpty()
    groups = brute_force.near_duplicate_groups(list(cleaned), 5)
    assert deduplicated == Counter(
        row for row, group in zip(cleaned, groups) if row[0] == group[2]
    )
    assert set(mixed) < set(deduplicated) and set(mixed.values()) == {1, 2}
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in mixed.elements()
    ]
    assert collect_sorted_tuples(results[-1], "doc_id", "token_ids") == sorted(
        encoded, key=repr
    )


def test_pipeline_on_empty_tables(spark, small_dir, tmp_path, tokenizer_dir):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

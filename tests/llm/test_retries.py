"""Test that results stay correct when every Python task fails partway through its first attempt."""

import pytest
from pyspark import TaskContext

from lexwake.llm import (
    batches,
    kneser_ney,
    near_dedup,
    perplexity,
    suffix_dedup,
    token_files,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    assign_doc_ids,
    generate_random_text,
    collect_sorted_tuples,
)

ROWS = assign_doc_ids(
    apply_random_edits(generate_random_text(n % 5, 200), n, 1) for n in range(20)
)


@pytest.fixture
def docs(spark, monkeypatch):
    original_bounded = batches.bounded

    def fail_on_first_attempt(*args):
        for batch in original_bounded(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")

    for module in (kneser_ney, near_dedup, perplexity, suffix_dedup, token_files):
        monkeypatch.setattr(module, "bounded", fail_on_first_attempt)
    return create_documents_df(spark, ROWS)


def test_near_dedup_after_retry(docs):
    actual = collect_sorted_tuples(
        near_dedup.find_near_duplicate_groups(docs),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert sorted(actual) == brute_force.near_duplicate_groups(ROWS, 5)


def test_suffix_dedup_after_retry(docs):
    actual = suffix_dedup.remove_repeats(docs).orderBy("doc_id").collect()
    expected = brute_force.remove_duplicate_spans([text for _, text in ROWS], 400)
    assert [bytes(row.kept) for row in actual] == [
        remaining for _, remaining in expected
    ]


def test_perplexities_after_retry(docs, monkeypatch):
    retried = collect_sorted_tuples(
        perplexity.compute_perplexities(
            docs, kneser_ney.train(docs), broadcast_grams=10
        )
    )
    monkeypatch.undo()
    assert retried == collect_sorted_tuples(
        perplexity.compute_perplexities(docs, kneser_ney.train(docs))
    )


def test_token_files_after_retry(spark, docs, tmp_path, word_tokenizer):
    token_files.write_token_files(docs, f"{tmp_path}/tokens", word_tokenizer, end_id=1)
    actual = (
        token_files.read_token_files(spark, f"{tmp_path}/tokens")
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in actual] == list(range(20))
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]

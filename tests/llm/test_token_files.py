"""Tests for token file round trips and on-disk Parquet layout."""

import struct
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lexwake.llm.token_files import (
    Layout,
    read_checksums,
    read_token_files,
    write_token_files,
)
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    collect_sorted_tuples,
)

EOS_TOKEN_ID = 1
ROWS = (
    assign_doc_ids(
        EDGE_CASE_TEXTS
        + [generate_random_text(n, 40) for n in range(600)]
        + [generate_random_text(0, 30_000)],
        first=-3,
    )[::-1]
    + 2 * [(7, "the same row twice")]
    + [(None, "no id")]
)


@pytest.mark.parametrize(
    ("encoding", "on_disk"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_layout(
    spark, tmp_path, word_tokenizer, configured, encoding, on_disk
):
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(word_tokenizer)
    layout = Layout(encoding, row_group_bytes=16_384, page_rows=32)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_documents_df(spark, ROWS), path, word_tokenizer, EOS_TOKEN_ID, layout
        )

    rows = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (i, tokenizer.encode(text or "").ids + [EOS_TOKEN_ID]) for i, text in ROWS
    ]
    assert sorted(((x.doc_id, x.token_ids) for x in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert [x.doc_id for x in rows] == [None, *sorted(i for i, _ in ROWS[:-1])]

    files = [
        pq.ParquetFile(name) for name in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    token_stream = [
        x for file in files for ids in file.read()["token_ids"].to_pylist() for x in ids
    ]
    assert all(
        token_stream[x.start : x.start + x.n_tokens] == x.token_ids for x in rows
    )
    assert len(files) > 1 and max(file.num_row_groups for file in files) > 1
    chunk = files[0].metadata.row_group(0).column(3)
    assert (
        on_disk in chunk.encodings and chunk.has_offset_index and chunk.has_column_index
    )

    checksums = [
        (x.start, zlib.crc32(struct.pack(f"<{x.n_tokens}I", *x.token_ids)))
        for x in rows
    ]
    assert (
        sorted(collect_sorted_tuples(read_checksums(spark, path), "start", "ids_crc32"))
        == checksums
    )


def test_read_uses_predicate_pushdown_and_column_pruning(
    spark, tmp_path, word_tokenizer
):
    path = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, assign_doc_ids(["a b", "c"])),
        path,
        word_tokenizer,
        EOS_TOKEN_ID,
    )
    filtered_df = (
        read_token_files(spark, path).filter("doc_id = 1").select("start", "n_tokens")
    )
    assert filtered_df.collect() == [(3, 2)]
    assert "EqualTo(doc_id,1)" in get_physical_plan(
        filtered_df
    ) and "token_ids" not in get_physical_plan(filtered_df)


def test_write_accepts_empty_input_and_rejects_existing_path(
    spark, tmp_path, word_tokenizer
):
    path = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, []), path, word_tokenizer, EOS_TOKEN_ID
    )
    assert read_checksums(spark, path).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            create_documents_df(spark, []), path, word_tokenizer, EOS_TOKEN_ID
        )

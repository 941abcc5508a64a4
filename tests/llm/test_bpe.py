"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexwake.llm import bpe
from lexwake.llm.encoders import LibraryEncoder, RankArrayEncoder, word_pattern
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_random_text,
    collect_sorted_tuples,
)

TOKENIZER_EDGE_CASES = [
    "It's  A<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> 'S we'll 12³ ½",
    "ΟΔΟΣ Σ İstanbul ǅ ﬁ é ́x 가 Ꭰ ᲐᲑ",
    "a \x1c b  \x1f\x85c  d　  e ​  \n\n  f   ",
    "".join(random.Random(1).choices("etaoinshr", k=20_000)),
    " ".join("ab" * n for n in range(60, 70)),
    generate_random_text(2, 3000),
]
FRAGMENTS = [*" \n\t'sStTΣé1.!", "  ", "the", "ing", "<|endoftext|>", "́", " ", "😀"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request, tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return (
        RankArrayEncoder(tokenizer_json),
        LibraryEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
    )


def assert_matches_reference_tokenizer(codecs, texts):
    rank_encoder, library_encoder, reference = codecs
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded = rank_encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert library_encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert rank_encoder.decode(encoded).to_pylist() == decoded


def test_edge_case_and_long_texts_with_cold_and_warm_cache(codecs):
    for _ in range(2):
        assert_matches_reference_tokenizer(
            codecs, EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES
        )


def test_unicode_scripts_match_reference(codecs):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x20000, 11),
    ]
    assert_matches_reference_tokenizer(
        codecs, [f"a{chr(x)}{chr(x)}1 {chr(x)}!" for x in code_points]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_arbitrary_texts_match_reference(codecs, texts):
    assert_matches_reference_tokenizer(codecs, texts)


def test_decoding_skips_null_and_unknown_ids(codecs):
    rank_encoder, _, reference = codecs
    decoded = rank_encoder.decode(
        pa.array([[160, None, -1, 10**6, 300], None, []], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [reference.decode([160, 300]), "", ""]


def test_rejects_unsupported_tokenizer(word_tokenizer):
    spec = json.loads(Path(word_tokenizer).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="supported"):
        word_pattern(spec | {"normalizer": {"type": "NFKC"}})


def test_byte_level_round_trip_is_lossless_and_preserves_rows_and_columns(
    spark, tokenizer_dir
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = (
        assign_doc_ids(EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES)
        + 2 * [(None, "twice")]
        + [(99, "long " * 600_000)]
    )
    decoded = bpe.decode(bpe.encode(create_documents_df(spark, rows), path), path)
    expected = [(doc_id, text or "", "mine") for doc_id, text in rows]
    assert collect_sorted_tuples(decoded, "doc_id", "decoded", "value") == sorted(
        expected, key=repr
    )


def test_empty_input(spark, word_tokenizer):
    assert bpe.round_trip(create_documents_df(spark, []), word_tokenizer).isEmpty()

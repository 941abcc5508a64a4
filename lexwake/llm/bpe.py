"""Byte-pair encoding and decoding of documents, using ``mapInArrow`` with no shuffle.

Rows are processed independently, without deduplication, and keep their other columns. Output
columns replace input columns of the same name. See :mod:`lexwake.llm.bpe_merges` for the merging.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lexwake.llm.batches import bounded
from lexwake.llm.encoders import ENCODE_BATCH_BYTES, RankArrayEncoder, broadcast_encoder

_TOKEN_IDS = StructField("token_ids", ArrayType(IntegerType()))
_DECODED = StructField("decoded", StringType())


def _with_encoder_column(
    df: DataFrame,
    tokenizer_path: str,
    input_col: str,
    output_fields: list[StructField],
    compute: Callable[[RankArrayEncoder, pa.Array], list[pa.Array]],
) -> DataFrame:
    get_encoder = broadcast_encoder(df.sparkSession, tokenizer_path, RankArrayEncoder)
    df = df.drop(*(field.name for field in output_fields))
    schema = StructType([*df.schema, *output_fields])
    positional_names = [f"c{i}" for i in range(len(df.columns))]
    input_col = positional_names[df.columns.index(input_col)]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, input_col, ENCODE_BATCH_BYTES):
            yield pa.record_batch(
                [*batch.columns, *compute(get_encoder(), batch[input_col])],
                schema.names,
            )

    return df.toDF(*positional_names).mapInArrow(append_columns, schema)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's encoding of the full ``text``.

    There is no truncation or padding, and no special tokens are added; those already in the text
    get their own ids. A null or empty text gives an empty list.
    """
    return _with_encoder_column(
        docs,
        tokenizer_path,
        "text",
        [_TOKEN_IDS],
        lambda encoder, x: [encoder.encode(x)],
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; see :meth:`RankArrayEncoder.decode`."""
    return _with_encoder_column(
        encoded,
        tokenizer_path,
        "token_ids",
        [_DECODED],
        lambda encoder, x: [encoder.decode(x)],
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass."""

    def encode_and_decode(encoder: RankArrayEncoder, texts: pa.Array) -> list[pa.Array]:
        id_lists = encoder.encode(texts)
        return [id_lists, encoder.decode(id_lists)]

    return _with_encoder_column(
        docs, tokenizer_path, "text", [_TOKEN_IDS, _DECODED], encode_and_decode
    )

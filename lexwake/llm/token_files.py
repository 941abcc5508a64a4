"""Parquet storage for token ids that supports selective reads by a training data loader.

Read in part-number order, the files form one token stream sorted by ascending ``doc_id``. Each row
is a document: ``doc_id``, ``file_offset`` (its token offset within the file), ``n_tokens`` and the
``token_ids`` array. The first three can be read without scanning ``token_ids``. Because rows are
sorted, row group statistics and page indexes prune a lookup by id or position to a few pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexwake.llm.batches import bounded, lengths_to_offsets
from lexwake.llm.documents import ROW_KEY, select_keyed_texts
from lexwake.llm.encoders import ENCODE_BATCH_BYTES, LibraryEncoder, broadcast_encoder
from lexwake.llm.steps import shuffle_cleanup
from lexwake.scaling.joins import broadcast_if_small

FILE_SCHEMA = "doc_id long, file_offset long, n_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class Layout:
    """Parquet file layout settings. ``encoding`` is ``dictionary`` or ``delta``."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always adds page indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 16),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: Layout = Layout(),
) -> None:
    """Encode each full text with the ``tokenizers`` library, append ``end_id``, and write Parquet.

    Texts are range-partitioned and sorted before encoding, since they are smaller than their token
    ids. Fails if ``path`` exists. Null or empty text produces only ``end_id``. Null document ids
    sort first, and rows with duplicate ids are all written, ordered by text hash. Other columns are
    ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, LibraryEncoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in bounded(batches, "text", ENCODE_BATCH_BYTES):
            encoded = encoder().encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            )
            offsets = lengths_to_offsets(encoded.value_lengths().to_numpy() + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids
                    ),
                }
            )
            tokens_written += len(ids)

    sorted_texts = (
        select_keyed_texts(docs)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    writer = sorted_texts.mapInArrow(encode_partition, FILE_SCHEMA).write
    with shuffle_cleanup(docs.sparkSession):
        writer.options(maxRecordsPerFile=0, **layout.writer_options()).parquet(path)


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(FILE_SCHEMA).parquet(path).select("*", "_metadata.file_name")
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, file_tokens, file_start)`` without scanning ``token_ids``.

    ``file_start`` is the file's offset in the token stream.
    """
    totals = (
        _read_rows(spark, path)
        .groupBy("file_name")
        .agg(F.sum("n_tokens").alias("file_tokens"))
    )
    running_total = F.sum("file_tokens").over(
        Window.orderBy(F.length("file_name"), "file_name")
    )
    return totals.withColumn("file_start", running_total - F.col("file_tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is the global token offset.

    Filters on ``doc_id`` or ``n_tokens`` and column projections are pushed down to the Parquet scan.
    """
    manifest = broadcast_if_small(read_manifest(spark, path))
    start = (F.col("file_start") + F.col("file_offset")).alias("start")
    joined = _read_rows(spark, path).join(manifest, "file_name")
    return joined.select("doc_id", start, "n_tokens", "token_ids")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)`` for each document.

    The CRC-32 is computed over the token ids as little-endian 32-bit integers.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (
                batch["token_ids"]
                .values.to_numpy()
                .view(np.uint32)
                .astype("<u4", copy=False)
            )
            checksums = [
                zlib.crc32(ids[a:b])
                for a, b in pairwise(batch["token_ids"].offsets.tolist())
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums)
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).mapInArrow(compute_checksums, schema)

"""Batch encoders that convert texts to token ids using a byte-level BPE ``tokenizer.json``."""

from __future__ import annotations

import json
import string
import unicodedata
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lexwake.llm.batches import as_bytes, from_bytes, lengths_to_offsets
from lexwake.llm.bpe_merges import MergeTable

CACHE_BYTES = 32 * 2**20
ENCODE_BATCH_BYTES = 4 * 2**20

# Pre-tokenizer patterns for the two supported formats: leading space and end-of-word suffix.
LEADING_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
END_OF_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
END_OF_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
_LETTER, _PUNCTUATION, _MAYBE_SPACE = 1, 2, 3
_ID_BYTES = 4
# Scripts that are stable across the Unicode versions in use: Latin, Greek, Cyrillic, common
# punctuation, kana, the basic CJK ideographs and Hangul syllables.
_STABLE_UNICODE_RANGES = (
    r"\x00-\u02ff\u0386-\u04ff\u2010-\u205e\u3041-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
)


def _lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point."""
    unused = iter(range(256, 512))
    return [
        chr(x if chr(x).isprintable() and x != 0x20 else next(unused))
        for x in range(256)
    ]


def word_pattern(spec: dict) -> str:
    """Return the pre-tokenizer regex. Raises ``ValueError`` for an unsupported tokenizer."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_standard_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and not any(
            " " in x["content"] or any(map(x.get, token_flags))
            for x in spec["added_tokens"]
        )
        and (byte_level.get("type"), byte_level.get("add_prefix_space"))
        == ("ByteLevel", False)
        and (spec["decoder"] or byte_level)["type"] == "ByteLevel"
    )
    if (
        is_standard_bpe
        and byte_level["use_regex"]
        and not splits
        and not spec["normalizer"]
    ):
        return LEADING_SPACE_PATTERN
    if (
        is_standard_bpe
        and [split.get("pattern") for split in splits]
        == [{"Regex": END_OF_WORD_PATTERN}]
        and (spec["normalizer"] or {}).get("normalizers") == END_OF_WORD_NORMALIZERS
        and not byte_level["use_regex"]
    ):
        return END_OF_WORD_PATTERN
    raise ValueError(
        "only byte-level BPE with leading spaces or marked word ends is supported"
    )


def _byte_kinds(reserved: str) -> bytes:
    """Build a byte-to-kind lookup table, excluding punctuation ``reserved`` by added tokens."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(set(string.punctuation.encode()) - set(reserved.encode()))] = (
        _PUNCTUATION
    )
    kinds[list(string.ascii_letters.encode())] = _LETTER
    kinds[_WHITESPACE_LEAD_BYTES] = _MAYBE_SPACE
    return kinds.tobytes()


class Encoder:
    """Base encoder that splits texts into independent chunks and encodes each distinct chunk once.

    A chunk starts at a space not followed by whitespace, or at punctuation after a letter; no word
    spans either boundary in the supported formats. About ``CACHE_BYTES`` of chunks and their ids
    are cached across batches.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        reserved = "".join(
            token.content for token in self.library.get_added_tokens_decoder().values()
        )
        self._byte_kinds = _byte_kinds(reserved)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in full without adding special tokens. Null is treated as empty."""
        data, offsets = as_bytes(texts.fill_null(""))
        kinds = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & (kinds[1:] != _MAYBE_SPACE)
        is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_bytes(data, chunk_offsets, pa.string()).dictionary_encode()
        packed_ids, id_offsets = as_bytes(
            self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        )
        id_offsets = id_offsets[np.searchsorted(chunk_offsets, offsets)] // _ID_BYTES
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), packed_ids.view(np.int32)
        )

    def _recall_or_encode(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's ids as packed int32 bytes, encoding only the cache misses."""
        batch_indices = pc.index_in(self._known, chunks)
        hit_indices = batch_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        flat_ids, offsets = self._encode_chunks(
            new_chunks.to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = from_bytes(flat_ids, _ID_BYTES * offsets, pa.binary())
        ids = pa.concat_arrays(
            [self._known_ids.filter(batch_indices.is_valid()), new_ids]
        )
        if self._known.nbytes + self._known_ids.nbytes < CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_chunks])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated int32 ids of all chunks, and the offsets of each chunk."""
        raise NotImplementedError


class LibraryEncoder(Encoder):
    """Encoder that delegates chunk encoding to the ``tokenizers`` library."""

    CHUNKS_PER_CALL = 1024

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        lengths = np.zeros(len(chunks), np.int64)
        for start in range(0, len(chunks), self.CHUNKS_PER_CALL):
            batch = chunks[start : start + self.CHUNKS_PER_CALL]
            encoding = self.library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            chunk_indices = np.array(encoding.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                chunk_indices, minlength=len(batch)
            )
        return np.array(ids, np.int32), lengths_to_offsets(lengths)


class RankArrayEncoder(Encoder):
    """Encoder backed by :class:`MergeTable`. Both encoding and decoding match ``tokenizers``."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        word_suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocabulary[symbol] for symbol in byte_alphabet()])
        self._final_ids = np.array(
            [vocabulary[symbol + word_suffix] for symbol in byte_alphabet()]
        )

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_pattern = (
            "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_added = regex.compile(f"({added_pattern})").split
        self._is_unusual = regex.compile(
            f"[^{_STABLE_UNICODE_RANGES}]|{added_pattern}"
        ).search
        self._find_words = regex.compile(word_pattern(spec)).findall
        self._folds_case = spec["normalizer"] is not None

        self._restores_bytes = spec["decoder"] is not None
        byte_decoder = {
            ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())
        }
        table, charset = (
            (byte_decoder, "latin-1") if self._restores_bytes else ({}, "utf-8")
        )
        id_to_bytes = {
            token_id: x.translate(table).encode(charset)
            for x, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _words(self, chunk: str) -> list[str]:
        """Normalise a chunk and split it into words, keeping each added token as a single word."""
        if self._is_unusual(chunk):
            return [
                word
                for part in self._around_added(chunk)
                for word in self._rare_words(part)
            ]
        if self._folds_case:
            # The library lowercases each character separately, so it never emits a final sigma.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return self._find_words(chunk)

    def _rare_words(self, part: str) -> list[str]:
        """Split with the library, whose Unicode tables differ from Python's for rare scripts."""
        if part in self._added:
            return [part]
        if self._folds_case:
            part = self.library.normalizer.normalize_str(part)
        return [
            part[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(part)
        ]

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words_by_chunk = list(map(self._words, chunks))
        words = pa.array(list(chain.from_iterable(words_by_chunk)), pa.string())
        data, offsets = as_bytes(words)
        parts = self._inner_ids[data]
        parts[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]

        is_active = np.ones(len(parts), bool)
        for i in np.flatnonzero(
            pc.is_in(words, pa.array(list(self._added), pa.string()))
        ):
            parts[offsets[i]] = self._added[words[i].as_py()]
            is_active[offsets[i] + 1 : offsets[i + 1]] = False
        ids, offsets = self._merges.merge(
            parts[is_active], lengths_to_offsets(is_active)[offsets]
        )
        return ids, offsets[lengths_to_offsets(_lengths(words_by_chunk))]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, including special tokens.

        If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown ids are
        skipped, a null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.drop_null())
        joined = pc.binary_join(tokens, b"" if self._restores_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, encoder_cls: type[Encoder]
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter that lazily builds one encoder per worker.

    The file is read on the driver, and its size depends only on the vocabulary.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    word_pattern(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = encoder_cls(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder

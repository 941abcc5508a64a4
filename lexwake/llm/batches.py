"""Arrow and NumPy helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 * 2**20

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def bounded(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about ``max_bytes`` bytes or list items in ``column``."""
    for batch in batches:
        is_list = pa.types.is_list(batch[column].type)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(batch[column])
        sizes = lengths.fill_null(0).to_numpy()
        for start, end in zip(*find_run_bounds(np.cumsum(sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by an integer ``key`` so that no key spans two batches.

    Unlike ``applyInArrow``, this can yield thousands of small groups in a single batch.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = find_run_bounds(batch[key].to_numpy())[0][-1]
        if last_run_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs in which all columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each item's start, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array; the inverse of :func:`as_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return tokens.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split like :func:`split_words`, but return a 64-bit hash in place of each word.

    Words of up to 15 bytes are read as two integers and hashed in one vectorised pass.
    """
    data, offsets = as_bytes(texts)
    in_word = (data > 0x0D) & (data != 0x20) | (data < 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    padded = data.tobytes() + bytes(16)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    head = uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    tail = uint64_view[starts + 8] & _LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
    hashes = splitmix64(head + splitmix64(tail << 8 | lengths.astype(np.uint64)))
    long_indices = np.flatnonzero(lengths > 15)
    long_words = (
        padded[i : i + n]
        for i, n in zip(starts[long_indices].tolist(), lengths[long_indices].tolist())
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

"""Word shingle sets and MinHash signatures for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lexwake.llm.batches import (
    find_run_bounds,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)

_HASH_BATCH_SIZE = 32_768


class ShingleSets:
    """The distinct ``width``-word shingles of each text, after ASCII lowercasing.

    A shorter, non-empty text yields one shingle. Shingles get unique ids within the batch, so hash
    collisions cannot affect overlaps. ``hashes`` maps each id to a value stable across batches.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        words, n_words = split_words(pc.ascii_lower(texts))
        words = words.dictionary_encode()
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocabulary, b""]), np.uint64
        )

        # Pad short texts with the empty word.
        offsets = lengths_to_offsets(np.maximum(n_words, width))
        word_ids = np.full(offsets[-1], len(vocabulary))
        word_ids[concat_ranges(offsets[:-1], n_words)] = words.indices.to_numpy()
        n_shingles = np.where(n_words > 0, np.diff(offsets) - width + 1, 0)
        starts = concat_ranges(offsets[:-1], n_shingles)

        shingle_ids = word_ids[starts]
        self.hashes = word_hashes
        for position in range(1, width):
            shingle_ids, pairs = pd.factorize(
                shingle_ids * len(word_hashes) + word_ids[starts + position]
            )
            prefix_ids, last_word_ids = np.divmod(pairs, len(word_hashes))
            self.hashes = (
                splitmix64(self.hashes[prefix_ids]) + word_hashes[last_word_ids]
            )

        packed_keys = np.sort(
            np.repeat(np.arange(len(texts)) << 32, n_shingles) | shingle_ids
        )
        packed_keys = packed_keys[find_run_bounds(packed_keys)[0]]
        self.owners = packed_keys >> 32
        self.numbers = packed_keys & 0xFFFFFFFF
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self._offsets = lengths_to_offsets(self.sizes)
        self._marks = np.zeros(len(self.hashes), bool)

    def overlaps(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles a text shares with each candidate. Candidates must be non-empty."""
        shingle_ids = self.numbers[
            self._offsets[text_index] : self._offsets[text_index + 1]
        ]
        self._marks[shingle_ids] = True
        is_shared = self._marks[
            self.numbers[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marks[shingle_ids] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Texts are linked if their shingle sets have a Jaccard similarity of at least ``percent``. A pair
    with similarity ``s`` matches in no band with probability ``(1 - s ** rows) ** bands``: with the
    defaults, 5e-6 at 0.8 and 6e-9 at 0.85. A lower ``percent`` needs fewer ``rows``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return a row per text, with one byte of its minimum under each multiply-add-shift hash."""
        hash_params = splitmix64(
            np.arange(1, 2 * self.n_hashes + 1) + (self.seed << 32)
        ).reshape(-1, 2)
        min_hashes = np.full(
            (self.n_hashes, len(sets.sizes)), np.iinfo(np.uint64).max, np.uint64
        )
        for start in range(0, len(sets.numbers), _HASH_BATCH_SIZE):
            chunk = slice(start, start + _HASH_BATCH_SIZE)
            keys = sets.hashes[sets.numbers[chunk]] >> 32
            text_starts = find_run_bounds(sets.owners[chunk])[0]
            values = np.empty_like(keys)
            minima = np.empty((self.n_hashes, len(text_starts)), np.uint64)
            for (factor, addend), row in zip(hash_params, minima):
                np.add(np.multiply(keys, factor, out=values), addend, out=values)
                np.minimum.reduceat(values, text_starts, out=row)
            text_indices = sets.owners[chunk][text_starts]
            min_hashes[:, text_indices] = np.minimum(
                min_hashes[:, text_indices], minima
            )
        return np.ascontiguousarray((min_hashes.T >> 32).astype(np.uint8))

    def likely_partners(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidate matches for ``signature``, most similar first.

        A candidate must share a band, and its number of matching hashes must be no more than five
        standard deviations below the mean for a pair at the similarity threshold.
        """
        threshold = self.percent / 100
        min_matches = self.n_hashes * threshold - 5 * math.sqrt(
            self.n_hashes * threshold * (1 - threshold)
        )
        matches = other_signatures == signature
        n_matches = np.count_nonzero(matches, axis=1)
        candidates = np.flatnonzero(n_matches >= min_matches)
        candidates = candidates[
            matches[candidates]
            .reshape(-1, self.bands, self.rows)
            .all(axis=2)
            .any(axis=1)
        ]
        return candidates[np.argsort(-n_matches[candidates], kind="stable")]

    def are_linked(
        self, sets: ShingleSets, text_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Check each candidate's exact Jaccard similarity to the text against the threshold."""
        n_shared = sets.overlaps(text_index, candidates)
        return 100 * n_shared >= self.percent * (
            sets.sizes[text_index] + sets.sizes[candidates] - n_shared
        )

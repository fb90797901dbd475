"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from segue.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    mix64,
)
from segue.llm.words import extend_ngram_hashes, hash_words, hash_ngrams

EMPTY_BIN = np.uint64(2**64 - 1)
_VALUE_BITS = 48
_MAX_BANDS = 48


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``bands`` bands of ``rows`` values. Sets sharing a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the most selective banding that stays within ``miss_rate`` at this similarity."""
        for rows in range(16, 0, -1):
            collision_prob = similarity**rows
            bands = (
                1
                if collision_prob == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            )
            if bands <= _MAX_BANDS:
                break
        return cls(bands, rows)

    def buckets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        sketches = compute_similarity_sketches(
            elements, offsets, self.bands * self.rows
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = extend_ngram_hashes(keys, sketches[:, row :: self.rows])
        return keys


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and row offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle of
    all its words; a text without words yields none.
    """
    word_hashes, word_offsets = hash_words(texts, lower=True)
    shingles, offsets, _ = hash_ngrams(word_hashes, word_offsets, width)
    word_counts = np.diff(word_offsets)
    is_short = (word_counts > 0) & (word_counts < width)
    short_starts = word_offsets[:-1][is_short]
    short_hashes = word_hashes[short_starts]
    for i in range(1, width - 1):
        has_word = word_counts[is_short] > i
        short_hashes[has_word] = extend_ngram_hashes(
            short_hashes[has_word], word_hashes[short_starts[has_word] + i]
        )
    shingles = np.insert(shingles, offsets[:-1][is_short], short_hashes)
    offsets = sizes_to_offsets(np.diff(offsets) + is_short)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][word_counts > 0]] = True
    return shingles[distinct_mask], sizes_to_offsets(row_sums(distinct_mask, offsets))


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute one sketch per set. Two sets match in a bin with probability equal to their Jaccard index.

    In each of the first ``size`` passes, every element is hashed into one bin, and each bin keeps
    its minimum (pass, hash). In pass ``size + b`` all elements go to bin b, so every bin of a
    non-empty set is filled. The fraction of matching bins satisfies the same Chernoff bounds as
    independent MinHashes, using O(size log size + elements) hashes per set instead of
    O(size * elements).
    """
    sketches = np.full((len(offsets) - 1, size), EMPTY_BIN)
    set_indices = offsets_to_row_indices(offsets)
    completed_passes = 0
    while len(elements):
        # Later passes never overwrite earlier ones, so passes can be batched for small sets.
        passes = np.arange(
            completed_passes,
            min(completed_passes + 1 + completed_passes // 2, 2 * size),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + (passes + 1) * GOLDEN_GAMMA)
        bins = ((hashes >> 32) * np.uint64(size)) >> 32
        is_fill_pass = passes[:, 0] >= size
        bins[is_fill_pass] = passes[is_fill_pass] - np.uint64(size)
        values = (hashes & np.uint64(2**_VALUE_BITS - 1)) | (passes << _VALUE_BITS)
        flat_indices = bins.view(np.int64) + set_indices * size
        np.minimum.at(
            sketches.reshape(-1), flat_indices.reshape(-1), values.reshape(-1)
        )
        has_empty_bin = (sketches.max(axis=1) == EMPTY_BIN)[set_indices]
        elements = elements[has_empty_bin]
        set_indices = set_indices[has_empty_bin]
        completed_passes += len(passes)
    return sketches


def compute_set_fingerprints(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint per set, as two 64-bit columns, for testing set equality."""
    return np.column_stack(
        [row_sums(elements, offsets), row_sums(mix64(elements), offsets)]
    )

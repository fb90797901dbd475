"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    sizes_to_offsets,
    ranges,
    row_sums,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of all words in a buffer of concatenated texts."""
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = is_word_byte[:-1]
    next_in_word = is_word_byte[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def hash_words(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and each text's offset into them. ``lower`` lowercases ASCII first."""
    data, offsets = from_binary(pc.ascii_lower(texts) if lower else texts)
    starts, ends = find_word_spans(data, offsets)
    return _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hashes of the n-grams formed by appending one word to each prefix."""
    return mix64(prefix_hashes * GOLDEN_GAMMA + word_hashes)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, per-text offsets and first-word indices of all ``width``-word n-grams."""
    hashes = word_hashes
    for shift in range(1, width):
        hashes = extend_ngram_hashes(hashes[:-1], word_hashes[shift:])
    ngram_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    ngram_starts = ranges(offsets[:-1], ngram_counts)
    return hashes[ngram_starts], sizes_to_offsets(ngram_counts), ngram_starts


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        blocks = (
            uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix64(mix64(blocks) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_span_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_span_indices] - 1) // 8
    block_offsets = 8 * ranges(np.ones_like(tail_block_counts), tail_block_counts)
    span_indices = np.repeat(long_span_indices, tail_block_counts)
    tail_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_span_indices] += row_sums(
        tail_hashes, sizes_to_offsets(tail_block_counts)
    )
    return hashes

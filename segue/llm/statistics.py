"""Text statistics and the features derived from them for the quality models."""

from collections.abc import Mapping
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from segue.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from segue.llm.words import hash_words, hash_ngrams

REPEAT_NGRAM_SIZE = 5

# Byte values in each character class. Multi-byte characters are counted once, by their lead byte.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": bytes(b for b in range(0x80) if not bytes([b]).isspace())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": (ascii_lowercase + ascii_uppercase).encode() + _UTF8_LEAD_BYTES,
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in c for c in _CHARACTER_CLASSES.values()] for b in range(256)], float
)

COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)

# Each feature is (numerator, denominator, monotonic constraint). The constraint sets how quality
# may change as the ratio grows: -1 non-increasing, +1 non-decreasing, 0 unconstrained.
FEATURES = {
    "word_length": ("word_chars", "n_words", 0),
    "symbols_per_word": ("n_symbols", "n_words", -1),
    "letter_share": ("n_letters", "word_chars", +1),
    "capital_share": ("n_capitals", "n_letters", -1),
    "digit_share": ("n_digits", "word_chars", 0),
    "exclamations_per_word": ("n_exclamations", "n_words", -1),
    "stops_per_word": ("n_stops", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "dup_line_share": ("n_dup_lines", "n_lines", -1),
    "repeat_share": ("n_repeat_words", "n_words", -1),
    "stutter_share": ("n_stutters", "n_words", -1),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text. All counts are 0 for a null text.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines
    are ignored; ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words``
    counts words in a 5-gram that occurs more than once in the text, and ``n_stutters`` counts
    words equal to the previous word.
    """
    data, offsets = from_binary(texts)
    byte_counts = np.zeros((len(texts), 256))
    line_counts, distinct_line_counts = np.zeros((2, len(texts)), np.int64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        byte_counts[row] = np.bincount(data[start:end], minlength=256)
        nonblank_lines = [
            line for line in data[start:end].tobytes().split(b"\n") if line.strip()
        ]
        line_counts[row], distinct_line_counts[row] = len(nonblank_lines), len(
            set(nonblank_lines)
        )
    word_hashes, word_offsets = hash_words(texts)
    # Salt the hashes with the row index so that words from different texts don't match.
    word_hashes += offsets_to_row_indices(word_offsets).view(np.uint64) * GOLDEN_GAMMA
    return {
        "n_words": np.diff(word_offsets),
        **dict(
            zip(
                _CHARACTER_CLASSES,
                (byte_counts @ _BYTE_CLASS_MATRIX).astype(np.int64).T,
            )
        ),
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": row_sums(
            _repeated_ngram_mask(word_hashes, word_offsets), word_offsets
        ),
        "n_stutters": row_sums(~run_start_mask(word_hashes), word_offsets),
    }


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry of ``FEATURES``."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator, _ in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _repeated_ngram_mask(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, _, ngram_starts = hash_ngrams(word_hashes, offsets, REPEAT_NGRAM_SIZE)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(ngram_hashes[order]))
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    mask = np.zeros(len(word_hashes), bool)
    for shift in range(REPEAT_NGRAM_SIZE):
        mask[repeated_starts + shift] = True
    return mask

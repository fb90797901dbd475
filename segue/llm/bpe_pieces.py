"""Vectorised pre-tokenization: split texts into the pre-tokens that BPE encodes independently.

A pre-token is a run of letters, numbers or other symbols with an optional leading space; a run of
whitespace; an English contraction; or a special token.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from segue.llm.arrays import ranges, run_start_mask

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Finds pre-token boundaries. Character classes are computed on first use and cached."""

    def __init__(self, special_tokens: Sequence[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.zeros(0x110000, np.uint8)
        self._learn(np.arange(0x80))

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-tokens in the concatenated UTF-8 texts."""
        starts, ends = self._special_spans(data, offsets)
        # Pre-tokens never cross text or special token boundaries. The padding allows lookahead.
        hard_boundary = np.zeros(len(data) + 3, bool)
        hard_boundary[offsets] = hard_boundary[starts] = hard_boundary[ends] = True
        classes = self._byte_classes(data)
        is_boundary = hard_boundary.copy()
        is_boundary[: len(data)] |= run_start_mask(classes)

        # Split off the last whitespace character before a word. If it is a space, attach it to
        # the word.
        is_space = classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~hard_boundary[1 : len(data)]
        )
        is_boundary[last_space[data[last_space] == 0x20] + 1] = False
        for _ in range(2):
            last_space -= (data[last_space] & 0xC0) == 0x80
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        apostrophes = apostrophes[is_boundary[apostrophes]]
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[~hard_boundary[matches + i]]
                matches = matches[data[matches + i] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_boundary[ranges(starts + 1, ends - starts - 1)] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw, spans = data.tobytes(), []
        if self._special.search(raw):
            for start, end in pairwise(offsets.tolist()):
                spans += [
                    match.span() for match in self._special.finditer(raw, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        classes = self._classes[:256].take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(np.unique(code_points[self._classes[code_points] == _UNSEEN]))
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(self._classes[code_points], byte_lengths)
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify code points by probing ``tokenizers`` and cache the results.

        Unicode versions disagree on new characters, so the reference library is authoritative.
        """
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in code_points.tolist():
            probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
            matches = (
                char_class
                for char_class, probe in probes
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)

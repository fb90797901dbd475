"""Speculative byte-level BPE: match the longest tokens, verify them, and fall back to merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, 2023). This check can be vectorised over
all pairs in all words without applying the merges.
"""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from segue.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_start_mask,
)

# Words are processed in lockstep, so longer ones are merged individually to avoid stragglers.
_LONG_WORD_THRESHOLD = 128
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id: 256 single bytes, one token per merge in order, then special tokens."""

    tokens: list[bytes]
    merges: np.ndarray

    @property
    def n_ordinary(self) -> int:
        return 256 + len(self.merges)

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local ``tokenizer.json`` for plain byte-level BPE. Only the driver reads it."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = sorted(config["added_tokens"], key=lambda token: token["id"])
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or config["normalizer"]
            or any(model.get(option) for option in unsupported)
            or any(
                token[flag]
                for token in added
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} isn't plain byte-level BPE")
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        token_ids = [vocab[left + right] for left, right in pairs] + [
            token["id"] for token in added
        ]
        if token_ids != list(range(256, 256 + len(token_ids))):
            raise ValueError(f"the ids of {path} don't follow the order of its merges")
        token_strings = sorted(vocab, key=vocab.get)[: 256 + len(pairs)]
        byte_decoder = _byte_alphabet()
        tokens = [
            token.translate(byte_decoder).encode("latin-1") for token in token_strings
        ]
        merges = np.array(
            [[vocab[left], vocab[right]] for left, right in pairs], np.int32
        )
        return cls(
            tokens + [token["content"].encode() for token in added],
            merges.reshape(-1, 2),
        )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the space and unprintable bytes they represent.

    Tokenizer files store all other bytes as their own code points.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, 256))


class WordEncoder:
    """BPE encoder with per-task lookup tables. Ids follow merge order, so they double as ranks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        n_ordinary = vocabulary.n_ordinary
        tokens = vocabulary.tokens
        merges = vocabulary.merges.astype(np.int64)
        self._sizes = np.array([len(token) for token in tokens])
        self._byte_tokens = np.argsort([token[0] for token in tokens[:256]])
        self._parts = np.concatenate([np.tile(np.arange(256)[:, None], 2), merges])
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])

        # A token is unreachable if its own bytes don't encode to it, so exclude it from matching.
        reachable = np.ones(len(tokens), bool)
        reachable[256:n_ordinary] = self.compatible(
            *merges.T, before=np.arange(256, n_ordinary)
        )
        for token, (left, right) in enumerate(merges.tolist(), 256):
            reachable[token] &= reachable[left] & reachable[right]

        # Build a trie. Edge i leads to node i + 1 and is keyed by its parent node and byte.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for token in np.flatnonzero(reachable).tolist():
            node = 0
            for byte in tokens[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = np.flatnonzero(reachable)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words, returning token ids and per-word offsets."""
        lengths = np.diff(offsets)
        word_indices = offsets_to_row_indices(offsets)
        # Each token id is stored at the position of its first byte; other positions hold -1.
        output = np.full(len(data), -1)
        is_short = lengths <= _LONG_WORD_THRESHOLD
        self._propose(data, offsets[:-1][is_short], offsets[1:][is_short], output)

        positions = np.flatnonzero(output >= 0)
        boundaries = np.flatnonzero(~run_start_mask(word_indices[positions]))
        is_compatible = self.compatible(
            output[positions[boundaries - 1]], output[positions[boundaries]]
        )
        failed_words = np.unique(word_indices[positions[boundaries[~is_compatible]]])
        positions = ranges(offsets[failed_words], lengths[failed_words])
        output[positions] = -1
        self._merge_together(
            self._byte_tokens[data[positions]], positions, word_indices, output
        )

        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            output[start:end] = self._merge_alone(
                self._byte_tokens[data[start:end]].tolist()
            )
        positions = np.flatnonzero(output >= 0)
        return output[positions].astype(np.int32), np.searchsorted(positions, offsets)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before=_NO_MERGE
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``before`` crosses its boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the tokens
        adjacent to the boundary must not have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            conflict = self._merged(left, right) < before
            is_compatible[pair_indices[conflict]] = False
            active = ~conflict & (np.maximum(left, right) >= 256)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            # Rank ties are merged left to right, so the right token is undone first.
            undo_left = left > right
            before = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._parts[left, 1], left)
            right = np.where(undo_left, right, self._parts[right, 0])
        return is_compatible

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left << 32 | right)
        return np.where(rank < 0, _NO_MERGE, rank + 256)

    def _propose(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray, output: np.ndarray
    ) -> None:
        """Tokenize by greedy longest match, advancing all words by one token per iteration."""
        while len(start):
            token_start = start
            pos = start
            limit = end
            node = np.zeros(len(start), np.int64)
            while len(pos):
                node = self._edges.get_indexer(node << 8 | data[pos]) + 1
                token = self._token_at[node]
                output[token_start[token >= 0]] = token[token >= 0]
                active = np.flatnonzero((node > 0) & (pos + 1 < limit))
                token_start = token_start[active]
                pos = pos[active] + 1
                limit = limit[active]
                node = node[active]
            start = start + self._sizes[output[start]]
            start, end = start[start < end], end[start < end]

    def _merge_together(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        word_indices: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Run exact BPE on all words, applying each word's leftmost lowest-rank merge per step."""
        rank = np.full(len(tokens), _NO_MERGE, np.int64)
        stale = np.arange(len(tokens))
        while len(tokens):
            is_word_start = run_start_mask(word_indices[positions])
            rank[stale] = _NO_MERGE
            stale = stale[~np.append(is_word_start[1:], True)[stale]]
            rank[stale] = self._merged(tokens[stale], tokens[stale + 1])

            starts = np.flatnonzero(is_word_start)
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            has_merge = best >> 32 < _NO_MERGE
            active = np.repeat(has_merge, np.diff(starts, append=len(rank)))
            output[positions[~active]] = tokens[~active]
            merge_indices = best[has_merge] & 0xFFFFFFFF
            tokens[merge_indices], active[merge_indices + 1] = (
                rank[merge_indices],
                False,
            )
            merge_indices = sizes_to_offsets(active)[merge_indices]
            tokens = tokens[active]
            positions = positions[active]
            rank = rank[active]
            stale = np.concatenate([merge_indices, np.maximum(merge_indices - 1, 0)])

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on one long word in O(n log n). Positions consumed by a merge hold -1."""
        ranks = self._ranks
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        tokens = [*tokens, -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        while heap:
            token, pos = heapq.heappop(heap)
            if ranks.get((tokens[pos], tokens[next_pos[pos]])) == token:
                tokens[pos], tokens[next_pos[pos]] = token, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if rank := ranks.get((tokens[left], tokens[right])):
                        heapq.heappush(heap, (rank, left))
        return tokens[:-1]

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            tuple(pair): token
            for token, pair in enumerate(self._parts[256:].tolist(), 256)
        }

"""Encode documents to token ids and decode them, matching the ``tokenizers`` library's output."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from segue.llm.arrays import from_binary, from_lists, to_binary, to_lists
from segue.llm.batches import append_computed_columns, append_text_columns
from segue.llm.bpe_model import Vocabulary, WordEncoder
from segue.llm.bpe_pieces import PreTokenizer

# Bytes of text per chunk. Each distinct word is encoded only once per chunk.
_CHUNK_SIZE = 1 << 21


class BpeCodec:
    """Encodes and decodes Arrow columns. Lookup tables are built lazily on first use."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = from_binary(texts)
        boundaries = self._cutter.cuts(data, offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        encoded = to_lists(*self._encoder.encode(*from_binary(words.dictionary)))
        ids, word_offsets = from_lists(encoded.take(words.indices))
        return to_lists(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = from_lists(token_ids)
        unknown_id = len(self._vocabulary.tokens)
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, token_offsets = from_binary(self._bytes.take(ids))
        raw = to_binary(data, token_offsets[offsets])
        try:
            return pc.cast(raw, pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in raw.to_pylist()])

    @cached_property
    def _cutter(self) -> PreTokenizer:
        return PreTokenizer(self._vocabulary.tokens[self._vocabulary.n_ordinary :])

    @cached_property
    def _encoder(self) -> WordEncoder:
        return WordEncoder(self._vocabulary)

    @cached_property
    def _bytes(self) -> pa.Array:
        return pa.array([*self._vocabulary.tokens, b""], pa.large_binary())


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column by tokenizing ``text``.

    No special tokens are inserted, but any that appear literally in the text map to their ids.
    Texts are never truncated, and a null or empty text produces no tokens. Each row is encoded
    independently, regardless of its id. An existing ``token_ids`` column is replaced and all other
    columns pass through. An empty input produces an empty result.
    """
    codec = BpeCodec(vocabulary)
    added_schema = "token_ids array<int>"
    return append_text_columns(
        documents, lambda texts: [codec.encode(texts)], added_schema, _CHUNK_SIZE
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns are handled as in ``encode_documents``.
    """
    codec = BpeCodec(vocabulary)
    return append_computed_columns(
        encoded, lambda ids: [codec.decode(ids)], "decoded string", ["token_ids"]
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass, adding ``token_ids``, ``token_bytes`` and ``decoded``.

    ``token_bytes`` holds the ids in the token file format: little-endian unsigned 32-bit integers.
    """
    codec = BpeCodec(vocabulary)

    def round_trip(texts: pa.Array):
        token_ids = codec.encode(texts)
        ids, offsets = from_lists(token_ids)
        return token_ids, to_binary(ids.astype("<u4"), offsets), codec.decode(token_ids)

    added_schema = "token_ids array<int>, token_bytes binary, decoded string"
    return append_text_columns(documents, round_trip, added_schema, _CHUNK_SIZE)


def replace_text_with_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``lossless`` flag for whether it round-trips.

    The text is not sent back from the Python worker. Rows and other columns are handled as in
    ``encode_documents``.
    """
    codec = BpeCodec(vocabulary)

    def encode_and_verify(texts: pa.Array):
        token_ids = codec.encode(texts)
        return token_ids, pc.equal(codec.decode(token_ids), pc.fill_null(texts, ""))

    added_schema = "token_ids array<int>, lossless boolean"
    return append_text_columns(
        documents, encode_and_verify, added_schema, _CHUNK_SIZE, keep_text=False
    )

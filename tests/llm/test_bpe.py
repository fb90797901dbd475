import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segue.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    replace_text_with_tokens,
)
from segue.llm.bpe_model import Vocabulary, WordEncoder
from segue.llm.settings import VOCABULARY_FILE, load_vocabulary
from tests.llm.corpus import collect_by_id, documents, prose

FRAGMENTS = [
    *"   \n\t\r''sStdae!.10é\xa0　\x85\x1c\x00́中😀-=",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def assert_round_trip(codec, reference_tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        e.ids for e in reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.decode(ids).to_pylist() == texts


def test_whitespace_contractions_and_special_tokens_match_reference_tokenizer(
    codec, library
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(20_000)
    ]
    assert_round_trip(codec, library, [*texts, "<|endof", "text|>", "it'", "s"])


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.text(), max_size=5))
def test_arbitrary_texts_round_trip(codec, library, texts):
    assert_round_trip(codec, library, texts)


def test_repeated_characters_and_very_long_words_round_trip(codec, library):
    texts = [
        char * length for char in "a-= \n0é" for length in [*range(1, 140), 20_001]
    ]
    long_word = "".join(filter(str.isalpha, prose(random.Random(1), 20_000)))
    assert_round_trip(codec, library, [*texts, long_word])


def test_replaces_text_column_with_token_ids(spark, vocabulary, library):
    texts = [None, "", "It's 😀 <|endoftext|>", prose(random.Random(3), 500)]
    encoded_df = replace_text_with_tokens(
        documents(spark, texts).select("text", "doc_id"), vocabulary
    )
    assert encoded_df.columns == ["doc_id", "token_ids", "lossless"]
    expected = [
        (library.encode(text or "", add_special_tokens=False).ids, True)
        for text in texts
    ]
    assert collect_by_id(encoded_df, "token_ids", "lossless") == dict(
        enumerate(expected)
    )


def test_token_pair_is_compatible_iff_its_bytes_encode_to_the_same_pair(
    vocabulary, library
):
    rng = np.random.default_rng(2)
    left, right = np.hstack(
        [rng.integers(0, upper_bound, (2, 10_000)) for upper_bound in (1000, 50_256)]
    )
    pair_texts = [
        library.id_to_token(a) + library.id_to_token(b) for a, b in zip(left, right)
    ]
    reencoded_ids = [
        [token.id for token in library.model.tokenize(text)] for text in pair_texts
    ]
    expected = [ids == [a, b] for ids, a, b in zip(reencoded_ids, left, right)]
    assert WordEncoder(vocabulary).compatible(left, right).tolist() == expected
    assert 0.02 < expected.count(False) / len(expected) < 0.5


def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, library):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randint(0, 6))
        for _ in range(3000)
    ]
    decoded = codec.decode(pa.array([*id_lists, None, [None, 64, -1]]))
    assert decoded.to_pylist() == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_encodes_and_decodes_documents_in_separate_steps(spark, vocabulary):
    encoded_df = encode_documents(
        documents(spark, ["Hello world", None, ""]), vocabulary
    )
    actual = collect_by_id(
        decode_documents(encoded_df.drop("text"), vocabulary), "token_ids", "decoded"
    )
    assert actual == {0: ([15496, 995], "Hello world"), 1: ([], ""), 2: ([], "")}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

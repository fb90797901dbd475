import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from segue.llm import text_dedup
from segue.llm.arrays import sizes_to_offsets
from segue.llm.joins import compare_in_tiles
from segue.llm.sketches import EMPTY_BIN, Banding, compute_similarity_sketches
from segue.llm.text_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    collect_by_id,
    connected_components,
    documents,
    prose,
    runs,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_dedup(texts, width):
    tokenized = [split_words(text, fold=True) for text in texts]
    shingle_sets = [
        set(runs(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = connected_components(range(len(texts)), edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in component_ids.items()
    }


def make_near_duplicates(seed):
    """Generate clusters near the similarity threshold, transitive chains and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate, texts = prose(rng, 60), []
    for size in [150, 12, 12, 5, 3, 2, 2, 2]:
        base = prose(rng, rng.randint(40, 120)).split()
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randint(0, 8)):
                words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
            base = words if size == 12 else base
    texts += [f"{boilerplate} {prose(rng, rng.randint(3, 30))}" for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "É", "é"]
    texts += ["a b c", "A\tb\x0bc", "a b", "a\xa0b", "x " * 9]
    # The first pair shares 4 of 5 bigrams (exactly the threshold); the second shares 3 of 4.
    texts += ["p q r s t", "p q r s t u", "f g h i", "f g h i j"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "leaders"), [(2, 2), (5, 2), (2, 0)])
def test_components_match_brute_force(spark, monkeypatch, width, leaders):
    monkeypatch.setattr(text_dedup, "_LEADERS_TRIED", leaders)
    texts = make_near_duplicates(width + leaders)
    result_df = near_duplicates(documents(spark, texts), width, block_shingles=16_000)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_dedup(texts, width)


def test_documents_sharing_only_boilerplate_are_pruned_before_tiled_comparison(spark):
    rng = random.Random(1)
    boilerplate = prose(rng, 120)
    texts = [f"{boilerplate} {prose(rng, 45)}" for _ in range(3000)]
    with mock.patch.object(
        text_dedup, "compare_in_tiles", wraps=compare_in_tiles
    ) as compare_spy:
        assert near_duplicates(documents(spark, texts)).filter("kept").count() == 3000
    assert (
        compare_spy.call_args.args[0]
        .groupBy("host")
        .count()
        .filter("count > 512")
        .isEmpty()
    )


def make_templated_texts(suffix_lengths):
    """Return one text per length: a shared 200-shingle template plus that many unique words."""
    template = " ".join(f"t{i}" for i in range(204))
    suffixes = (
        " ".join(f"w{doc_id}x{i}" for i in range(n))
        for doc_id, n in enumerate(suffix_lengths)
    )
    return [f"{template} {suffix}" for suffix in suffixes]


# Two templated texts are near-duplicates if their suffixes total at most 50 words.
@pytest.mark.parametrize(
    "lengths", [range(49, 26, -1), range(44, 0, -1)], ids=["apart", "linked"]
)
def test_templated_texts_near_threshold_need_few_comparisons(
    spark, monkeypatch, lengths
):
    suffix_lengths = [lengths[i % len(lengths)] for i in range(4000)]
    comparison_count = spark.sparkContext.accumulator(0)

    def instrumented_compare_in_tiles(df, group, weight, compare, *args):
        def count_and_compare(tile, left, right):
            comparison_count.add(len(left) * len(right))
            return compare(tile, left, right)

        return compare_in_tiles(df, group, weight, count_and_compare, *args)

    monkeypatch.setattr(text_dedup, "compare_in_tiles", instrumented_compare_in_tiles)
    result_df = near_duplicates(
        documents(spark, make_templated_texts(suffix_lengths)), block_shingles=32_000
    )
    expected = {doc_id: 0 if min(lengths) == 1 else doc_id for doc_id in range(4000)}
    assert collect_by_id(result_df, "component_id") == expected
    assert comparison_count.value < 50 * 4000


def test_equal_length_texts_with_same_id_keep_matches_in_large_candidate_pool(
    spark, monkeypatch
):
    monkeypatch.setattr(text_dedup, "_LEADERS_TRIED", 0)
    texts = make_templated_texts([30, 30, 5, *[48] * 20])
    rows = [(max(i, 1), text, None, None) for i, text in enumerate(texts)]
    component_ids = collect_by_id(
        near_duplicates(documents(spark, rows), block_shingles=511), "component_id"
    )
    assert component_ids == {
        doc_id: 1 if doc_id == 2 else doc_id for doc_id in range(1, 23)
    }


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(0)
    prefix, suffix, other_suffix = (prose(rng, 90_000) for _ in range(3))
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {other_suffix}",
        f"New first words. {prefix} {suffix}",
    ]
    assert collect_by_id(near_duplicates(documents(spark, texts)), "component_id") == {
        0: 0,
        1: 1,
        2: 0,
    }


def test_dedup_keeps_one_row_per_component_and_preserves_null_ids(spark):
    ids_and_texts = [
        (1, "a b"),
        (1, "a b"),
        (2, "a  B"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    ids_and_texts += [(5, "z"), (5, "y"), (6, "z")]
    deduped_df = drop_near_duplicates(
        documents(spark, [(*row, None, None) for row in ids_and_texts])
    )
    expected = [(1, "a b"), (None, "a b"), (3, None), (4, None), (5, "y")]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def overlapping_sets(union_size, n_pairs):
    """Return flattened values and offsets for pairs of sets with a Jaccard index of 0.8."""
    elements = np.random.default_rng(union_size).integers(
        0, 2**64, (n_pairs, union_size), np.uint64
    )
    sets = np.hstack([elements, elements[:, : union_size * 4 // 5]])
    return sets.reshape(-1), sizes_to_offsets(
        np.tile([union_size, union_size * 4 // 5], n_pairs)
    )


@pytest.mark.parametrize("union", [5, 100, 3000])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(union):
    sketches = compute_similarity_sketches(*overlapping_sets(union, 500), size=128)
    assert not (sketches == EMPTY_BIN).any()
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.1 * np.sqrt(0.8 * 0.2 / 128)


@pytest.mark.parametrize("union", [5, 200])
def test_pairs_at_threshold_share_an_lsh_bucket(union):
    buckets = Banding.for_similarity(0.8, 1e-6).buckets(*overlapping_sets(union, 3000))
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()

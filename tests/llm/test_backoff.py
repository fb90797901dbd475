import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from segue.llm.backoff import (
    _batch_documents,
    count_ngrams,
    score_corpus,
    score_documents,
)
from tests.llm.corpus import collect_by_id, documents, runs, split_words
from tests.support import assert_same_rows

COLUMNS = ["doc_id", "n_words", "n_unknown", "n_backoffs", "log10_score"]
SMALL_BATCH_OPTIONS = {"batch_bytes": 700, "partition_words": 150}


def counts_of(texts, order):
    tokenized_texts = [split_words(text, fold=True) for text in texts]
    counts = Counter(
        ngram
        for words in tokenized_texts
        for n in range(1, order + 1)
        for ngram in runs(words, n)
    )
    counts[()] = max(sum(map(len, tokenized_texts)), 1)
    return counts


def reference_score(text, counts, order):
    words = split_words(text, fold=True)
    n_unknown, n_backoffs, score = 0, 0, 0.0
    for i in range(len(words)):
        ngram = tuple(words[max(i + 1 - order, 0) : i + 1])
        while ngram and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        n_unknown += not ngram
        score += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / counts[()]
        )
    return len(words), n_unknown, n_backoffs, score + n_backoffs * math.log10(0.4)


def zipf_texts(seed):
    rng = random.Random(seed)
    vocabulary = [
        "the",
        "The",
        "É",
        "é",
        *(f"word{'s' * (i % 19)}{i}" for i in range(150)),
    ]
    weights = [1 / rank**1.3 for rank in range(1, len(vocabulary) + 1)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 80)))
        for _ in range(50)
    ]
    return [*texts, texts[0], None, "", " \t", "the " * 400, "the " * 300]


@pytest.mark.parametrize("order", [1, 4])
def test_scores_documents_with_leave_one_out_counts(spark, order):
    texts = zipf_texts(order)
    expected = [
        (i, *reference_score(text, counts_of(texts[:i] + texts[i + 1 :], order), order))
        for i, text in enumerate(texts)
    ]
    scores_df = score_corpus(documents(spark, texts), order, **SMALL_BATCH_OPTIONS)
    assert_same_rows(scores_df.select(COLUMNS), expected)


def test_duplicate_rows_are_collapsed_for_batching_but_still_counted(spark):
    texts, n_copies = zipf_texts(5), 12_000
    docs_df = documents(spark, [*texts, *[(None, texts[1], None, None)] * n_copies])
    assert _batch_documents(docs_df, 700).rows.count() == len(texts) + 1
    counts = counts_of(texts + texts[1:2] * n_copies, 3)
    scores = [reference_score(text, counts - counts_of([text], 3), 3) for text in texts]
    expected = [(i, *score) for i, score in enumerate(scores)] + [
        (None, *scores[1])
    ] * n_copies
    assert_same_rows(
        score_corpus(docs_df, **SMALL_BATCH_OPTIONS).select(COLUMNS), expected
    )


def test_saved_model_scores_new_documents(spark, folder):
    train_texts = zipf_texts(1)
    test_texts = zipf_texts(2)
    model = count_ngrams(documents(spark, train_texts), **SMALL_BATCH_OPTIONS)
    model.table.write.parquet(f"{folder}/counts")
    model = replace(model, table=spark.read.parquet(f"{folder}/counts"))
    counts = counts_of(train_texts, 3)
    expected = [
        (i, *reference_score(text, counts, 3)) for i, text in enumerate(test_texts)
    ]
    assert_same_rows(
        score_documents(documents(spark, test_texts), model).select(COLUMNS), expected
    )


def test_perplexity_matches_hand_computed_values(spark):
    model = count_ngrams(documents(spark, ["a b c", "a b d", "c a"]))
    scores_df = score_documents(documents(spark, ["a b c", "b a", "new", None]), model)
    actual = collect_by_id(scores_df, "perplexity")
    expected = {
        0: (3 / 8 * 2 / 3 * 1 / 2) ** (-1 / 3),
        1: (2 / 8 * 0.4 * 3 / 8) ** -0.5,
    }
    assert actual == pytest.approx(expected | {2: 8 / 0.4, 3: None})


def test_texts_and_ngrams_are_each_shuffled_once(spark):
    scores_df = score_corpus(documents(spark, zipf_texts(3)).repartition(3))
    scores_df.collect()
    plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2

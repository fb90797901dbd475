import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segue.llm.boosting import fit_boosted_trees
from segue.llm.quality_rules import apply_quality_rules, fit_quality_rules
from segue.llm.site_quality import (
    classify_with_site_priors,
    fit_document_classifier,
    url_host,
    url_section,
)
from segue.llm.statistics import compute_text_counts
from segue.llm.training import sample_labelled_features
from segue.sources.tables import read_table
from tests.llm.corpus import (
    base_counts,
    collect_by_id,
    documents,
    make_quality_labeled_texts,
    junk,
    labels,
    prose,
)
from tests.support import collect_rows, table

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = [
    "a b c d e ",
    "a ",
    "\r\n",
    *"\n \x0b\x1c\xa0",
    "é😀",
    "<#>",
    "longer word",
]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_text_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(base_counts, texts)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    target = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = fit_boosted_trees(features[:2000], target[:2000].astype(float), [0, 0, 0])
    assert ((model.logits(features[2000:]) > 0) == target[2000:]).mean() > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    target = (np.sin(9 * features).sum(axis=1) + rng.normal(size=2000) > 0).astype(
        float
    )
    model = fit_boosted_trees(features, target, [+1, -1, 0])
    steps = np.eye(3)[:, None] * rng.random((2000, 1))
    increasing, decreasing, unconstrained = (
        model.logits(features + step) - model.logits(features) for step in steps
    )
    assert increasing.min() >= -1e-12 < 0.1 < increasing.max()
    assert decreasing.max() <= 1e-12 and decreasing.min() < -0.1
    assert unconstrained.min() < 0 < unconstrained.max()


def test_base_thresholds_are_exact_and_trees_without_labels_reject_nothing(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    repeated = "a b c d e a b c d e"
    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        f"{repeated} {make_distinct_words(40)}",
        f"{repeated} {make_distinct_words(39)}",
        None,
    ]
    docs_df = documents(spark, texts)
    scored_df = apply_quality_rules(
        docs_df, fit_quality_rules(docs_df, labels(spark, {}))
    )
    expected = {
        doc_id: (not kept, kept)
        for doc_id, kept in enumerate([False, True, True, False, False])
    }
    assert collect_by_id(scored_df, "base_failed", "kept") == expected


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    docs_df = documents(spark, [(i // 3, f"text {i}", "en", "web") for i in range(30)])
    labels_df = labels(spark, {0: 1, 1: 0, 2: None, 3: 7, None: 1, 99: 1})
    assert sorted(sample_labelled_features(docs_df, labels_df)[1]) == [0, 0, 0, 1, 1, 1]
    assert len(sample_labelled_features(docs_df, labels_df, sample_size=4)[0]) == 4


def test_both_models_are_accurate_on_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter(F.xxhash64("doc_id") < 0)
    holdout_labels = collect_by_id(
        labels_df.filter(F.xxhash64("doc_id") >= 0), "quality"
    )
    tree_scores_df = apply_quality_rules(
        docs_df, fit_quality_rules(docs_df, train_labels_df)
    )
    classifier = fit_document_classifier(docs_df, train_labels_df)
    site_scores_df = classify_with_site_priors(
        docs_df, classifier, F.col("source"), F.col("lang")
    )
    for scores in (
        collect_by_id(tree_scores_df, "quality_score"),
        collect_by_id(site_scores_df, "quality_score"),
    ):
        assert (
            np.mean(
                [
                    (scores[doc_id] >= 0.5) == label
                    for doc_id, label in holdout_labels.items()
                ]
            )
            >= 0.98
        )


def test_site_priors_follow_data_for_large_sites_and_shrink_for_sparse_sites(spark):
    rng = random.Random(2)
    texts, quality = make_quality_labeled_texts(3, 200)
    classifier = fit_document_classifier(
        documents(spark, texts), labels(spark, quality)
    )
    # Maps (host, path) to (good document count, bad document count).
    sites = {("good", "a"): (60, 0), ("good", "b"): (50, 1), ("spam", "a"): (1, 50)}
    sites |= {("spam", "b"): (0, 40), ("spam", "new"): (1, 0), ("good", "new"): (0, 1)}
    sites |= {
        ("mixed", "news"): (40, 2),
        ("mixed", "ads"): (2, 40),
        (None, None): (1, 0),
    }
    sites |= {("small", "a"): (0, 2)}
    pages = [
        (make_text(rng, 80), path, host)
        for (host, path), counts in sites.items()
        for make_text, count in zip((prose, junk), counts)
        for _ in range(count)
    ]
    docs_df = documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])
    scored_rows = classify_with_site_priors(
        docs_df, classifier, F.col("source"), F.col("lang")
    ).collect()
    prior = {(row.host, row.path): row.path_prior for row in scored_rows}
    assert prior[None, None] == pytest.approx(155 / 291, abs=0.02)
    assert prior["spam", "b"] < 0.05 < prior["small", "a"] < prior[None, None]
    assert prior["spam", "new"] < 0.1 and prior["good", "new"] > 0.9
    assert prior["mixed", "ads"] < 0.2 and prior["mixed", "news"] > 0.8
    for row in scored_rows:
        odds = row.path_prior / (1 - row.path_prior) * np.exp(row.evidence)
        assert row.quality_score == pytest.approx(odds / (1 + odds), abs=0.01)
        assert row.kept == (row.quality_score >= 0.5)


def test_extracts_host_and_section_from_url(spark):
    expected = {
        "https://WWW.Example.org/news/1?a=b#top": ("example.org", "news"),
        "http://m.blog.example.com:80/page.html": ("blog.example.com", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    urls_df = table(spark, "url string", [(url,) for url in expected])
    parsed_df = urls_df.select(
        url_host(F.col("url")).alias("host"), url_section(F.col("url"))
    )
    assert collect_rows(parsed_df) == list(expected.values())

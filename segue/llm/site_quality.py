"""Document quality classifier with hierarchical host and path priors.

    corpus rate -> host posterior -> path posterior -> document posterior, given its evidence

Each level's rate of good documents is Beta-distributed around its parent's rate. The concentration
is estimated from the whole corpus by the method of moments (empirical Bayes), so small sites are
shrunk towards the parent rate while large sites are dominated by their own data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.batches import append_text_columns
from segue.llm.statistics import build_feature_matrix, compute_text_counts
from segue.llm.training import (
    SAMPLE_SIZE,
    prior_log_odds,
    sample_labelled_features,
    sigmoid,
)
from segue.sources.scratch import materialize

# Minimum and maximum prior weight, as a pseudo-count of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)
# Clip priors away from 0 and 1 so that a document's evidence can still outweigh its site's prior.
_MIN_UNCERTAINTY = 1e-3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression on the square roots of ``statistics.FEATURES``."""

    weights: np.ndarray
    offset: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad, excluding the training class prior."""
        return np.sqrt(features) @ self.weights + self.offset


def fit_document_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    l2_penalty: float = 1.0,
) -> DocumentClassifier:
    """Fit on at most ``sample_size`` labelled documents. Without labels, all evidence is 0."""
    features, targets = sample_labelled_features(documents, labels, sample_size)
    if not len(targets):
        return DocumentClassifier(np.zeros(features.shape[1]), 0.0)
    sqrt_features = np.sqrt(features)
    mean = sqrt_features.mean(axis=0)
    std = np.maximum(sqrt_features.std(axis=0), 0.05)
    design = np.column_stack(
        [(sqrt_features - mean) / std, np.ones(len(sqrt_features))]
    )
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(prior_log_odds(targets) + design @ coefs)
        gradient = design.T @ (targets - probs) - l2_penalty * coefs
        hessian = (design.T * probs * (1 - probs)) @ design + l2_penalty * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        # Clip the step norm, since a full Newton step can overshoot on separable classes.
        coefs += step / max(1.0, np.linalg.norm(step))
    weights = coefs[:-1] / std
    return DocumentClassifier(weights, float(coefs[-1] - mean @ weights))


def url_host(url: Column) -> Column:
    """Extract the lowercase host without a leading ``www.`` or ``m.``; null for a malformed URL."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify_with_site_priors(
    documents: DataFrame,
    classifier: DocumentClassifier,
    host: Column,
    path: Column,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``evidence``, site priors, ``quality_score`` and ``kept``.

    ``host_prior`` is the host's posterior rate from its other paths, and ``path_prior`` updates it
    with the path's other documents, which avoids double counting. ``quality_score`` is the
    posterior probability that the document is good, given that prior and its own evidence.

    Texts are never truncated. Null or blank texts have null evidence, score 0 and don't affect
    site priors. A null host or path is treated as a regular grouping key. Null and duplicate ids
    pass through, with one output row per input row. Other columns are ignored. Empty input returns
    an empty result.
    """

    def compute_evidence(texts: pa.Array):
        counts = compute_text_counts(texts)
        return [
            pa.array(
                classifier.evidence(build_feature_matrix(counts)),
                mask=counts["n_words"] == 0,
            )
        ]

    # Wrap the join keys in single-element arrays to make the equi-join null-safe.
    site_keys = [F.array(host).alias("host"), F.array(path).alias("path")]
    texts_df = documents.select("doc_id", "text", *site_keys)
    evidence_df = materialize(
        append_text_columns(
            texts_df, compute_evidence, "evidence double", keep_text=False
        ),
        "evidence",
    )
    corpus_rate = _estimate_corpus_rate(evidence_df)
    evidence_df = evidence_df.withColumn("own", _posterior(F.lit(corpus_rate)))
    paths_df = evidence_df.groupBy("host", "path").agg(
        F.count("own").alias("n"), F.zeroifnull(F.sum("own")).alias("good")
    )
    paths_df, prior_weight = _with_host_priors(
        materialize(paths_df, "paths"), corpus_rate
    )

    n_other_docs = F.col("n") - F.col("own").isNotNull().cast("int")
    prior = _smoothed_rate(
        F.col("good") - F.zeroifnull("own"),
        n_other_docs,
        F.col("host_prior"),
        prior_weight,
    )
    score = F.zeroifnull(_posterior(prior))
    return evidence_df.join(paths_df, ["host", "path"]).select(
        "doc_id",
        F.col("host")[0].alias("host"),
        F.col("path")[0].alias("path"),
        "evidence",
        "host_prior",
        prior.alias("path_prior"),
        score.alias("quality_score"),
        (F.col("evidence").isNotNull() & (score >= min_score)).alias("kept"),
    )


def _estimate_corpus_rate(evidence_df: DataFrame) -> float:
    """Estimate the fraction of good documents by expectation-maximization (EM).

    EM runs on a histogram of the evidence, which has at most 4,001 bins.
    """
    evidence_bin = F.round(
        F.greatest(F.least("evidence", F.lit(20.0)), F.lit(-20.0)), 2
    )
    histogram = (
        evidence_df.filter(F.col("evidence").isNotNull())
        .groupBy(evidence_bin)
        .count()
        .collect()
    )
    evidence, counts = np.array(sorted(histogram), float).reshape(-1, 2).T
    rate = 0.5
    for _ in range(200):
        expected_good = counts @ sigmoid(evidence + np.log(rate / (1 - rate)))
        rate = (expected_good + 1) / (counts.sum() + 2)
    return float(rate)


def _with_host_priors(
    paths_df: DataFrame, corpus_rate: float
) -> tuple[DataFrame, float]:
    """Return the paths with ``host_prior`` added, and that prior's weight as a pseudo-count."""
    hosts_df = paths_df.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    hosts_df = materialize(hosts_df, "hosts")
    n, good, host_n, host_good = map(F.col, ("n", "good", "host_n", "host_good"))
    host_weight = _estimate_prior_weight(
        hosts_df, host_good, host_n, F.lit(corpus_rate)
    )
    prior = _smoothed_rate(
        host_good - good, host_n - n, F.lit(corpus_rate), host_weight
    )
    paths_df = materialize(
        paths_df.join(hosts_df, "host").withColumn("host_prior", prior), "path-priors"
    )
    return paths_df, _estimate_prior_weight(paths_df, good, n, F.col("host_prior"))


def _estimate_prior_weight(
    groups_df: DataFrame, good: Column, n: Column, mean: Column
) -> float:
    """Estimate the Beta prior's weight w by the method of moments.

    Solves var(rate) = mean (1 - mean) (1 + (n - 1) / (w + 1)) / n. Groups are weighted equally,
    so a single large site doesn't determine the prior for all the others.
    """
    bernoulli_var = mean * (1 - mean)
    excess_var, scale = (
        groups_df.filter(n > 1)
        .agg(
            F.sum((good / n - mean) ** 2 - bernoulli_var / n),
            F.sum(bernoulli_var * (n - 1) / n),
        )
        .first()
    )
    if not excess_var or excess_var < 0:
        return _PRIOR_WEIGHT_BOUNDS[1]
    return float(np.clip(scale / excess_var - 1, *_PRIOR_WEIGHT_BOUNDS))


def _smoothed_rate(good: Column, n: Column, prior: Column, weight: float) -> Column:
    return (good + weight * prior) / (n + weight)


def _posterior(prior: Column) -> Column:
    prior = F.greatest(
        F.least(prior, F.lit(1 - _MIN_UNCERTAINTY)), F.lit(_MIN_UNCERTAINTY)
    )
    return prior / (prior + (1 - prior) * F.exp(-F.col("evidence")))

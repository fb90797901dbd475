"""Quality filtering with two fixed thresholds and boosted trees trained on labelled documents."""

import pyarrow as pa
from pyspark.sql import DataFrame

from segue.llm.batches import append_text_columns, apply_preserving_columns
from segue.llm.boosting import BoostedTrees, fit_boosted_trees
from segue.llm.statistics import (
    COUNT_COLUMNS,
    FEATURES,
    build_feature_matrix,
    compute_text_counts,
)
from segue.llm.training import SAMPLE_SIZE, sample_labelled_features, sigmoid

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> BoostedTrees:
    """Fit boosted trees on at most ``sample_size`` labelled documents.

    Monotonic constraints ensure that more symbols, capitals or repetition never raise a score;
    see ``statistics.FEATURES``. Without labels, the model rejects nothing.
    """
    features, targets = sample_labelled_features(documents, labels, sample_size)
    return fit_boosted_trees(
        features, targets, [direction for _, _, direction in FEATURES.values()]
    )


def apply_quality_rules(
    documents: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add ``statistics.COUNT_COLUMNS``, ``base_failed``, ``quality_score`` and ``kept``.

    A text fails the base thresholds if it has fewer than ``MIN_WORDS`` words, or if more than
    ``MAX_REPEAT_PERCENT`` percent of its words are in repeated sequences. Otherwise it is kept if
    its predicted probability of being good is at least ``min_score``.

    Texts are never truncated. Null or blank texts have zero counts and fail. Rows are scored
    independently, regardless of id. Other columns pass through, except that those named like an
    output column are overwritten. Empty input returns an empty result.
    """

    def score_batch(texts: pa.Array):
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        score = sigmoid(model.logits(build_feature_matrix(counts)))
        return (
            *(counts[name] for name in COUNT_COLUMNS),
            failed,
            score,
            ~failed & (score >= min_score),
        )

    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    added_schema = (
        f"{counts_schema}, base_failed boolean, quality_score double, kept boolean"
    )
    return append_text_columns(documents, score_batch, added_schema)


def drop_low_quality(
    documents: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all input columns unchanged."""
    return apply_preserving_columns(
        documents, lambda df: apply_quality_rules(df, model, min_score).filter("kept")
    )

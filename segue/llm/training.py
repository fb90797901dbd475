"""Size-limited sampling of labelled documents for training the quality models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segue.llm.batches import append_text_columns
from segue.llm.statistics import FEATURES, build_feature_matrix, compute_text_counts

SAMPLE_SIZE = 20_000


def sample_labelled_features(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and ``quality`` for up to ``sample_size`` documents, sampled by id hash.

    Labels other than 0 and 1, and labels with a null or unknown id, are ignored. Conflicting
    labels for the same document are averaged.
    """

    def extract_features(texts: pa.Array):
        return build_feature_matrix(compute_text_counts(texts)).T

    valid_labels = labels.filter(F.col("quality").cast("int").isin(0, 1)).select(
        "doc_id", "quality"
    )
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("int")).alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features = append_text_columns(
        texts, extract_features, feature_schema, keep_text=False
    )
    # Duplicate ids can fan out the join, so apply the limit again.
    ordered = features.orderBy(F.xxhash64("doc_id"), *FEATURES)
    sample = ordered.limit(sample_size).toArrow()
    feature_matrix = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return feature_matrix, sample["quality"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def prior_log_odds(quality: np.ndarray) -> float:
    """Return the prior log-odds of a good document, with Laplace (add-one) smoothing."""
    return float(np.log((quality.sum() + 1) / (len(quality) - quality.sum() + 1)))

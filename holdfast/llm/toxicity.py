"""Score toxicity by how much a toxic dictionary improves the compression of a text's windows.

The dictionaries are trained on a bounded sample. Two thresholds are then calibrated on all labelled
documents: the bytes a window must save to contribute to the score, and the density of savings at
which a document is classified as toxic.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    lit,
    posexplode,
    xxhash64,
)

from holdfast.llm.additive_model import sigmoid
from holdfast.llm.chunks import chunks
from holdfast.llm.documents import (
    clean_binary_labels,
    materialize_in_small_batches,
    row_key,
    sample_texts,
    unique_column_name,
    join_document_results,
)
from holdfast.llm.toxic_dictionaries import Dictionaries
from holdfast.llm.toxic_wording import count_training_words
from holdfast.llm.words import Words, terminated_text
from holdfast.scratch import materialize

SAMPLE_DOCS = 6_000
SAMPLE_BYTES = 16 << 20
# Showing that a word is rare in non-toxic text takes more data than observing it in toxic text.
NON_TOXIC_PER_TOXIC = 3

# Candidate thresholds for calibration, in bytes. Windows saving no more than this are ignored.
WINDOW_THRESHOLDS = (0, 1, 2, 3, 4)
# Score a text by its most toxic span of this many windows, so length cannot dilute the score.
WINDOWS_PER_SPAN = 64

# Added to each span's window count so that one chance match does not flag a short text.
_SMOOTHING_WINDOWS = 12
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    """The selected `WINDOW_THRESHOLDS` index and a logistic regression on its feature."""

    threshold_no: int
    intercept: float
    slope: float

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "Calibration":
        """Fit the calibration with the lowest log loss over all `evidence` and `label` rows.

        Spark counts rows by `evidence` rounded to 0.01, so at most a few thousand are collected.
        """
        counts_df = (
            labelled_df.select(
                "label", posexplode("evidence").alias("threshold_no", "value")
            )
            .groupBy("threshold_no", F.round("value", 2), "label")
            .count()
        )
        histogram = np.array(sorted(counts_df.collect()), float).reshape(-1, 4)
        indices = range(len(WINDOW_THRESHOLDS))
        fits = [
            (*_fit_logistic_curve(*histogram[histogram[:, 0] == i, 1:].T), i)
            for i in indices
        ]
        _, intercept, slope, threshold_index = min(fits)
        return cls(threshold_index, intercept, slope)

    def probability(self, features: Column) -> Column:
        """Return the probability that a text with these features is toxic."""
        return 1 / (
            1 + exp(-(self.intercept + self.slope * features[self.threshold_no]))
        )


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> Dictionaries:
    """Train on whole labelled texts, within the sample limits described in `score_toxicity`."""
    divisors = (1, NON_TOXIC_PER_TOXIC)
    non_toxic_ids, toxic_ids = (
        labels.filter(col("label") == label)
        .sort(xxhash64("doc_id"))
        .limit(sample_docs // divisor)
        for label, divisor in enumerate(divisors)
    )
    sampled_ids = broadcast(non_toxic_ids.union(toxic_ids))
    examples = materialize(docs.select("doc_id", "text").join(sampled_ids, "doc_id"))

    def sample_class(label: int) -> DataFrame:
        class_examples = examples.filter(col("label") == label)
        texts = sample_texts(
            class_examples, sample_docs, sample_bytes // divisors[label]
        )
        return texts.withColumn("label", lit(label))

    return Dictionaries.train(
        *count_training_words(materialize(sample_class(0).union(sample_class(1))))
    )


def compression_features(dictionaries: Dictionaries) -> Column:
    """Compute, for each threshold, the log excess savings per window in the most toxic span."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in chunks(texts):
            savings, offsets = dictionaries.savings(Words.of(chunk))
            excess = np.maximum(
                np.subtract.outer(np.append(0, savings), WINDOW_THRESHOLDS), 0
            )
            prefix_sums = excess.cumsum(axis=0)
            rows += [
                _max_span_score(prefix_sums[start : end + 1])
                for start, end in pairwise(offsets)
            ]
        return pa.array(rows, pa.list_(pa.float64()))

    return extract_features(terminated_text())


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Train on `labels` (`doc_id`, and `label` 1 for toxic) and score each document's full text.

    The dictionaries are trained on at most `sample_docs` non-toxic texts and `sample_bytes` in
    total, plus a third as much toxic text. Scores depend only on the text; null and empty texts
    score like any text without toxic terms. Every row is scored, including duplicates and null ids.
    Null labels are ignored, and with no labels nothing is flagged. Empty input returns no rows.

    Returns:
        `doc_id`, its row `key`, `score` from 0 to 1, and `predicted`: 1 if `score` >= 0.5, else 0.
    """
    labels = materialize(clean_binary_labels(labels))
    features = compression_features(
        train_dictionaries(docs, labels, sample_docs, sample_bytes)
    )
    key = row_key().alias("key")
    features_df = materialize_in_small_batches(
        docs.select("doc_id", key, features.alias("evidence"))
    )
    score = Calibration.fit(features_df.join(labels, "doc_id")).probability(
        col("evidence")
    )
    predicted = (score >= 0.5).cast("int")
    return features_df.select(
        "doc_id", "key", score.alias("score"), predicted.alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, **sample_limits: int) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    toxic_df = score_toxicity(docs, labels, **sample_limits).filter("predicted = 1")
    flags_df = toxic_df.select("key", col("predicted").alias("verdict")).distinct()
    flag_column = unique_column_name(docs, "rejected")
    return (
        join_document_results(docs, flags_df, flag_column)
        .filter(col(flag_column).isNull())
        .drop(flag_column)
    )


def _max_span_score(prefix_sums: np.ndarray) -> np.ndarray:
    n_windows = min(len(prefix_sums) - 1, WINDOWS_PER_SPAN)
    max_savings = (
        prefix_sums[n_windows:] - prefix_sums[: len(prefix_sums) - n_windows]
    ).max(axis=0)
    return np.log1p(WINDOWS_PER_SPAN * max_savings / (n_windows + _SMOOTHING_WINDOWS))


def _fit_logistic_curve(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return log loss, intercept and slope. A non-toxic pseudo-observation at 0 acts as a prior."""
    values = np.append(values, 0)
    labels = np.append(labels, 0)
    counts = np.append(counts, 1)
    design = np.column_stack([np.ones_like(values), values])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(design @ weights)
        gradient = design.T @ (counts * (labels - fitted)) - _L2_PENALTY * weights
        hessian = design.T * (
            counts * fitted * (1 - fitted)
        ) @ design + _L2_PENALTY * np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    log_odds = design @ weights
    return (
        float(counts @ (np.logaddexp(0, log_odds) - labels * log_odds)),
        *weights.tolist(),
    )

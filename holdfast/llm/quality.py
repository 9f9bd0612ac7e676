"""Score document quality with an additive model over language-agnostic text statistics."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from holdfast.llm.additive_model import AdditiveModel
from holdfast.llm.chunks import Chunk
from holdfast.llm.documents import clean_binary_labels, text_or_empty
from holdfast.operators.batches import to_matrix
from holdfast.scratch import materialize

MAX_TRAINING_ROWS = 100_000

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "digits": string.digits.encode(),
    "blanks": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MASKS = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ]
)


def text_statistics(data: bytes) -> dict[str, float]:
    """Compute the features of one UTF-8 text. All values are finite, and 0 for empty text."""
    words = data.lower().split()
    lines = [line for line in map(bytes.strip, data.splitlines()) if line]
    n_bytes, n_words, n_lines = (max(1, len(units)) for units in (data, words, lines))
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    n_trigrams = max(0, len(words) - 2)
    return dict(
        zip(_BYTE_CLASSES, _BYTE_CLASS_MASKS @ byte_counts / n_bytes),
        log_words=math.log(n_words),
        word_length=word_lengths.sum() / n_words,
        short_words=np.count_nonzero(word_lengths <= 3) / n_words,
        long_words=np.count_nonzero(word_lengths > 20) / n_words,
        distinct_words=len(word_counts) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        repeated_triples=(n_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / n_words,
        log_line_words=math.log(n_words / n_lines),
        repeated_lines=(len(lines) - len(set(lines))) / n_lines,
        finished_lines=sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    )


FEATURES = list(text_statistics(b""))


def quality_features(text: Column) -> Column:
    """Return the feature vector of a non-null text column, in `FEATURES` order."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        rows = [
            list(text_statistics(data).values()) for data in Chunk.of(texts).strings()
        ]
        return pa.array(rows, pa.list_(pa.float32()))

    return extract_features(text.cast("binary"))


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Fit on the `features` of up to `max_training_rows` labelled rows, sampled by `doc_id` hash."""
    labelled_df = features_df.join(clean_binary_labels(labels), "doc_id")
    sample = (
        labelled_df.orderBy(xxhash64("doc_id"), "features")
        .limit(max_training_rows)
        .toArrow()
    )
    features = to_matrix(sample["features"].combine_chunks(), len(FEATURES))
    return AdditiveModel.fit(features, sample["label"].to_numpy())


def quality_score(model: AdditiveModel, features: Column) -> Column:
    """Return the predicted probability that a text with these features is high quality."""

    @arrow_udf("double")
    def predict_probabilities(vectors: pa.Array) -> pa.Array:
        return pa.array(model.probability(to_matrix(vectors, len(model.edges))))

    return predict_probabilities(features)


def score_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on `labels` (`doc_id`, and `label` 1 for high quality) and score every document.

    Text is read once and is the only source of features. Null text is treated as empty. All rows
    are scored, including duplicates and null ids. Null labels are ignored; with no labels, all
    scores are 0.5. Empty input gives no rows.

    Returns:
        `doc_id`, `score` from 0 to 1, and `predicted`: 1 if the score is at least 0.5, else 0.
    """
    features = quality_features(text_or_empty()).alias("features")
    features_df = materialize(docs.select("doc_id", features))
    model = fit_quality_model(features_df, labels, max_training_rows)
    scored_df = features_df.select(
        "doc_id", quality_score(model, col("features")).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

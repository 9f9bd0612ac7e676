"""Common model interface and input metadata used for scoring."""

from collections.abc import Mapping, Sequence
from enum import StrEnum
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, when

from holdfast.schema import (
    CATEGORIES,
    INDICATOR_FEATURES,
    RISK_THRESHOLD,
    normalize_feature_name,
)


class OutputKind(StrEnum):
    """The kind of output a model returns. Spark needs the output schema before scoring starts."""

    SCORE = "score"
    """A probability, which is thresholded to derive the label."""

    PROBA = "proba"
    """A probability and the model's own label, which is not thresholded again."""

    LABEL = "label"
    """A label only; the predictions have no probability column."""


class ModelInput(NamedTuple):
    """A model input's feature name and how to derive it from raw records.

    If `category` is set, the input is an indicator for `source_column == category`. `low` and
    `high` are the min-max scaling bounds used in training. `is_guess` marks a category inferred
    from the feature name, where spaces and underscores are indistinguishable.
    """

    feature: str
    source_column: str
    category: str | None = None
    low: float | None = None
    high: float | None = None
    is_guess: bool = False

    @classmethod
    def called(cls, feature: str) -> "ModelInput":
        """Create an input from a feature name, inferring its source column and category.

        Standard indicators are matched by normalized name. For other indicators, the category is
        assumed to be the suffix after the source column name.
        """
        if normalize_feature_name(feature) in INDICATOR_FEATURES:
            indicator_spec = INDICATOR_FEATURES[normalize_feature_name(feature)]
            return cls(
                feature, *indicator_spec, is_guess=feature not in INDICATOR_FEATURES
            )
        column, _, category = feature.partition("_")
        if category and column.lower() in CATEGORIES:
            return cls(feature, column.lower(), category, is_guess=True)
        return cls(feature, feature.lower())


class Model(Protocol):
    """A model that can be applied to a DataFrame without a shuffle."""

    @property
    def inputs(self) -> Sequence[ModelInput] | None:
        """The ordered inputs, or None if the model takes all features by position."""

    def predict(
        self, df: DataFrame, feature_exprs: Mapping[str, Column], keep: Sequence[str]
    ) -> DataFrame:
        """Return the `keep` columns, `prediction` and, if available, `churn_probability`.

        `feature_exprs` maps each input, in order, to a double column that is null when missing.
        """


def threshold_label(probability: Column, threshold: float = RISK_THRESHOLD) -> Column:
    """Return 1 if `probability` is strictly above `threshold`, else 0 (including null and NaN)."""
    return when((probability > threshold) & ~isnan(probability), 1).otherwise(0)

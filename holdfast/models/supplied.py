"""Scoring with a model object from any framework, such as Keras or scikit-learn.

The object needs a `predict` method that takes a pandas DataFrame, and may have `predict_proba`.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col

from holdfast import storage
from holdfast.errors import ModelError
from holdfast.models.base import ModelInput, OutputKind, threshold_label
from holdfast.operators.batches import to_matrix
from holdfast.schema import PREDICTION, PROBABILITY, RISK_THRESHOLD
from holdfast.scratch import create_scratch_folder
from holdfast.sources.byte_ranges import create_file, open_file

_LABEL_TYPES = {"int": pa.int32(), "double": pa.float64(), "string": pa.string()}


@dataclass(frozen=True)
class SuppliedModel:
    """A user-supplied model that is loaded once per task and applied to each batch.

    Attributes:
        load: Returns the model. It runs on the executors, so it can open a file of any format.
        inputs: The named inputs. If None, all features are passed in file order.
        kind: The model's output kind. If None, it is inferred from a one-row test prediction: a
            model with `predict_proba` is a classifier, floats of any precision are probabilities,
            and anything else is a label.
        threshold: The decision threshold for models that return only a probability.
        accepts_missing: Whether the model accepts NaN. If False, incomplete rows are not passed to
            the model and remain in the output without a probability.
    """

    load: Callable[[], Any]
    inputs: Sequence[ModelInput] | None = None
    kind: OutputKind | None = None
    threshold: float = RISK_THRESHOLD
    accepts_missing: bool = False

    @classmethod
    def from_object(cls, spark: SparkSession, model: Any, **options) -> "SuppliedModel":
        """Wrap a trained in-memory model by pickling it to shared scratch storage."""
        uri = storage.join(
            storage.qualify_path(spark, create_scratch_folder(spark, "model")),
            "model.pkl",
        )
        with create_file(uri) as file:
            cloudpickle.dump(model, file)
        return cls.from_file(uri, **options)

    @classmethod
    def from_file(
        cls, uri: str, deserialize: Callable[[bytes], Any] = pickle.loads, **options
    ) -> "SuppliedModel":
        """Wrap a serialized model of any size, which each task reads from a fully qualified URI.

        Unpickling can execute arbitrary code, so only load trusted files.
        """

        def load() -> Any:
            with open_file(uri) as file:
                return deserialize(file.read())

        return cls.from_loader(load, **options)

    @classmethod
    def from_loader(cls, load: Callable[[], Any], **options) -> "SuppliedModel":
        """Wrap a loader, defaulting the inputs to the model's `feature_names_in_` if present."""
        model = load()
        if not callable(getattr(model, "predict", None)):
            raise ModelError(f"a {type(model).__name__} has no predict method")
        feature_names = getattr(model, "feature_names_in_", None)
        if feature_names is not None:
            options.setdefault(
                "inputs", [ModelInput.called(str(name)) for name in feature_names]
            )
        return cls(load, **options)

    def predict(
        self, df: DataFrame, feature_exprs: Mapping[str, Column], keep: Sequence[str]
    ) -> DataFrame:
        feature_names = list(feature_exprs)
        load = self.load
        accepts_missing = self.accepts_missing
        kind, label_type = self._try_out(feature_names)

        @arrow_udf(f"struct<label: {label_type}, probability: double>")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load()
            for batch in batches:
                pdf = pd.DataFrame(
                    to_matrix(batch, len(feature_names)), columns=feature_names
                )
                valid_mask = pdf.notna().all(axis=1).to_numpy() | accepts_missing
                yield _predict_batch(
                    model, pdf, valid_mask, kind, _LABEL_TYPES[label_type]
                )

        scored_df = df.select(
            *keep, predict_udf(array(*feature_exprs.values())).alias("_output")
        )
        label = col("_output.label")
        probability = col("_output.probability")
        if kind == OutputKind.SCORE:
            label = threshold_label(probability, self.threshold)
        predictions_df = scored_df.select(
            *keep, label.alias(PREDICTION), probability.alias(PROBABILITY)
        )
        return (
            predictions_df.drop(PROBABILITY)
            if kind == OutputKind.LABEL
            else predictions_df
        )

    def _try_out(self, feature_names: list[str]) -> tuple[OutputKind, str]:
        """Score one row of zeros to infer the output types and fail fast before the job starts."""
        model = self.load()
        output = _call_model(
            model,
            "predict",
            pd.DataFrame(np.zeros((1, len(feature_names))), columns=feature_names),
        )
        is_float = output.dtype.kind == "f"
        is_integral = output.dtype.kind in "biu"
        if self.kind is not None:
            kind = self.kind
        elif hasattr(model, "predict_proba"):
            kind = OutputKind.PROBA
        else:
            kind = OutputKind.SCORE if is_float else OutputKind.LABEL
        if is_float and kind == OutputKind.LABEL:
            return kind, "double"
        return kind, "int" if is_float or is_integral else "string"


def _predict_batch(
    model: Any,
    pdf: pd.DataFrame,
    valid_mask: np.ndarray,
    kind: OutputKind,
    label_type: pa.DataType,
) -> pa.StructArray:
    labels = pa.nulls(len(pdf), label_type)
    probabilities = pa.nulls(len(pdf), pa.float64())
    output_indices = pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask)

    def predict_valid_rows(method: str, arrow_type: pa.DataType) -> pa.Array:
        output = _call_model(model, method, pdf[valid_mask])
        return pa.array(output, from_pandas=True).cast(arrow_type).take(output_indices)

    if valid_mask.any():
        if kind != OutputKind.SCORE:
            labels = predict_valid_rows("predict", label_type)
        if kind != OutputKind.LABEL:
            method = "predict_proba" if kind == OutputKind.PROBA else "predict"
            probabilities = predict_valid_rows(method, pa.float64())
    return pa.StructArray.from_arrays([labels, probabilities], ["label", "probability"])


def _call_model(model: Any, method: str, pdf: pd.DataFrame) -> np.ndarray:
    """Call `method` and return a 1-D array with each row's prediction or class 1 probability."""
    try:
        output = np.asarray(getattr(model, method)(pdf))
        if method == "predict_proba":
            output = output[:, 1]
        if output.shape not in ((len(pdf),), (len(pdf), 1)):
            raise ValueError(
                f"expected one value for each of {len(pdf)} rows: {output.shape}"
            )
        return output.ravel()
    except Exception as error:
        raise ModelError(
            f"{method} failed: {error}. Columns supplied: {', '.join(pdf.columns)}"
        ) from error

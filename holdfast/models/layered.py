"""Linear models and dense neural networks represented as weight matrices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, nanvl

from holdfast.errors import ModelError
from holdfast.functions.arrays import total
from holdfast.models.base import ModelInput, OutputKind, threshold_label
from holdfast.models.layers import ACTIVATIONS, Layer, forward
from holdfast.operators.batches import map_to_number
from holdfast.schema import PREDICTION, PROBABILITY


@dataclass(frozen=True, eq=False)
class LayeredModel:
    """Dense layers with a single output unit. The label is 1 when the output exceeds `cutoff`."""

    name: str
    kind: OutputKind
    cutoff: float
    inputs: Sequence[ModelInput]
    layers: Sequence[Layer]

    def __post_init__(self):
        width = len(self.inputs)
        for i, layer in enumerate(self.layers, start=1):
            if layer.activation not in ACTIVATIONS:
                raise ModelError(
                    f"{self.name}: unknown activation '{layer.activation}'"
                )
            if layer.weights.shape != (len(layer.bias), width):
                raise ModelError(
                    f"{self.name}: layer {i} does not fit its {width} inputs"
                )
            width = len(layer.bias)
        if not self.layers or width != 1:
            raise ModelError(f"{self.name}: the last layer must have exactly one unit")

    @classmethod
    def from_dict(cls, data: Mapping) -> "LayeredModel":
        """Deserialize a model from a model table row or the output of `to_dict`."""
        return cls(
            data["model_name"],
            OutputKind(data["kind"]),
            data["cutoff"],
            [ModelInput(**spec) for spec in data["inputs"]],
            [
                Layer(
                    layer["activation"],
                    _to_float_array(layer["weights"]),
                    _to_float_array(layer["bias"]),
                )
                for layer in data["layers"]
            ],
        )

    def to_dict(self) -> dict:
        """Serialize the model to a JSON-compatible dict matching the model table schema."""
        return {
            "model_name": self.name,
            "kind": str(self.kind),
            "cutoff": self.cutoff,
            "inputs": [spec._asdict() for spec in self.inputs],
            "layers": [
                {
                    "activation": activation,
                    "weights": weights.tolist(),
                    "bias": bias.tolist(),
                }
                for activation, weights, bias in self.layers
            ],
        }

    @property
    def features(self) -> list[str]:
        """The feature names in input order."""
        return [spec.feature for spec in self.inputs]

    def output(self, values: Sequence[Column]) -> Column:
        """Return the model output for `values`, or null if any input is missing.

        Linear and logistic models use a native column expression. A neural network's expression
        would exceed JVM compilation limits, so it runs as matrix products on Arrow batches.
        """
        activation, weights, bias = self.layers[0]
        if len(self.layers) > 1 or activation == "relu":
            return map_to_number(partial(forward, self.layers), list(values))
        terms = [
            value * weight
            for value, weight in zip(values, weights[0].tolist(), strict=True)
        ]
        z = nanvl(total(terms) + float(bias[0]), lit(None))
        return 1 / (1 + exp(-z)) if activation == "sigmoid" else z

    def predict(
        self, df: DataFrame, feature_exprs: Mapping[str, Column], keep: Sequence[str]
    ) -> DataFrame:
        scored_df = df.select(
            *keep, self.output(list(feature_exprs.values())).alias(PROBABILITY)
        )
        output = col(PROBABILITY)
        if self.kind == OutputKind.SCORE:
            label = threshold_label(output, self.cutoff)
        else:
            label = (output > self.cutoff).cast("int")
        predictions_df = scored_df.select(*keep, label.alias(PREDICTION), output)
        return (
            predictions_df.drop(PROBABILITY)
            if self.kind == OutputKind.LABEL
            else predictions_df
        )


def _to_float_array(values) -> np.ndarray:
    return np.array(values, dtype=float)

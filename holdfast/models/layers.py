"""The arithmetic of dense layers on one batch of rows, as it runs inside a task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    """The logistic function. Very negative values give 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


ACTIVATIONS = {
    "relu": lambda z: np.maximum(z, 0),
    "sigmoid": sigmoid,
    "linear": lambda z: z,
}


class Layer(NamedTuple):
    """Unit j gives activation(bias[j] + weights[j] · x)."""

    activation: str
    weights: np.ndarray
    bias: np.ndarray


def forward(layers: Sequence[Layer], rows: np.ndarray) -> np.ndarray:
    """The output of the last layer's only unit for each row; NaN where an input is NaN.

    Unlike a BLAS product, einsum adds up every row in the same order wherever it stands in its
    batch. Equal rows therefore get exactly equal outputs, which ties and rank statistics rely on.
    """
    for layer in layers:
        sums = np.einsum("ri,ui->ru", np.ascontiguousarray(rows), layer.weights)
        rows = ACTIVATIONS[layer.activation](sums + layer.bias)
    return rows[:, 0]

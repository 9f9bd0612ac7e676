"""Model architectures for the Newton solver, each parameterised by a flat coefficient vector.

The last coefficient is the output bias. Inputs must include a trailing column of ones.
"""

from dataclasses import dataclass

import numpy as np

from holdfast.models.layers import Layer, sigmoid


@dataclass(frozen=True)
class Linear:
    """Logistic regression. Undamped steps converge to its unique optimum at full precision."""

    n_inputs: int
    damping: float = 0.0
    tolerance: float = 1e-14

    def start(self) -> np.ndarray:
        """Return the initial coefficients, all zero."""
        return np.zeros(self.n_inputs + 1)

    def logits(
        self, coefficients: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row logits and their Jacobian with respect to the coefficients."""
        return inputs @ coefficients, inputs

    def layers(self, coefficients: np.ndarray) -> list[Layer]:
        """Convert the coefficient vector to layers for scoring."""
        return [Layer("sigmoid", coefficients[None, :-1], coefficients[-1:])]


@dataclass(frozen=True)
class OneHiddenLayer:
    """A sigmoid network, trained with damped steps until the expected improvement is small."""

    n_inputs: int
    n_units: int
    damping: float = 0.02
    tolerance: float = 3e-4

    def start(self) -> np.ndarray:
        """Return seeded random initial coefficients to break symmetry between hidden units."""
        rng = np.random.default_rng(7)
        hidden_weights = rng.normal(0, 0.3, self.n_units * (self.n_inputs + 1))
        return np.concatenate([hidden_weights, rng.normal(0, 1, self.n_units), [0]])

    def logits(
        self, coefficients: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-row logits and their Jacobian with respect to the coefficients."""
        hidden_weights, output_weights = self._split(coefficients)
        activations = sigmoid(inputs @ hidden_weights.T)
        hidden_jac = np.einsum(
            "ru,ri->rui", activations * (1 - activations) * output_weights[:-1], inputs
        )
        output_jac = np.column_stack([activations, np.ones(len(inputs))])
        return output_jac @ output_weights, np.hstack(
            [hidden_jac.reshape(len(inputs), -1), output_jac]
        )

    def layers(self, coefficients: np.ndarray) -> list[Layer]:
        """Convert the coefficient vector to layers for scoring."""
        hidden_weights, output_weights = self._split(coefficients)
        return [
            Layer("sigmoid", hidden_weights[:, :-1], hidden_weights[:, -1]),
            Layer("sigmoid", output_weights[None, :-1], output_weights[-1:]),
        ]

    def _split(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, output_weights = np.split(coefficients, [-self.n_units - 1])
        return hidden_weights.reshape(self.n_units, -1), output_weights


Architecture = Linear | OneHiddenLayer

"""Per-batch feature ablation and Shapley values for a network, relative to a baseline row.

Changing one input only shifts the first layer's pre-activations, so the full matrix product for
that layer is never recomputed.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

import numpy as np

from holdfast.models.layers import ACTIVATIONS, Layer, forward

# Rows per chunk, sized so that a (units, rows) array fits in the CPU cache.
_CHUNK_ROWS = 1024

# The standard error estimate is unreliable with fewer permutations than this.
_MIN_PERMUTATIONS = 16


def compute_ablation_outputs(
    layers: Sequence[Layer], baseline: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a (rows, inputs) matrix of outputs with each input in turn set to its baseline."""
    _, weights, bias = layers[0]

    def ablate_chunk(chunk: np.ndarray) -> np.ndarray:
        preactivations = weights @ chunk.T + bias[:, None]
        deltas = map(np.outer, weights.T, (chunk - baseline).T)
        return np.column_stack(
            [
                _forward_from_preactivations(layers, preactivations - delta)
                for delta in deltas
            ]
        )

    return _apply_in_chunks(ablate_chunk, rows)


def shapley_values(
    layers: Sequence[Layer],
    baseline: np.ndarray,
    rows: np.ndarray,
    standard_error: float,
) -> np.ndarray:
    """Estimate Shapley values by switching inputs from baseline to actual in random permutations.

    Each permutation is paired with its reverse (antithetic sampling), which cancels all pairwise
    interactions (Mitchell et al., "Sampling Permutations for Shapley Value Estimation", 2022).
    Sampling continues until the root mean square of the estimates' standard errors is at most
    `standard_error`.
    """
    return _apply_in_chunks(
        partial(_estimate_shapley_values, layers, baseline, standard_error), rows
    )


def _estimate_shapley_values(layers, baseline, standard_error, rows) -> np.ndarray:
    _, weights, bias = layers[0]
    actual_terms = np.einsum("ui,ri->iur", weights, rows, order="C")
    baseline_output = np.repeat(forward(layers, baseline[None, :]), len(rows))
    actual_output = forward(layers, rows)

    def compute_contributions(permutation: np.ndarray) -> np.ndarray:
        # Recompute the sum of the remaining baseline terms at each step. Subtracting an extreme
        # baseline value from a running sum would cause catastrophic cancellation.
        switched_sum, outputs = bias[:, None], []
        for n_switched in range(1, len(permutation)):
            switched_sum = switched_sum + actual_terms[permutation[n_switched - 1]]
            remaining = permutation[n_switched:]
            outputs.append(
                _forward_from_preactivations(
                    layers,
                    switched_sum
                    + (weights[:, remaining] @ baseline[remaining])[:, None],
                )
            )
        return np.diff([baseline_output, *outputs, actual_output], axis=0)[
            np.argsort(permutation)
        ]

    rng = np.random.default_rng(0)
    total = 0
    sum_squares = 0
    for n in count(1):
        permutation = rng.permutation(len(baseline))
        sample = (
            compute_contributions(permutation)
            + compute_contributions(permutation[::-1])
        ) / 2
        total = total + sample
        sum_squares = sum_squares + sample**2
        squared_deviations = sum_squares - total**2 / n
        # Rows without an output have no estimate and must not affect the convergence check.
        finite_deviations = squared_deviations[np.isfinite(squared_deviations)]
        if (
            n >= _MIN_PERMUTATIONS
            and finite_deviations.sum()
            <= finite_deviations.size * standard_error**2 * n * (n - 1)
        ):
            return (total / n).T


def _forward_from_preactivations(
    layers: Sequence[Layer], preactivations: np.ndarray
) -> np.ndarray:
    """Compute each row's output from first-layer pre-activations of shape (units, rows)."""
    activations = ACTIVATIONS[layers[0].activation](preactivations)
    for activation, weights, bias in layers[1:]:
        activations = ACTIVATIONS[activation](weights @ activations + bias[:, None])
    return activations[0]


def _apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    chunks = np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS))
    return np.concatenate([func(chunk) for chunk in chunks])

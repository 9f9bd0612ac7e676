"""Tests that compare approximate results with exact values computed by brute force."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from holdfast.models.layers import Layer, forward
from holdfast.models.variations import shapley_values
from holdfast.plans import evaluation, quality, risk
from holdfast.plans.model_table import load_saved_model
from holdfast.plans.sql_parts import COMPLETE_ROWS, numeric_sql, unpivot_sql
from holdfast.schema import CUSTOMER_COLUMNS, MEASURES
from tests.comparison import run_sql


@pytest.fixture(params=["medium", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def group_values_by_delivery_and_column(
    data_dir: str, column_exprs: dict[str, str]
) -> dict[tuple, list]:
    unpivoted = run_sql(
        f"FROM {unpivot_sql('customer_drops', 'drop_ts', column_exprs)}", data_dir
    )
    values_by_group = defaultdict(list)
    for drop_ts, column, value in zip(*unpivoted.to_pydict().values()):
        values_by_group[drop_ts, column] += [] if value is None else [value]
    return values_by_group


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    values_by_group = group_values_by_delivery_and_column(
        data_dir, {name: name for name in CUSTOMER_COLUMNS}
    )
    rows = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group[row.drop_ts, row.column_name]
        assert row.n_values == len(values)
        assert is_within_tolerance(row.approx_distinct, len(set(values)))
        assert row.too_wide == (row.approx_distinct > 100)


def test_approx_measure_quantiles_are_within_rank_tolerance(spark, data_dir):
    values_by_group = group_values_by_delivery_and_column(
        data_dir, {name: numeric_sql(name) for name in MEASURES}
    )
    rows = quality.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values_by_group)
    for row in rows:
        values = sorted(values_by_group[row.drop_ts, row.column_name])
        assert row.n_values == len(values)
        assert row.approx_value in (values or [None])
        if values:
            target_rank = len(values) * row.pct / 100
            tolerance = 0.002 * len(values) + 1
            assert bisect_left(values, row.approx_value) + 1 <= target_rank + tolerance
            assert bisect_right(values, row.approx_value) >= target_rank - tolerance


def test_approx_heavy_keys_match_exact_counts(spark, data_dir):
    counts = Counter(run_sql("FROM customer_drops", data_dir)["customerid"].to_pylist())
    n_total = counts.total()
    expected = {(key, n, n_total) for key, n in counts.items() if 1000 * n >= n_total}
    assert (
        set(map(tuple, quality.approx_heavy_keys(spark, data_dir).collect()))
        == expected
    )


def test_approx_customers_scored_is_within_tolerance(spark, data_dir):
    runs = run_sql(
        "SELECT run_ts, customerid FROM prediction_runs", data_dir
    ).to_pylist()
    rows = risk.approx_customers_scored(spark, data_dir).collect()
    assert len(rows) == len({run["run_ts"].date() for run in runs})
    for row in rows:
        runs_with_age = [
            ((row.run_date - run["run_ts"].date()).days, run) for run in runs
        ]
        assert row.n_runs == len(
            {run["run_ts"] for age, run in runs_with_age if age == 0}
        )
        estimates = {1: row.approx_day, 7: row.approx_week, math.inf: row.approx_total}
        for window_days, estimate in estimates.items():
            customer_ids = {
                run["customerid"]
                for age, run in runs_with_age
                if 0 <= age < window_days
            } - {None}
            assert is_within_tolerance(estimate, len(customer_ids))


def compute_mean_marginal_contributions(
    layers, baseline, rows, feature_orders
) -> np.ndarray:
    """Return each feature's marginal contribution, averaged over the given permutations."""
    contributions = np.zeros(rows.shape)
    for order in feature_orders:
        inputs = np.tile(baseline, (len(rows), 1))
        previous_output = forward(layers, inputs)
        for feature_index in order:
            inputs[:, feature_index] = rows[:, feature_index]
            output = forward(layers, inputs)
            contributions[:, feature_index] += output - previous_output
            previous_output = output
    return contributions / len(feature_orders)


def test_shapley_estimates_are_close_to_exact_values():
    rng = np.random.default_rng(1)
    layers = [
        Layer("relu", rng.normal(size=(6, 5)), rng.normal(size=6)),
        Layer("sigmoid", rng.normal(size=(1, 6)), np.zeros(1)),
    ]
    rows = rng.normal(size=(40, 5))
    exact = compute_mean_marginal_contributions(
        layers, rows.mean(axis=0), rows, list(permutations(range(5)))
    )
    estimates = shapley_values(layers, rows.mean(axis=0), rows, standard_error=0.001)
    assert np.sqrt(np.mean((estimates - exact) ** 2)) < 0.003


@pytest.mark.parametrize("outlier", [1e39, 1e45])
def test_attributions_remain_additive_with_extreme_outlier(spark, small_dir, outlier):
    layers = load_saved_model(spark, small_dir, "network").layers
    rows = np.random.default_rng(3).random((20, 26))
    rows[0, 15] = outlier
    baseline = rows.mean(axis=0)
    output_deltas = forward(layers, rows) - forward(layers, baseline[None, :])
    assert np.allclose(
        shapley_values(layers, baseline, rows, 0.01).sum(axis=1), output_deltas
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_network_attributions_match_sampled_shapley_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    network = load_saved_model(spark, data_dir, "network")
    rows = (
        run_sql(f"FROM {COMPLETE_ROWS}", data_dir)
        .to_pandas()[network.features]
        .to_numpy(float)
    )
    rows = rows[np.argsort(forward(network.layers, rows))]
    result_pdf = (
        evaluation.network_attributions(spark, data_dir)
        .orderBy("churn_probability")
        .toPandas()
    )
    estimates = np.stack(result_pdf.attributions)
    rng = np.random.default_rng(2)
    feature_orders = [rng.permutation(rows.shape[1]) for _ in range(300)]
    feature_orders += [order[::-1] for order in feature_orders]
    reference_values = compute_mean_marginal_contributions(
        network.layers, rows.mean(axis=0), rows, feature_orders
    )
    assert np.sqrt(np.mean((estimates - reference_values) ** 2)) < 0.003
    assert np.allclose(
        result_pdf.baseline, forward(network.layers, rows.mean(axis=0, keepdims=True))
    )
    assert np.allclose(
        estimates.sum(axis=1),
        result_pdf.churn_probability - result_pdf.baseline,
        atol=1e-12,
    )

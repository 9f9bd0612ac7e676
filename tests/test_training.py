"""Test model training against single-node reference implementations and on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnull, when

from holdfast.models.artifacts import load_model
from holdfast.models.scoring import score_features
from holdfast.plans import training
from holdfast.plans.model_table import load_saved_model
from holdfast.plans.sql_parts import COMPLETE_ROWS, CURRENT_SCORES, OUTCOMES
from holdfast.schema import DOUBLE, FEATURES, STRING, struct
from holdfast.session import create_local_df
from holdfast.sources.tables import read_table
from holdfast.training.classifiers import (
    fit_forest,
    fit_network,
    is_held_out,
    train_candidate,
)
from holdfast.training.logistic import train_logistic
from holdfast.training.segments import segment_customers
from tests.comparison import assert_same_rows, run_sql


def tables(spark, data_dir):
    return [
        read_table(spark, data_dir, name) for name in ("feature_rows", "churn_outcomes")
    ]


def load_training_examples(data_dir: str) -> pd.DataFrame:
    sql = f"SELECT *, 1 AS intercept FROM {COMPLETE_ROWS} JOIN {OUTCOMES} USING (customerid)"
    return run_sql(sql, data_dir).to_pandas()


def predict_probabilities(examples: pd.DataFrame, weights: pd.Series) -> pd.Series:
    return 1 / (1 + np.exp(-examples[weights.index] @ weights))


def fit_gradient_descent(examples: pd.DataFrame, penalty: float) -> pd.Series:
    """Fit L2-regularized logistic regression using gradient descent with momentum."""
    terms = [*FEATURES, "intercept"]
    x = examples[terms].to_numpy(float)
    y = examples.outcome.to_numpy()
    weights, velocity = np.zeros((2, len(terms)))
    for _ in range(6000):
        gradient = (1 / (1 + np.exp(-x @ weights)) - y) @ x / len(y)
        velocity = 0.98 * velocity - 0.3 * (
            gradient + penalty * np.append(weights[:-1], 0)
        )
        weights = weights + velocity
    return pd.Series(weights, terms)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_logistic_model_converges_and_can_be_loaded(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    path = str(tmp_path / "model.json")
    features, outcomes = tables(spark, data_dir)
    terms = train_logistic(features, outcomes, path).toPandas().set_index("term")
    examples = load_training_examples(data_dir)
    residuals = predict_probabilities(examples, terms.weight) - examples.outcome
    l2_grad = 0.01 * terms.weight * (terms.index != "intercept")
    assert np.allclose(
        residuals @ examples[terms.index] / len(examples) + l2_grad, 0, atol=1e-6
    )
    assert np.allclose(terms.odds_ratio, np.exp(terms.weight))
    assert set(terms.n_rows) == {len(examples)}

    complete = run_sql(
        f"SELECT *, 1 AS intercept FROM {COMPLETE_ROWS}", data_dir
    ).to_pandas()
    scores = (
        score_features(features, load_model(spark, path)).toPandas().churn_probability
    )
    assert np.allclose(
        sorted(scores.dropna()), sorted(predict_probabilities(complete, terms.weight))
    )


def test_logistic_training_is_skipped_for_single_class(spark, small_dir, tmp_path):
    features, outcomes = tables(spark, small_dir)
    assert train_logistic(
        features, outcomes.where("churned = 1"), str(tmp_path / "m")
    ).isEmpty()
    assert not (tmp_path / "m").exists()


def test_cross_validation_matches_reference(spark, small_dir):
    examples = load_training_examples(small_dir)
    folds = examples.customerid.map(lambda customer_id: ord(customer_id[-1]) % 3)
    results = training.cross_validate_penalty(spark, small_dir).toPandas()
    assert len(results) == 9
    for row in results.itertuples():
        holdout = examples[folds == row.fold]
        train = examples[folds != row.fold]
        p = predict_probabilities(
            holdout, fit_gradient_descent(train, 10.0**row.penalty_exponent)
        )
        loss = -np.log(np.where(holdout.outcome == 1, p, 1 - p)).mean()
        assert (row.n_rows, row.log_loss) == (
            len(holdout),
            pytest.approx(loss, abs=1e-5),
        )
    best_exponent = results.groupby("penalty_exponent").log_loss.mean().idxmin()
    assert (
        results.is_best.tolist() == (results.penalty_exponent == best_exponent).tolist()
    )


def test_folds_are_assigned_by_last_code_point_of_id(spark, awkward_dir):
    folds = load_training_examples(awkward_dir).customerid.map(
        lambda customer_id: ord(customer_id[-1]) % 3
    )
    rows = training.cross_validate_penalty(spark, awkward_dir).collect()
    assert {row.fold: row.n_rows for row in rows} == folds.value_counts().to_dict()


def test_cross_validation_selects_no_penalty_for_empty_input(spark, empty_dir):
    rows = training.cross_validate_penalty(spark, empty_dir).collect()
    assert [(row.n_rows, row.log_loss, row.is_best) for row in rows] == [
        (0, None, False)
    ] * 9


@pytest.mark.parametrize("trainer", [fit_network, fit_forest])
def test_candidate_model_generalizes_to_holdout_set(
    spark, medium_dir, tmp_path, trainer
):
    features, outcomes = tables(spark, medium_dir)
    path = str(tmp_path / "model")
    incumbent = load_saved_model(spark, medium_dir, "logistic")
    predictions, metrics = train_candidate(features, outcomes, trainer, path, incumbent)
    scored = predictions.toPandas()
    assert len(scored) == run_sql(f"FROM {COMPLETE_ROWS}", medium_dir).num_rows
    assert (
        scored.held_out.tolist() == scored.customerid.str[-1].isin(["0", "1"]).tolist()
    )
    assert scored.prediction.tolist() == (scored.churn_probability > 0.5).tolist()

    holdout = scored[scored.held_out].merge(
        run_sql(f"FROM {OUTCOMES}", medium_dir).to_pandas()
    )
    churned, retained = (
        holdout.churn_probability[holdout.outcome == y].to_numpy() for y in (1, 0)
    )
    auc = (np.sign(churned[:, None] - retained).mean() + 1) / 2
    assert auc == pytest.approx(metrics["candidate"]["auc"])
    assert auc > metrics["incumbent"]["auc"] - 0.04
    assert abs(holdout.churn_probability.mean() - holdout.outcome.mean()) < 0.06

    all_scores = score_features(features, load_model(spark, path))
    assert all_scores.where(
        isnull("churn_probability")
    ).count() == features.count() - len(scored)


def test_training_is_robust_to_heavily_duplicated_outlier(spark, medium_dir, tmp_path):
    features, outcomes = tables(spark, medium_dir)
    incumbent = load_saved_model(spark, medium_dir, "logistic")
    churned = outcomes.where("churned = 1")
    churned_features = features.where(~is_held_out()).join(
        churned, "customerid", "semi"
    )
    scored = score_features(churned_features, incumbent, keep=features.columns).dropna()
    outlier = scored.orderBy("churn_probability").select(*features.columns).first()
    skewed = features.union(create_local_df(spark, [outlier] * 1_100, features.schema))
    _, baseline_metrics = train_candidate(
        features, outcomes, fit_network, str(tmp_path / "plain")
    )
    _, metrics = train_candidate(
        skewed, outcomes, fit_network, str(tmp_path / "model"), incumbent
    )
    assert metrics["candidate"]["auc"] > metrics["incumbent"]["auc"] - 0.04
    assert metrics["candidate"]["auc"] == pytest.approx(
        baseline_metrics["candidate"]["auc"]
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    features, outcomes = tables(spark, small_dir)
    flipped = outcomes.withColumn(
        "churned", when(is_held_out(), 1).otherwise(col("churned"))
    )
    first = train_candidate(features, outcomes, fit_network, str(tmp_path / "first"))
    second = train_candidate(features, flipped, fit_network, str(tmp_path / "second"))
    assert_same_rows(first.predictions, second.predictions)


@pytest.mark.parametrize(
    "query", [training.train_network, training.train_tree_classifier]
)
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_training_handles_dirty_and_empty_data(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    scored = query(spark, data_dir).toPandas()
    assert len(scored) == run_sql(f"FROM {COMPLETE_ROWS}", data_dir).num_rows
    assert scored.churn_probability.between(0, 1).all()


def test_calibration_matches_isotonic_regression(spark, data_dir):
    sql = f"""
        SELECT *, (SELECT max(churned) FROM churn_outcomes o WHERE o.customerid = s.customerid
                   AND churned IN (0, 1) AND observed_at > run_ts) AS outcome
        FROM {CURRENT_SCORES} s"""
    customers = run_sql(sql, data_dir).to_pandas()
    groups = customers.dropna(subset="outcome").groupby("churn_probability").outcome
    scores = groups.sum().index.to_numpy()
    cum_sum, cum_n = (
        np.append(0, np.cumsum(values)) for values in (groups.sum(), groups.count())
    )

    def predict_isotonic(score: float) -> float:
        """Return the max (over starts) of the min mean outcome of intervals containing `score`."""
        k = max(np.searchsorted(scores, score, side="right"), 1)
        return max(
            ((cum_sum[k:] - cum_sum[i]) / (cum_n[k:] - cum_n[i])).min()
            for i in range(k)
        )

    actual = training.calibrate_scores(spark, data_dir).collect()
    expected = dict(
        zip(customers.customerid, customers.churn_probability.map(predict_isotonic))
    )
    assert {
        row.customerid: row.calibrated_probability for row in actual
    } == pytest.approx(expected)


def compute_best_k_means_cost(points: np.ndarray) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(10):
        centroids = rng.choice(unique_points, 8, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_segmentation_converges_near_reference_k_means_cost(spark, request, folder):
    sql = f"SELECT * REPLACE (row_number() OVER () AS customerid) FROM {COMPLETE_ROWS}"
    features = run_sql(sql, request.getfixturevalue(folder))
    segments = segment_customers(spark.createDataFrame(features))
    result = features.to_pandas().merge(segments.toPandas())
    points = result[list(FEATURES)].to_numpy(float)
    centroids = result.groupby("segment")[list(FEATURES)].mean()
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert np.allclose(
        result.squared_distance, distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert result.squared_distance.sum() <= 1.1 * compute_best_k_means_cost(points)


@pytest.mark.parametrize("n_distinct", [0, 3, 8])
def test_low_cardinality_input_gets_one_segment_per_distinct_row(spark, n_distinct):
    values = [10.0**power for power in range(n_distinct)]
    rows = [("id", value) for value in values + values[:1] * 500]
    actual = segment_customers(
        create_local_df(spark, rows, struct(customerid=STRING, x=DOUBLE))
    ).collect()
    assert len({row.segment for row in actual}) == n_distinct
    assert all(row.squared_distance < 1e-9 for row in actual)

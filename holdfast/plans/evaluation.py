"""Evaluation and explainability queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.base import OutputKind
from holdfast.models.layered import LayeredModel
from holdfast.plans.model_table import load_saved_model, saved_models
from holdfast.reports import evaluation, explanations
from holdfast.sources.tables import read_table


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between the saved models on the feature file."""
    features = read_table(spark, data_dir, "feature_rows")
    return evaluation.model_agreement(features, saved_models(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probability model's AUC, log loss and Brier score against observed churn."""
    models = [
        model
        for model in saved_models(spark, data_dir)
        if model.kind != OutputKind.LABEL
    ]
    scored = _scored_outcomes(spark, data_dir, models)
    return evaluation.model_quality(scored, [model.name for model in models])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's confusion matrix at each threshold from 0% to 100%."""
    network = load_saved_model(spark, data_dir, "network")
    return evaluation.threshold_sweep(_scored_outcomes(spark, data_dir, [network]))


def calibration_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn per model and probability bin."""
    models = saved_models(spark, data_dir)
    return evaluation.calibration_gains(_scored_outcomes(spark, data_dir, models))


def refit_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in network scores when min-max scaling is refitted on each drop."""
    drops = read_table(spark, data_dir, "customer_drops")
    return evaluation.refit_shift(drops, load_saved_model(spark, data_dir, "network"))


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by risk contribution per customer the logistic model flags."""
    features = read_table(spark, data_dir, "feature_rows")
    return explanations.top_reasons(
        features, load_saved_model(spark, data_dir, "logistic")
    )


def what_if_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's network score per contract term, and the lowest-risk term."""
    features = read_table(spark, data_dir, "feature_rows")
    return explanations.contract_offers(
        features, load_saved_model(spark, data_dir, "network")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the network's scores to each feature."""
    features = read_table(spark, data_dir, "feature_rows")
    return explanations.feature_importance(
        features, load_saved_model(spark, data_dir, "network")
    )


def network_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-feature Shapley values for each customer's network score."""
    features = read_table(spark, data_dir, "feature_rows")
    return explanations.shapley_attributions(
        features, load_saved_model(spark, data_dir, "network")
    )


def _scored_outcomes(
    spark: SparkSession, data_dir: str, models: list[LayeredModel]
) -> DataFrame:
    features = read_table(spark, data_dir, "feature_rows")
    reviews = read_table(spark, data_dir, "churn_outcomes")
    return evaluation.score_with_outcomes(features, reviews, models)

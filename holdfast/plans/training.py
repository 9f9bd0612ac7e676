"""Model training on the stored feature file and account reviews."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import storage
from holdfast.plans.model_table import load_saved_model
from holdfast.scratch import create_scratch_folder
from holdfast.sources.tables import read_table
from holdfast.training import calibration, classifiers, logistic, segments


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression model and return its coefficients."""
    return logistic.train_logistic(
        *_read_features_and_reviews(spark, data_dir), _model_path(spark)
    )


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's three-fold cross-validation log loss for three penalty values."""
    return logistic.cross_validate_penalty(*_read_features_and_reviews(spark, data_dir))


def train_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a neural network and return its predictions, with holdout rows flagged."""
    return _train(spark, data_dir, classifiers.fit_network)


def train_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and return its predictions, with holdout rows flagged."""
    return _train(spark, data_dir, classifiers.fit_forest)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each customer's current probability against subsequently observed churn."""
    reviews_df = read_table(spark, data_dir, "churn_outcomes")
    return calibration.compute_calibrated_scores(
        read_table(spark, data_dir, "prediction_runs"), reviews_df
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the feature file into eight segments."""
    return segments.segment_customers(read_table(spark, data_dir, "feature_rows"))


def _read_features_and_reviews(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("feature_rows", "churn_outcomes")
    ]


def _model_path(spark: SparkSession) -> str:
    return storage.join(create_scratch_folder(spark, "training"), "model")


def _train(
    spark: SparkSession, data_dir: str, trainer: classifiers.Trainer
) -> DataFrame:
    features_df, reviews_df = _read_features_and_reviews(spark, data_dir)
    incumbent = load_saved_model(spark, data_dir, "logistic")
    candidate = classifiers.train_candidate(
        features_df, reviews_df, trainer, _model_path(spark), incumbent
    )
    return candidate.predictions

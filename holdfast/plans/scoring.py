"""Queries that score the stored tables with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast import storage
from holdfast.jobs import rescoring
from holdfast.jobs.score import read_predictions, write_predictions
from holdfast.models.artifacts import load_model
from holdfast.models.scoring import score_features
from holdfast.plans.model_table import export_model, load_saved_model
from holdfast.schema import PREDICTION_SCHEMA
from holdfast.scratch import create_scratch_folder
from holdfast.sources.tables import read_table


def score_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature file with the logistic model, using its own decision threshold."""
    return _score_to_file(spark, data_dir, "logistic")


def score_label_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature file with the scorecard, which outputs labels but no probabilities."""
    return _score_to_file(spark, data_dir, "scorecard")


def backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill challenger model scores for every historical drop, partitioned by drop."""
    drops = read_table(spark, data_dir, "customer_drops")
    model = load_saved_model(spark, data_dir, "challenger")
    return rescoring.backfill(
        drops, model, model.name, create_scratch_folder(spark, "backfill")
    )


def rescore_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the new or changed customers in each drop with the network."""
    predictions = rescoring.rescore_changes(
        read_table(spark, data_dir, "customer_extract"),
        read_table(spark, data_dir, "customer_drops"),
        load_saved_model(spark, data_dir, "network"),
    )
    return predictions.select("drop_ts", *PREDICTION_SCHEMA.names, "reason")


def _score_to_file(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, name)
    model = load_model(spark, export_model(spark, data_dir, name, scratch_dir))
    path = storage.join(scratch_dir, "predictions.csv")
    write_predictions(
        score_features(read_table(spark, data_dir, "feature_rows"), model), path
    )
    return read_predictions(spark, path)

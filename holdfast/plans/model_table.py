"""Helpers to load and export models from a data directory's `saved_models` table."""

from pyspark.sql import SparkSession

from holdfast import storage
from holdfast.models.artifacts import get_all_models, get_model_by_name, save_model
from holdfast.models.layered import LayeredModel
from holdfast.sources.tables import read_table


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> LayeredModel:
    """Load a model by name from the `saved_models` table."""
    return get_model_by_name(read_table(spark, data_dir, "saved_models"), name)


def saved_models(spark: SparkSession, data_dir: str) -> list[LayeredModel]:
    """Load all models from the `saved_models` table."""
    return get_all_models(read_table(spark, data_dir, "saved_models"))


def export_model(spark: SparkSession, data_dir: str, name: str, output_dir: str) -> str:
    """Export a saved model as a JSON file that the jobs can load, and return its path."""
    path = storage.join(output_dir, f"{name}.json")
    save_model(spark, load_saved_model(spark, data_dir, name), path)
    return path

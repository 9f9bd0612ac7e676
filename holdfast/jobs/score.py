"""Score a feature file and write a predictions file."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import require_columns
from holdfast.features.feature_file import load_feature_fit, read_feature_file
from holdfast.jobs.prepare import TableShape
from holdfast.models.artifacts import load_model
from holdfast.models.base import Model
from holdfast.models.scoring import resolve_input_columns, score_features
from holdfast.schema import KEY, LABEL_SCHEMA
from holdfast.sinks.files import write_csv
from holdfast.sources.csv_files import (
    read_csv,
    read_csv_as,
    store_schema,
    read_stored_schema,
)
from holdfast.sources.labels import STRING_LABEL_SCHEMA, with_typed_labels

log = logging.getLogger(__name__)


def score_file(
    spark: SparkSession,
    features_path: str,
    model: Model | str,
    predictions_path: str,
    model_options: Mapping[str, object] | None = None,
    keep_spelling: bool = False,
) -> TableShape:
    """Score every row of a feature CSV and overwrite the predictions CSV.

    `model` is a model, or the path to a saved model to load with `model_options`. A missing file,
    key, input column or model is reported by name before anything is scored or overwritten. The
    key column keeps its case for `prepare_file` output, and for other files if `keep_spelling`
    is set.
    """
    scorer = (
        load_model(spark, model, **(model_options or {}))
        if isinstance(model, str)
        else model
    )
    fit = load_feature_fit(spark, features_path)
    input_cols = (
        None
        if scorer.inputs is None
        else set(resolve_input_columns(scorer.inputs, fit).values())
    )
    features, _ = read_feature_file(spark, features_path, input_cols, keep_spelling)
    key_col = next((name for name in features.columns if name.lower() == KEY), KEY)
    predictions = score_features(features, scorer, fit, keep=[key_col])
    try:
        n_rows = write_predictions(predictions, predictions_path)
    except Exception as error:
        error.add_note(f"Columns supplied: {', '.join(features.columns)}")
        raise
    log.info("Scored %d rows into %s", n_rows, predictions_path)
    return TableShape(n_rows, len(predictions.columns))


def write_predictions(predictions: DataFrame, path: str) -> int:
    """Overwrite a predictions CSV, store its schema to keep the label type; return the row count."""
    n_rows = write_csv(predictions, path)
    store_schema(predictions.sparkSession, path, predictions.schema)
    return n_rows


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a predictions CSV into typed columns, for any label type. Fail on malformed values."""
    if schema := read_stored_schema(spark, path):
        return read_csv_as(spark, path, schema, mode="FAILFAST")
    predictions = read_csv(spark, path, STRING_LABEL_SCHEMA, mode="FAILFAST")
    require_columns(
        predictions.columns, LABEL_SCHEMA.names, f"the predictions file {path}"
    )
    return with_typed_labels(predictions)

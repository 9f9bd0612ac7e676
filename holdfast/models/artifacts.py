"""Save and load models, as rows of the model table or as files."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast import storage
from holdfast.errors import MissingInputError, ModelError
from holdfast.models.base import Model
from holdfast.models.layered import LayeredModel
from holdfast.models.mllib import PipelineClassifier
from holdfast.models.supplied import SuppliedModel

# Bytes read for format detection; enough to skip leading whitespace in a JSON file.
_SNIFFED_BYTES = 4096

# Maps each option supported for JSON weights to the saved field it overrides.
_OPTION_TO_SAVED_FIELD = {"kind": "kind", "threshold": "cutoff"}


def get_model_by_name(models_df: DataFrame, name: str) -> LayeredModel:
    """Return the model with the given name from the model table."""
    row = models_df.filter(col("model_name") == name).first()
    if row is None:
        raise MissingInputError(f"there is no saved model called '{name}'")
    return LayeredModel.from_dict(row.asDict(recursive=True))


def get_all_models(models_df: DataFrame) -> list[LayeredModel]:
    """Return all models in the model table, sorted by name."""
    models = [
        LayeredModel.from_dict(row.asDict(recursive=True))
        for row in models_df.collect()
    ]
    return sorted(models, key=lambda model: model.name)


def save_model(
    spark: SparkSession, model: LayeredModel | PipelineClassifier, path: str
) -> None:
    """Save a model and its feature order in a format that `load_model` can read."""
    if isinstance(model, LayeredModel):
        storage.write_json(spark, path, model.to_dict())
    else:
        model.pipeline.save(path)


def load_model(spark: SparkSession, path: str, **options) -> Model:
    """Load JSON weights, a Spark ML pipeline directory or a pickled object from `path`.

    The format is detected from the content. `options` are those of SuppliedModel; JSON weights
    accept only `kind` and `threshold`, and pipelines accept none. Unpickling can execute arbitrary
    code, so only load trusted files.
    """
    if not storage.exists(spark, path):
        raise MissingInputError(f"no model at {path}")
    try:
        return _load(spark, storage.status(spark, path), options)
    except ModelError:
        raise
    except Exception as error:
        raise ModelError(f"the model at {path} is unreadable: {error}") from error


def _load(spark: SparkSession, artifact: storage.Entry, options: dict) -> Model:
    if artifact.is_folder:
        _reject_options(set(options), "a pipeline")
        return PipelineClassifier(PipelineModel.load(artifact.path))
    if (
        not storage.read_bytes(spark, artifact.path, _SNIFFED_BYTES)
        .lstrip()
        .startswith(b"{")
    ):
        return SuppliedModel.from_file(artifact.path, **options)
    _reject_options(set(options) - set(_OPTION_TO_SAVED_FIELD), "JSON weights")
    overrides = {_OPTION_TO_SAVED_FIELD[name]: value for name, value in options.items()}
    return LayeredModel.from_dict(storage.read_json(spark, artifact.path) | overrides)


def _reject_options(options: set[str], model_format: str) -> None:
    if options:
        raise ModelError(
            f"{', '.join(sorted(options))} cannot be set for {model_format}"
        )

"""Neural network and random forest training, with evaluation on held-out customers."""

import logging
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, right

from holdfast import storage
from holdfast.features.matrix import filter_complete_rows, feature_names
from holdfast.history import with_outcome
from holdfast.models.artifacts import load_model, save_model
from holdfast.models.base import Model, ModelInput, OutputKind
from holdfast.models.layered import LayeredModel
from holdfast.models.layers import Layer
from holdfast.models.mllib import PipelineClassifier
from holdfast.models.scoring import score_features
from holdfast.reports.evaluation import model_quality
from holdfast.schema import KEY, RISK_THRESHOLD
from holdfast.scratch import materialize
from holdfast.training.architectures import OneHiddenLayer
from holdfast.training.newton import OptimizationProblem, solve

log = logging.getLogger(__name__)

Trainer = Callable[[DataFrame, list[str]], LayeredModel | PipelineClassifier]


class TrainingResult(NamedTuple):
    """The candidate's predictions for all complete rows, and holdout metrics by model name."""

    predictions: DataFrame
    quality: dict[str, dict]


def is_held_out() -> Column:
    """Return whether a customer is in the holdout set: IDs ending in 0 or 1, about 20%."""
    return coalesce(right(KEY, lit(1)).isin("0", "1"), lit(False))


def train_candidate(
    features: DataFrame,
    reviews: DataFrame,
    trainer: Trainer,
    model_path: str,
    incumbent: Model | None = None,
) -> TrainingResult:
    """Train and save a model, then score with the reloaded copy and compare it with `incumbent`.

    The trainer receives the training set's features and outcomes, without IDs. Each customer's
    rows are deduplicated first so that duplicates cannot bias the model. Holdout metrics are
    also written to `<model_path>.quality.json`.
    """
    spark = features.sparkSession
    feature_cols = feature_names(features)
    complete_df = filter_complete_rows(features).withColumn("held_out", is_held_out())
    examples = materialize(with_outcome(complete_df, reviews))
    train_df = materialize(
        examples.filter(~col("held_out")).distinct().drop(KEY, "held_out")
    )
    churn_rate = train_df.agg(avg("outcome")).first()[0]
    if churn_rate in (None, 0, 1):
        log.warning(
            "The training rows do not show both outcomes; saving a constant model"
        )
        save_model(spark, _constant_model(feature_cols, churn_rate or 0.0), model_path)
    else:
        save_model(spark, trainer(train_df, feature_cols), model_path)
    candidate = load_model(spark, model_path)
    baselines = {} if incumbent is None else {"incumbent": incumbent}
    metrics = _evaluate_models(
        examples.filter("held_out"), {"candidate": candidate, **baselines}
    )
    storage.write_json(spark, f"{model_path}.quality.json", metrics)
    log.info("Held-out quality: %s", metrics)
    return TrainingResult(
        score_features(complete_df, candidate, keep=[KEY, "held_out"]), metrics
    )


def fit_network(
    training: DataFrame, names: list[str], n_units: int = 8, prior_strength: float = 3.0
) -> LayeredModel:
    """Fit a network with one hidden layer, in the same weight format as the pre-trained networks.

    The L2 penalty is `prior_strength` divided by the row count, so it limits overfitting on small
    samples and becomes negligible on large ones. Spark ML's perceptron has no weight penalty.
    """
    network = OneHiddenLayer(len(names), n_units)
    [solution] = solve(
        training,
        names,
        network,
        [OptimizationProblem(prior_strength / training.count())],
    )
    return _scoring_model("network", names, network.layers(solution.coefficients))


def fit_forest(
    training: DataFrame, names: list[str], n_trees: int = 30, max_depth: int = 7
) -> PipelineClassifier:
    """Fit a random forest. Trees are trained in parallel, with one pass over the data per level."""
    forest = RandomForestClassifier(
        labelCol="outcome",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=10,
        featureSubsetStrategy="onethird",
        seed=7,
    )
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    return PipelineClassifier(Pipeline(stages=[assembler, forest]).fit(training))


def _scoring_model(name: str, names: list[str], layers: list[Layer]) -> LayeredModel:
    inputs = [ModelInput.called(feature) for feature in names]
    return LayeredModel(name, OutputKind.SCORE, RISK_THRESHOLD, inputs, layers)


def _constant_model(names: list[str], probability: float) -> LayeredModel:
    layer = Layer("linear", np.zeros((1, len(names))), np.array([probability]))
    return _scoring_model("constant", names, [layer])


def _evaluate_models(
    held_out_df: DataFrame, models: dict[str, Model]
) -> dict[str, dict]:
    scored_dfs = [
        score_features(held_out_df, model, keep=["outcome"]).withColumn(
            "model_name", lit(name)
        )
        for name, model in models.items()
    ]
    metrics_df = model_quality(reduce(DataFrame.unionByName, scored_dfs), list(models))
    return {row.model_name: row.asDict() for row in metrics_df.collect()}

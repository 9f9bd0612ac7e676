"""Logistic regression training for churn, and cross-validation of its L2 penalty."""

import logging
from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, right
from pyspark.sql.types import BooleanType

from holdfast.features.matrix import filter_complete_rows, feature_names
from holdfast.history import with_outcome
from holdfast.models.artifacts import save_model
from holdfast.models.base import ModelInput, OutputKind
from holdfast.models.layered import LayeredModel
from holdfast.schema import DOUBLE, INT, KEY, LONG, RISK_THRESHOLD, STRING, struct
from holdfast.scratch import materialize
from holdfast.session import create_local_df
from holdfast.training.architectures import Linear
from holdfast.training.newton import OptimizationProblem, solve

log = logging.getLogger(__name__)


def train_logistic(
    features: DataFrame, reviews: DataFrame, model_path: str, penalty: float = 0.01
) -> DataFrame:
    """Fit on all complete rows with an outcome, save the model, and return its coefficients.

    If either class is missing there is no optimum, so no model is saved and the result is empty.
    """
    spark = features.sparkSession
    feature_cols = feature_names(features)
    examples = materialize(
        with_outcome(filter_complete_rows(features), reviews).drop(KEY)
    )
    architecture = Linear(len(feature_cols))
    [solution] = solve(
        examples, feature_cols, architecture, [OptimizationProblem(penalty)]
    )
    terms = []
    if solution.coefficients is None:
        log.warning(
            "No model was saved: %d training rows do not show both outcomes",
            solution.n_rows,
        )
    else:
        inputs = [ModelInput.called(name) for name in feature_cols]
        layers = architecture.layers(solution.coefficients)
        model = LayeredModel(
            "logistic", OutputKind.PROBA, RISK_THRESHOLD, inputs, layers
        )
        save_model(spark, model, model_path)
        terms = list(zip([*feature_cols, "intercept"], solution.coefficients.tolist()))
    return create_local_df(
        spark, terms, struct(term=STRING, weight=DOUBLE)
    ).withColumns(
        {"odds_ratio": exp("weight"), "n_rows": lit(solution.n_rows).cast("bigint")}
    )


def cross_validate_penalty(
    features: DataFrame,
    reviews: DataFrame,
    exponents: Sequence[int] = (-3, -2, -1),
    n_folds: int = 3,
) -> DataFrame:
    """Return the held-out log loss per fold for each penalty 10^exponent, and flag the best one.

    Folds are assigned by the last character of the ID, so no customer leaks between training and
    validation. The best penalty has the lowest mean loss across folds; ties go to the larger one.
    """
    feature_cols = feature_names(features)
    fold = F.ascii(right(KEY, lit(1))) % n_folds
    labelled_df = with_outcome(filter_complete_rows(features), reviews)
    examples = materialize(labelled_df.withColumn("fold", fold).drop(KEY))
    grid = list(product(exponents, range(n_folds)))
    problems = [
        OptimizationProblem(10.0**exponent, held_out_fold)
        for exponent, held_out_fold in grid
    ]
    solutions = dict(
        zip(grid, solve(examples, feature_cols, Linear(len(feature_cols)), problems))
    )
    losses: dict[int, list[float]] = {}
    for (exponent, _), solution in solutions.items():
        if solution.held_out_loss is not None:
            losses.setdefault(exponent, []).append(solution.held_out_loss)
    best_exponent = min(
        losses, key=lambda exponent: (fmean(losses[exponent]), -exponent), default=None
    )
    rows = [
        (
            exponent,
            held_out_fold,
            solution.n_held_out,
            solution.held_out_loss,
            exponent == best_exponent,
        )
        for (exponent, held_out_fold), solution in solutions.items()
    ]
    schema = struct(
        penalty_exponent=INT,
        fold=INT,
        n_rows=LONG,
        log_loss=DOUBLE,
        is_best=BooleanType(),
    )
    return create_local_df(features.sparkSession, rows, schema)

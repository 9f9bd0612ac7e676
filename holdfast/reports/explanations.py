"""Model explanations: feature attributions, feature importance and counterfactual scores.

Only complete rows are explained. The baseline for comparison is the vector of feature means over
all complete rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    element_at,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from holdfast.errors import ModelError
from holdfast.features.matrix import filter_complete_rows, compute_feature_means
from holdfast.functions.text import named
from holdfast.models.layered import LayeredModel
from holdfast.models.layers import forward
from holdfast.models.variations import compute_ablation_outputs, shapley_values
from holdfast.operators.batches import map_to_vector, sum_over_batches
from holdfast.schema import INDICATOR_FEATURES, KEY, PROBABILITY, RISK_THRESHOLD
from holdfast.session import get_parallelism


def top_reasons(features: DataFrame, model: LayeredModel, n: int = 3) -> DataFrame:
    """Return the top `n` contributing features for each row a linear model predicts will churn.

    A feature's contribution is weight * (value - mean). Ties are broken by feature order.
    """
    if len(model.layers) != 1:
        raise ModelError(
            f"{model.name} is not linear; use shapley_attributions instead"
        )
    complete_df = filter_complete_rows(features)
    weights = model.layers[0].weights[0].tolist()
    terms = zip(
        model.features, weights, compute_feature_means(complete_df, model.features)
    )
    contributions = [
        struct(
            (weight * (named(name) - mean)).alias("amount"), lit(-i).alias("earliness")
        )
        for i, (name, weight, mean) in enumerate(terms)
    ]
    top_contributions = F.slice(sort_array(array(*contributions), asc=False), 1, n)
    return (
        complete_df.withColumn(
            PROBABILITY, model.output(list(map(named, model.features)))
        )
        .filter(F.col(PROBABILITY) > model.cutoff)
        .select(
            KEY, PROBABILITY, posexplode(top_contributions).alias("place", "reason")
        )
        .select(
            KEY,
            PROBABILITY,
            (F.col("place") + 1).alias("reason_rank"),
            lit(model.features)[-F.col("reason.earliness")].alias("feature"),
            F.col("reason.amount").alias("contribution"),
        )
    )


def contract_offers(features: DataFrame, model: LayeredModel) -> DataFrame:
    """Score each row as is and under each contract term, and select the lowest-scoring term.

    Ties go to the shorter term. Each row is serialized to Python once for all its variants.
    """
    terms = {
        name: term
        for name, (col, term) in INDICATOR_FEATURES.items()
        if col == "contract"
    }
    contract_mask = np.isin(model.features, list(terms))
    offers = [np.equal(model.features, name).astype(float) for name in terms]
    layers = model.layers

    def score_offers(batch: np.ndarray) -> np.ndarray:
        variants = [batch, *(np.where(contract_mask, offer, batch) for offer in offers)]
        return np.column_stack([forward(layers, variant) for variant in variants])

    scores = F.col("scores")
    offer_scores = F.slice(scores, 2, len(terms))
    best_position = array_position(offer_scores, array_min(offer_scores)).cast("int")
    score_columns = ["p_current", *(name.replace("contract_", "p_") for name in terms)]
    return (
        filter_complete_rows(features)
        .select(
            KEY,
            map_to_vector(score_offers, list(map(named, model.features))).alias(
                "scores"
            ),
        )
        .select(
            KEY,
            *[scores[i].alias(name) for i, name in enumerate(score_columns)],
            element_at(lit(list(terms.values())), best_position).alias("best_contract"),
        )
    )


def feature_importance(features: DataFrame, model: LayeredModel) -> DataFrame:
    """Measure score changes and label flips when each feature in turn is set to its mean."""
    complete_df = filter_complete_rows(features).select(*map(named, model.features))
    layers = model.layers
    means = np.array(compute_feature_means(complete_df, model.features))

    def sum_ablation_effects(batch: np.ndarray) -> np.ndarray:
        original = forward(layers, batch)[:, None]
        ablated = compute_ablation_outputs(layers, means, batch)
        flips = (original > RISK_THRESHOLD) != (ablated > RISK_THRESHOLD)
        return np.stack([np.ones_like(ablated), np.abs(ablated - original), flips]).sum(
            axis=1
        )

    n_rows, change, n_flips = sum_over_batches(
        complete_df, sum_ablation_effects, (3, len(means))
    )
    sums = pa.table(
        {"feature": model.features, "n": n_rows, "change": change, "flips": n_flips}
    )
    return features.sparkSession.createDataFrame(sums).select(
        "feature",
        F.col("n").cast("bigint").alias("n_rows"),
        try_divide("change", "n").alias("mean_change"),
        F.col("flips").cast("bigint").alias("n_flips"),
    )


def shapley_attributions(
    features: DataFrame, model: LayeredModel, standard_error: float = 0.0015
) -> DataFrame:
    """Attribute each row's score to its features using estimated Shapley values.

    The estimates always sum to the score minus `baseline`, the score at the feature means.
    Compute cost far exceeds shuffle cost, so rows are first repartitioned for full parallelism.
    """
    complete_df = filter_complete_rows(features)
    means = np.array(compute_feature_means(complete_df, model.features))
    inputs = list(map(named, model.features))
    estimate_shapley = partial(
        shapley_values, model.layers, means, standard_error=standard_error
    )
    return complete_df.repartition(get_parallelism(features.sparkSession)).select(
        KEY,
        model.output(inputs).alias(PROBABILITY),
        lit(float(forward(model.layers, means[None, :])[0])).alias("baseline"),
        map_to_vector(estimate_shapley, inputs).alias("attributions"),
    )

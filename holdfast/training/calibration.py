"""Monotonic calibration of published probabilities against observed churn."""

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lit, when

from holdfast.functions.arrays import count_below
from holdfast.history import current_scores, filter_valid_reviews
from holdfast.schema import KEY, PROBABILITY
from holdfast.scratch import materialize


def compute_calibrated_scores(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each customer's current score before and after isotonic calibration.

    Only reviews observed after a score determine its outcome. The calibrated probability is null
    if no score has an outcome.
    """
    scores = materialize(_scores_with_outcome(runs, reviews))
    churn_rates = (
        scores.filter(isnotnull("outcome"))
        .groupBy(PROBABILITY)
        .agg(avg("outcome").alias("churn_rate"), count("*").alias("n_customers"))
    )
    return scores.select(
        KEY,
        PROBABILITY,
        _fit_isotonic_steps(churn_rates).alias("calibrated_probability"),
    )


def _scores_with_outcome(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    # Two timestamps per customer determine the outcome of any run, so the join is one-to-one.
    latest_review_times = (
        filter_valid_reviews(reviews)
        .groupBy(KEY)
        .agg(
            F.max(when(col("churned") == 1, col("observed_at"))).alias("last_gone"),
            F.max("observed_at").alias("last_review"),
        )
    )
    run_ts = col("run_ts")
    outcome = when(col("last_gone") > run_ts, 1).when(col("last_review") > run_ts, 0)
    return (
        current_scores(runs)
        .join(latest_review_times, KEY, "left")
        .select(KEY, PROBABILITY, outcome.alias("outcome"))
    )


def _fit_isotonic_steps(churn_rates: DataFrame) -> Column:
    """Fit isotonic regression as a step function. Spark's own transform would interpolate.

    Spark pools adjacent violators within each range of scores and then merges the pooled blocks.
    With binary outcomes there are far fewer blocks than scores.
    """
    model = IsotonicRegression(
        featuresCol=PROBABILITY, labelCol="churn_rate", weightCol="n_customers"
    ).fit(churn_rates)
    levels, first_indices = np.unique(model.predictions.toArray(), return_index=True)
    if len(levels) == 0:
        return lit(None).cast("double")
    boundaries = model.boundaries.toArray()[first_indices].tolist()
    return lit(levels.tolist())[
        count_below(col(PROBABILITY), boundaries[1:], inclusive=True)
    ]

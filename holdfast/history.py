"""Shared queries over the prediction history and account reviews.

The queries aggregate to one row per customer, or per customer and run. Downstream windows and
joins therefore process few rows per customer, even when the input is skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from holdfast.operators.skew import skew_join_lookup
from holdfast.schema import KEY, PREDICTION, PROBABILITY

# A prediction is evaluated against the customer's outcome within this many days of its run.
HORIZON_DAYS = 30


def filter_valid_scores(runs: DataFrame) -> DataFrame:
    """Return rows with a probability in [0, 1]."""
    return runs.filter(col(PROBABILITY).between(0, 1))


def filter_valid_labels(runs: DataFrame) -> DataFrame:
    """Return rows with a non-null customer ID and a label of 0 or 1."""
    return runs.filter(isnotnull(KEY) & col(PREDICTION).isin(0, 1))


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return account reviews with a non-null customer ID and a `churned` flag of 0 or 1."""
    return reviews.filter(isnotnull(KEY) & col("churned").isin(0, 1))


def current_scores(runs: DataFrame) -> DataFrame:
    """Return each customer's latest valid probability (highest on ties) and its `run_ts`."""
    return (
        filter_valid_scores(runs)
        .filter(isnotnull(KEY))
        .groupBy(KEY)
        .agg(F.max(struct("run_ts", PROBABILITY)).alias("latest"))
        .select(KEY, "latest.*")
    )


def get_labels_per_run(runs: DataFrame) -> DataFrame:
    """Return one `label` per customer and run, taking the maximum over duplicates."""
    return (
        filter_valid_labels(runs)
        .groupBy(KEY, "run_ts")
        .agg(F.max(PREDICTION).alias("label"))
    )


def with_outcome(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Filter to reviewed customers and add `outcome`, which is 1 if any review recorded churn."""
    outcomes = (
        filter_valid_reviews(reviews)
        .groupBy(KEY)
        .agg(F.max("churned").alias("outcome"))
    )
    return skew_join_lookup(df, outcomes, KEY)

"""Point-in-time backtesting of a model against historical data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from holdfast.functions.times import record_time, time_literal
from holdfast.history import filter_valid_reviews
from holdfast.models.base import Model
from holdfast.models.scoring import score_records
from holdfast.operators.dedup import record_recency
from holdfast.operators.skew import skew_join_lookup
from holdfast.schema import KEY, PREDICTION, PROBABILITY, ROW_ID
from holdfast.scratch import materialize


def backtest(
    reviews: DataFrame,
    extract: DataFrame,
    extracted_at: datetime,
    drops: DataFrame,
    model: Model,
) -> DataFrame:
    """Join each account review to the score of the latest record that arrived before it.

    Reviews after `extracted_at` fall back to the full extract if no drop record precedes them.
    Reviews with no matching record are excluded. Each customer's history is reduced to one score
    per drop before `collect_list`, so the array stays small even for the skewed house account.
    """
    records = drops.unionByName(extract, allowMissingColumns=True).filter(
        isnotnull(KEY)
    )
    timestamped_df = records.withColumn("as_of", record_time())
    entry = struct(
        record_recency().alias("recency"), ROW_ID, "drop_ts", PREDICTION, PROBABILITY
    )
    history_df = (
        score_records(timestamped_df, model, [KEY, "as_of", "drop_ts", ROW_ID])
        .groupBy(KEY, "drop_ts")
        .agg(F.max(entry).alias("entry"))
        .groupBy(KEY)
        .agg(collect_list("entry").alias("history"))
    )
    outcomes_df = (
        filter_valid_reviews(reviews)
        .dropna(subset="observed_at")
        .groupBy(KEY, "observed_at")
        .agg(F.max("churned").alias("churned"))
    )
    prior_scores = F.filter(
        "history",
        lambda score: coalesce(score.drop_ts, time_literal(extracted_at))
        < col("observed_at"),
    )
    latest_score = F.slice(sort_array(prior_scores, asc=False), 1, 1)
    joined_df = skew_join_lookup(materialize(outcomes_df), materialize(history_df), KEY)
    return joined_df.select(KEY, "observed_at", "churned", inline(latest_score)).drop(
        "recency"
    )

"""Current churn risk rankings and revenue at risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping_id,
    isnotnull,
    row_number,
    try_divide,
)

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.history import current_scores
from holdfast.operators.dedup import deduplicate_by_customer
from holdfast.operators.ordering import with_rank
from holdfast.schema import CATEGORIES, KEY, PROBABILITY
from holdfast.scratch import materialize


def top_risk_by_contract(
    runs: DataFrame, extract: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top `n` customers by current score for each contract type.

    For n up to 1000, Spark applies the rank filter before the shuffle, so each task emits at
    most n customers per contract.
    """
    rank_window = Window.partitionBy("contract").orderBy(desc(PROBABILITY), KEY)
    return (
        current_scores(runs)
        .join(deduplicate_by_customer(extract, ["contract"]), KEY)
        .withColumn("risk_rank", row_number().over(rank_window))
        .filter(col("risk_rank") <= n)
        .select("contract", "risk_rank", KEY, PROBABILITY, "run_ts")
    )


def risk_deciles(runs: DataFrame) -> DataFrame:
    """Return each scored customer's exact rank and decile (1 is highest risk). Ties share both."""
    scores_df = materialize(current_scores(runs).select(KEY, PROBABILITY))
    ranked_df, n_customers = with_rank(
        scores_df, 0.0 - col(PROBABILITY), KEY, "risk_rank"
    )
    decile = expr(f"1 + 10 * (risk_rank - 1) div {max(n_customers, 1)}")
    return ranked_df.withColumn("decile", decile.cast("int"))


def revenue_at_risk(runs: DataFrame, extract: DataFrame) -> DataFrame:
    """Compute expected monthly revenue loss over a cube of the three category columns.

    `rolled_up` is the grouping ID: bits 4, 2 and 1 mark the categories a row is not grouped by.
    Rows are pre-aggregated at the finest grain, so the cube does not expand each customer 8x.
    """
    customers_df = deduplicate_by_customer(
        extract.filter(isnotnull(KEY)), [*CATEGORIES, "monthlycharges"]
    )
    expected_loss = col(PROBABILITY) * CUSTOMER_ROLES.number("monthlycharges")
    return (
        customers_df.join(current_scores(runs), KEY, "left")
        .groupBy(*CATEGORIES)
        .agg(
            count("*").alias("customers"),
            count(PROBABILITY).alias("scored"),
            F.sum(PROBABILITY).alias("risk"),
            F.sum(expected_loss).alias("loss"),
        )
        .cube(*CATEGORIES)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("customers").alias("n_customers"),
            F.sum("scored").alias("n_scored"),
            try_divide(F.sum("risk"), F.sum("scored")).alias("mean_probability"),
            F.sum("loss").alias("expected_loss"),
        )
        .select(
            "rolled_up",
            *CATEGORIES,
            "n_customers",
            "n_scored",
            "mean_probability",
            "expected_loss",
        )
    )

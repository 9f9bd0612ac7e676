"""Customer retention by contract type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, product

from holdfast.features.roles import CUSTOMER_ROLES
from holdfast.history import with_outcome
from holdfast.operators.dedup import deduplicate_by_customer
from holdfast.scratch import materialize


def retention_curves(extract: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier retention curves by contract type and month of tenure.

    Reviewed customers are deduplicated to their first record. Those who have not churned are
    censored at their tenure. The windows run after aggregation, on one row per contract and month.
    """
    deduped_df = deduplicate_by_customer(extract, ["contract", "tenure"])
    valid_df = deduped_df.withColumn("tenure", CUSTOMER_ROLES.number("tenure")).filter(
        "tenure >= 0"
    )
    contract_window = Window.partitionBy("contract")
    survival_rate = 1 - col("n_churned") / col("n_at_risk")
    return (
        with_outcome(materialize(valid_df), reviews)
        .groupBy("contract", "tenure")
        .agg(
            F.sum(count("*"))
            .over(contract_window.orderBy(desc("tenure")))
            .alias("n_at_risk"),
            count_if(col("outcome") == 1).alias("n_churned"),
            count_if(col("outcome") == 0).alias("n_censored"),
        )
        .withColumn(
            "retention", product(survival_rate).over(contract_window.orderBy("tenure"))
        )
    )

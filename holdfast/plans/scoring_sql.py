"""DuckDB reference SQL for the scoring queries."""

from holdfast.plans.sql_parts import (
    DEDUPED_DROPS,
    DEDUPED_EXTRACT,
    PREDICTION_SELECT_LIST,
    format_each,
    scored_features,
    scored_records,
)
from holdfast.schema import ATTRIBUTES

CLASSIFIER_PREDICTIONS = f"""
SELECT customerid, (output > cutoff)::INTEGER AS prediction, output AS churn_probability
FROM {scored_features("logistic")}
"""

SCORECARD_LABELS = f"""
SELECT customerid, (output > cutoff)::INTEGER AS prediction FROM {scored_features("scorecard")}
"""

BACKFILLED_SCORES = f"""
SELECT drop_ts, customerid, {PREDICTION_SELECT_LIST}, 'challenger' AS model_name
FROM {scored_records(DEDUPED_DROPS, "challenger")}
"""

CHANGED_CUSTOMER_SCORES = f"""
WITH compared AS (
    SELECT *,
           CASE WHEN lag(row_id) OVER earlier IS NULL THEN 'new'
                WHEN {format_each("{0} IS DISTINCT FROM lag({0}) OVER earlier", ATTRIBUTES, " OR ")}
                THEN 'changed' END AS reason
    FROM (FROM {DEDUPED_DROPS} UNION ALL BY NAME FROM {DEDUPED_EXTRACT})
    WHERE customerid IS NOT NULL
    WINDOW earlier AS (PARTITION BY customerid ORDER BY drop_ts NULLS FIRST)
), changed AS (FROM compared WHERE drop_ts IS NOT NULL AND reason IS NOT NULL)
SELECT drop_ts, customerid, {PREDICTION_SELECT_LIST}, reason FROM {scored_records("changed", "network")}
"""

"""DuckDB reference SQL for the exact churn risk and prediction run reports."""

from holdfast.plans.sql_parts import (
    CURRENT_SCORES,
    DEDUPED_EXTRACT,
    OUTCOMES,
    RUN_LABELS,
    PREDICTION_SELECT_LIST,
    numeric_sql,
    integer_sql,
    scored_records,
)

TOP_RISK_CUSTOMERS = f"""
SELECT contract,
       row_number() OVER (
           PARTITION BY contract ORDER BY churn_probability DESC, customerid)::INTEGER AS risk_rank,
       customerid, churn_probability, run_ts
FROM {CURRENT_SCORES} JOIN {DEDUPED_EXTRACT} USING (customerid)
QUALIFY risk_rank <= 100
"""

RISK_DECILES = f"""
SELECT customerid, churn_probability, rank() OVER (ORDER BY churn_probability DESC) AS risk_rank,
       (1 + 10 * (risk_rank - 1) // count(*) OVER ())::INTEGER AS decile
FROM {CURRENT_SCORES}
"""

REVENUE_AT_RISK = f"""
SELECT grouping(internetservice, contract, paymentmethod)::INTEGER AS rolled_up,
       internetservice, contract, paymentmethod,
       count(*) AS n_customers, count(churn_probability) AS n_scored,
       avg(churn_probability) AS mean_probability,
       sum(churn_probability * {numeric_sql("monthlycharges")}) AS expected_loss
FROM {DEDUPED_EXTRACT} LEFT JOIN {CURRENT_SCORES} USING (customerid)
WHERE customerid IS NOT NULL
GROUP BY CUBE (internetservice, contract, paymentmethod) HAVING count(*) > 0
"""

RUN_SUMMARY = """
SELECT run_ts, count(*) AS n_rows, count(DISTINCT customerid) AS n_customers,
       count(*) FILTER (prediction = 1) AS n_churn, count(score) AS n_scored,
       avg(score) AS mean_probability, quantile_cont(score, 0.5) AS median_probability,
       quantile_cont(score, 0.9) AS p90_probability
FROM (SELECT *, CASE WHEN churn_probability BETWEEN 0 AND 1 THEN churn_probability END AS score
      FROM prediction_runs)
GROUP BY run_ts
"""

LABEL_TRANSITIONS = f"""
SELECT run_ts, count(*) FILTER (previous IS NULL) AS n_first,
       count(*) FILTER (previous = 0 AND label = 1) AS n_became_risky,
       count(*) FILTER (previous = 1 AND label = 0) AS n_recovered,
       count(*) FILTER (previous = 1 AND label = 1) AS n_still_risky,
       count(*) FILTER (previous = 0 AND label = 0) AS n_still_safe
FROM (SELECT *, lag(label) OVER (PARTITION BY customerid ORDER BY run_ts) AS previous
      FROM {RUN_LABELS})
GROUP BY run_ts
"""

RISK_STREAKS = f"""
SELECT customerid, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       count(*)::INTEGER AS n_runs, bool_or(run_ts = latest) AS is_ongoing
FROM (SELECT *, max(run_ts) OVER (PARTITION BY customerid) AS latest,
             row_number() OVER (PARTITION BY customerid ORDER BY run_ts)
             - row_number() OVER (PARTITION BY customerid, label ORDER BY run_ts) AS island
      FROM {RUN_LABELS})
WHERE label = 1 GROUP BY customerid, island HAVING count(*) >= 3
"""

RUN_ACCURACY = f"""
SELECT run_ts,
       count(*) FILTER (label = 1 AND outcome = 1) AS tp,
       count(*) FILTER (label = 1 AND outcome = 0) AS fp,
       count(*) FILTER (label = 0 AND outcome = 1) AS fn,
       count(*) FILTER (label = 0 AND outcome = 0) AS tn,
       count(*) FILTER (outcome IS NULL) AS n_unknown,
       tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM (SELECT *, (SELECT max(churned) FROM churn_outcomes o
                 WHERE o.customerid = l.customerid AND churned IN (0, 1)
                   AND observed_at > run_ts AND observed_at <= run_ts + INTERVAL 30 DAYS) AS outcome
      FROM {RUN_LABELS} l)
GROUP BY run_ts
"""

_RECORDS_AS_OF_REVIEW = f"""(
    SELECT * FROM (SELECT customerid, observed_at, max(churned) AS churned FROM churn_outcomes
                   WHERE churned IN (0, 1) GROUP BY ALL)
    JOIN (FROM customer_drops UNION ALL BY NAME FROM {DEDUPED_EXTRACT}) USING (customerid)
    WHERE coalesce(drop_ts, TIMESTAMP '2025-03-01') < observed_at
    QUALIFY row_number() OVER (
        PARTITION BY customerid, observed_at
        ORDER BY drop_ts IS NULL, coalesce(exported_at, drop_ts) DESC, drop_ts DESC, row_id) = 1)"""

SCORES_BEFORE_REVIEWS = f"""
SELECT customerid, observed_at, churned, row_id, drop_ts, {PREDICTION_SELECT_LIST}
FROM {scored_records(_RECORDS_AS_OF_REVIEW, "network")}
"""

RETENTION_CURVES = f"""
WITH customers AS (
    SELECT contract, {integer_sql("tenure")} AS months, outcome
    FROM {DEDUPED_EXTRACT} JOIN {OUTCOMES} USING (customerid) WHERE months >= 0),
steps AS (
    SELECT contract, months AS tenure,
           (SELECT count(*) FROM customers o
            WHERE o.contract IS NOT DISTINCT FROM c.contract AND o.months >= c.months) AS n_at_risk,
           count(*) FILTER (outcome = 1) AS n_churned, count(*) FILTER (outcome = 0) AS n_censored
    FROM customers c GROUP BY contract, months)
SELECT *, product(1 - n_churned / n_at_risk) OVER (PARTITION BY contract ORDER BY tenure)
          AS retention
FROM steps
"""

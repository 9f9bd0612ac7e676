"""DuckDB SQL for the expected output of each streaming job after it has consumed all input."""

from holdfast.plans.sql_parts import (
    CUSTOMER_SELECT_LIST,
    DEDUPED_DROPS,
    LATEST_RECORDS,
    PREDICTION_SELECT_LIST,
    numeric_sql,
    scored_records,
    unpivot_sql,
)
from holdfast.schema import CATEGORIES, MEASURES

SCORES_ON_ARRIVAL = f"""
SELECT drop_ts, customerid, {PREDICTION_SELECT_LIST}
FROM {scored_records(DEDUPED_DROPS, "network", "PARTITION BY drop_ts")}
"""

CURRENT_RISK = f"""
SELECT customerid, {PREDICTION_SELECT_LIST}, as_of, row_id FROM {scored_records(LATEST_RECORDS, "network")}
"""

DISTINCT_TIMELY_RECORDS = f"""
SELECT DISTINCT exported_at, {CUSTOMER_SELECT_LIST} FROM customer_drops
WHERE exported_at BETWEEN drop_ts - INTERVAL 14 DAYS AND drop_ts
"""

UNTIMELY_ROWS = """
FROM customer_drops WHERE (exported_at BETWEEN drop_ts - INTERVAL 14 DAYS AND drop_ts) IS NOT TRUE
"""

DAILY_INTAKE = """
SELECT coalesce(exported_at, drop_ts)::DATE AS export_date, count(*) AS n_rows,
       count(*) FILTER (drop_ts > exported_at + INTERVAL 24 HOURS) AS n_late,
       count(*) - count(customerid) AS n_no_id,
       count(*) FILTER (coalesce(replace(totalcharges, ' ', ''), '') = '') AS n_blank_total,
       max(drop_ts) AS last_drop_ts
FROM customer_drops GROUP BY export_date
"""

RUNNING_FIT = f"""
WITH kept AS {DEDUPED_DROPS}, drops AS (SELECT DISTINCT drop_ts FROM customer_drops)
SELECT drops.drop_ts, column_name, min(value) AS min_value, max(value) AS max_value,
       NULL::VARCHAR[] AS categories
FROM drops JOIN {unpivot_sql("kept", "drop_ts", {name: numeric_sql(name) for name in MEASURES})} seen
  ON seen.drop_ts <= drops.drop_ts
GROUP BY drops.drop_ts, column_name
UNION ALL
SELECT drops.drop_ts, column_name, NULL, NULL, list_sort(list_distinct(list(DISTINCT value)))
FROM drops JOIN {unpivot_sql("kept", "drop_ts", {name: name for name in CATEGORIES})} seen
  ON seen.drop_ts <= drops.drop_ts
GROUP BY drops.drop_ts, column_name
"""

RISK_ALERTS = """
SELECT *, lag(run_ts) OVER in_time AS previous_run_ts,
       lag(churn_probability) OVER in_time AS previous_probability
FROM (SELECT customerid, run_ts, max(churn_probability) AS churn_probability FROM prediction_runs
      WHERE customerid IS NOT NULL AND churn_probability BETWEEN 0 AND 1 GROUP BY ALL)
WINDOW in_time AS (PARTITION BY customerid ORDER BY run_ts)
QUALIFY churn_probability > 0.5 AND previous_probability <= 0.5
"""

OUTCOME_MATCHES = """
SELECT DISTINCT customerid, run_ts, prediction, observed_at, churned,
       prediction = churned AS is_correct
FROM prediction_runs JOIN churn_outcomes USING (customerid)
WHERE prediction IN (0, 1) AND churned IN (0, 1)
  AND reported_at BETWEEN observed_at AND observed_at + INTERVAL 14 DAYS
  AND observed_at > run_ts AND observed_at <= run_ts + INTERVAL 30 DAYS
"""

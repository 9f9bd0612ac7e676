"""DuckDB SQL equivalents of the per-customer tables."""

from holdfast.plans.sql_parts import (
    CUSTOMER_SELECT_LIST,
    DEDUPED_EXTRACT,
    LATEST_RECORDS,
    format_each,
)

_PLAN_COLUMNS = ("internetservice", "contract", "paymentmethod", "monthlycharges")

CUSTOMER_MASTER = f"""
SELECT {CUSTOMER_SELECT_LIST}, as_of,
       CASE WHEN customerid IN (SELECT customerid FROM customer_extract) THEN 'updated'
            ELSE 'inserted' END AS status
FROM {LATEST_RECORDS}
UNION ALL
SELECT {CUSTOMER_SELECT_LIST}, NULL, 'kept'
FROM {DEDUPED_EXTRACT} ANTI JOIN customer_drops USING (customerid)
WHERE customerid IS NOT NULL
"""

LATEST_PREDICTIONS = """
SELECT customerid, prediction, churn_probability, run_ts,
       min(run_ts) OVER (PARTITION BY customerid) AS first_run_ts
FROM prediction_runs
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customerid
    ORDER BY run_ts DESC, churn_probability DESC NULLS LAST, prediction DESC NULLS LAST) = 1
"""

PLAN_VERSIONS = f"""
WITH records AS (
    FROM customer_drops WHERE customerid IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, exported_at ORDER BY drop_ts DESC, row_id) = 1
), marked AS (
    SELECT *, lag(row_id) OVER earlier IS NULL
              OR {format_each("{0} IS DISTINCT FROM lag({0}) OVER earlier", _PLAN_COLUMNS, " OR ")} AS is_start
    FROM records WINDOW earlier AS (PARTITION BY customerid ORDER BY exported_at)
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (
        PARTITION BY customerid ORDER BY exported_at)::INTEGER AS version_no
    FROM marked)
SELECT customerid, version_no, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY customerid ORDER BY version_no) AS valid_to,
       {format_each("{0}", _PLAN_COLUMNS)}, count(*) AS n_records
FROM numbered GROUP BY customerid, version_no, {format_each("{0}", _PLAN_COLUMNS)}
"""

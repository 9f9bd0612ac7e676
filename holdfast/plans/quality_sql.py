"""DuckDB reference SQL for the exact data quality checks and profiling queries."""

from holdfast.plans.sql_parts import (
    CUSTOMER_SELECT_LIST,
    DECIMAL_PATTERN,
    ENCODED_COLUMNS,
    HEADERS,
    DEDUPED_DROPS,
    DEDUPED_EXTRACT,
    numeric_sql,
    binary_case_sql,
    format_each,
    finite_or_null,
    names_where,
    number,
    record_inputs,
    unpivot_sql,
    string_list_literal,
)
from holdfast.schema import (
    ATTRIBUTES,
    CATEGORIES,
    CUSTOMER_COLUMNS,
    EXPECTED_CATEGORIES,
    FEATURES,
    INDICATOR_FEATURES,
    PLAIN_FEATURES,
)

_UNPIVOTED_DROPS = unpivot_sql(
    "customer_drops", "drop_ts", {name: name for name in CUSTOMER_COLUMNS}
)
_EXPECTED_NAMES = string_list_literal(CUSTOMER_COLUMNS)

_IS_VALID = {
    "customerid": "replace(customerid, ' ', '') <> ''",
    "seniorcitizen": "seniorcitizen IN ('0', '1')",
    **{
        name: binary_case_sql(name, "true", "true", "false") for name in ENCODED_COLUMNS
    },
    **{
        name: f"{name} IN {string_list_literal(values)}"
        for name, values in EXPECTED_CATEGORIES.items()
    },
    "tenure": f"{number('tenure')} >= 0 AND {number('tenure')} < 2147483648",
    "monthlycharges": f"{numeric_sql('monthlycharges')} >= 0",
    "totalcharges": (
        f"coalesce(replace(totalcharges, ' ', ''), '') = '' OR {numeric_sql('totalcharges')} >= 0"
    ),
}
_IS_INVALID = {name: f"({_IS_VALID[name]}) IS NOT TRUE" for name in CUSTOMER_COLUMNS}

QUARANTINED_ROWS = f"""
SELECT row_id, drop_ts, customerid, {names_where(_IS_INVALID)} AS bad_columns
FROM customer_drops WHERE len(bad_columns) > 0
"""

HEADER_REPORT = f"""
SELECT file_name,
       list_filter({_EXPECTED_NAMES}, lambda name: name NOT IN names) AS missing_columns,
       list_sort(list_filter(list_distinct(names), lambda name: name NOT IN {_EXPECTED_NAMES}))
           AS unknown_columns,
       list_sort(list_filter(list_distinct(names),
                 lambda name: len(list_filter(names, lambda other: other = name)) > 1))
           AS repeated_columns,
       'customerid' IN names AS has_key,
       names = {_EXPECTED_NAMES} AS is_standard,
       n_lines - 1 AS n_later_lines
FROM {HEADERS}
"""

_UNMAPPED_VALUE_EXPRS = {
    name: binary_case_sql(name, "NULL", "NULL", name) for name in ENCODED_COLUMNS
}

UNMAPPED_VALUES = f"""
SELECT column_name, value AS raw_value, count(*) AS n_rows,
       count(DISTINCT customerid) AS n_customers, min(drop_ts) AS first_drop_ts
FROM {unpivot_sql("customer_drops", "customerid, drop_ts", _UNMAPPED_VALUE_EXPRS)}
WHERE value IS NOT NULL GROUP BY ALL
"""

INFERRED_TYPES = f"""
WITH fits AS (
    SELECT *, regexp_full_match(value, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(value, '{DECIMAL_PATTERN}') AND {number("value")} IS NOT NULL AS is_double
    FROM {_UNPIVOTED_DROPS})
SELECT drop_ts, column_name,
       CASE count(value)
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(value AS INTEGER)) FILTER (is_whole) THEN 'int'
            WHEN count(TRY_CAST(value AS BIGINT)) FILTER (is_whole) THEN 'bigint'
            WHEN count(value) FILTER (is_double) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(value) FILTER (NOT is_double) AS n_not_numeric
FROM fits GROUP BY drop_ts, column_name
"""

COLUMN_PROFILES = format_each(
    """
SELECT '{0}' AS column_name, count(*) - count({0}) AS n_null,
       count(*) FILTER (replace({0}, ' ', '') = '') AS n_blank,
       count(DISTINCT {0}) AS n_distinct, max(length({0}))::INTEGER AS max_length,
       first({0} ORDER BY n DESC, {0}) AS top_value, coalesce(max(n), 0) AS top_count
FROM (SELECT {0}, count({0}) OVER (PARTITION BY {0}) AS n FROM customer_drops)
""",
    CUSTOMER_COLUMNS,
    "UNION ALL",
)

KEY_CONFLICTS = f"""
SELECT drop_ts, customerid, count(*) AS n_rows,
       count(DISTINCT [{format_each("{0}", ATTRIBUTES)}]) AS n_versions, min(row_id) AS kept_row_id,
       {names_where({name: f"count(DISTINCT [{name}]) > 1" for name in ATTRIBUTES})}
           AS differing_columns
FROM customer_drops GROUP BY drop_ts, customerid HAVING count(*) > 1
"""

REPEATED_DROPS = f"""
SELECT drop_ts, n_rows, nullif(min(drop_ts) OVER (PARTITION BY content), drop_ts) AS same_as_drop_ts
FROM (SELECT drop_ts, count(*) AS n_rows, list_sort(list([{CUSTOMER_SELECT_LIST}])) AS content
      FROM customer_drops GROUP BY drop_ts)
"""

_BINS = {name: name for name in CATEGORIES} | {
    name: f"(floor({numeric_sql(name)} / {width}) + 0.0)::VARCHAR"
    for name, width in {"tenure": 6, "monthlycharges": 10, "totalcharges": 500}.items()
}

POPULATION_STABILITY = f"""
WITH binned AS (
    SELECT drop_ts, column_name, value, 1 AS in_drop FROM {unpivot_sql(DEDUPED_DROPS, "drop_ts", _BINS)}
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT drop_ts) FROM customer_drops)), column_name, value, 0
    FROM {unpivot_sql(DEDUPED_EXTRACT, "row_id", _BINS)}
), shares AS (
    SELECT drop_ts, column_name,
           greatest(sum(in_drop) / sum(sum(in_drop)) OVER whole, 0.0001) AS p,
           greatest(sum(1 - in_drop) / nullif(sum(sum(1 - in_drop)) OVER whole, 0), 0.0001) AS q
    FROM binned GROUP BY drop_ts, column_name, value
    WINDOW whole AS (PARTITION BY drop_ts, column_name))
SELECT drop_ts, column_name, count(*)::INTEGER AS n_bins, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
"""

SCORE_DISTANCES = """
WITH scores AS (FROM prediction_runs WHERE churn_probability BETWEEN 0 AND 1),
pairs AS (
    SELECT run_ts, lag(run_ts) OVER in_time AS previous_run_ts, count(*) AS n_scores,
           lag(count(*)) OVER in_time AS n_previous
    FROM scores GROUP BY run_ts WINDOW in_time AS (ORDER BY run_ts)
), gaps AS (
    SELECT p.*, abs(sum((s.run_ts = p.run_ts)::INTEGER) OVER at_or_below / n_scores
                    - sum((s.run_ts <> p.run_ts)::INTEGER) OVER at_or_below / n_previous) AS gap
    FROM pairs p JOIN scores s ON s.run_ts BETWEEN p.previous_run_ts AND p.run_ts
    WINDOW at_or_below AS (PARTITION BY p.run_ts ORDER BY churn_probability))
SELECT run_ts, previous_run_ts, n_scores, n_previous, max(gap) AS ks_distance FROM gaps GROUP BY ALL
"""


def _feature_summary_sql(name: str) -> str:
    n_bad_group = "NULL::BIGINT"
    if name in INDICATOR_FEATURES:
        group = [
            other
            for other in INDICATOR_FEATURES
            if other.startswith(name.split("_")[0])
        ]
        n_bad_group = f"count(*) FILTER ({' + '.join(group)} <> 1)"
    return f"""
SELECT '{name}' AS feature, count(*) - count(v) AS n_missing,
       count(*) FILTER (v < 0 OR v > 1) AS n_out_of_range,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, {n_bad_group} AS n_bad_group
FROM (SELECT *, {finite_or_null(f"{name}::DOUBLE")} AS v FROM feature_rows)
"""


FEATURE_FILE_REPORT = format_each(_feature_summary_sql, FEATURES, "UNION ALL")

_LEVELS = (
    "list_transform(list_sort(list_distinct(list({0}))), lambda level: ['{0}', level])"
)

INPUT_COVERAGE = f"""
WITH fitted AS (
    SELECT drop_ts,
           [{format_each("['{0}', NULL]", PLAIN_FEATURES)}]
           || {format_each(_LEVELS, CATEGORIES, " || ")} AS features
    FROM {DEDUPED_DROPS} GROUP BY drop_ts
), models AS (
    SELECT *, list_transform(inputs, lambda i: [i.source_column, i.category]) AS needed
    FROM saved_models)
SELECT drop_ts, model_name, len(features)::INTEGER AS n_features,
       len(list_filter(features, lambda f: NOT list_contains(needed, f)))::INTEGER AS n_unused,
       [i.feature FOR i IN inputs IF NOT list_contains(features, [i.source_column, i.category])]
           AS missing_inputs,
       features IS NOT DISTINCT FROM needed AS fits_by_position
FROM fitted JOIN models ON true
"""

UNSCORABLE_CUSTOMERS = f"""
SELECT customerid, row_id,
       list_transform(list_filter(inputs, lambda i, place: x[place] IS NULL), lambda i: i.feature)
           AS missing_inputs
FROM {record_inputs(DEDUPED_EXTRACT, "network")} WHERE list_count(x) < len(x)
"""

SINK_DIFFERENCES = """
WITH a AS (
    SELECT customerid, prediction, churn_probability, count(*) AS n, min(run_ts) AS first_run_ts
    FROM prediction_runs GROUP BY ALL
), t AS (SELECT *, count(*) AS n FROM loaded_predictions GROUP BY ALL)
SELECT coalesce(a.customerid, t.customerid) AS customerid,
       coalesce(a.prediction, t.prediction) AS prediction,
       coalesce(a.churn_probability, t.churn_probability) AS churn_probability,
       coalesce(a.n, 0) AS n_archived, coalesce(t.n, 0) AS n_loaded,
       CASE WHEN n_loaded < n_archived THEN 'missing'
            WHEN n_archived = 0 THEN 'unarchived' ELSE 'repeated' END AS status,
       first_run_ts
FROM a FULL JOIN t
  ON a.customerid IS NOT DISTINCT FROM t.customerid
 AND a.prediction IS NOT DISTINCT FROM t.prediction
 AND a.churn_probability IS NOT DISTINCT FROM t.churn_probability
WHERE a.n IS DISTINCT FROM t.n
"""

"""DuckDB reference SQL for the exact model evaluation and explainability queries."""

from holdfast.plans.sql_parts import (
    COMPLETE_ROWS,
    DEDUPED_DROPS,
    OUTCOMES,
    format_each,
    feature_inputs,
    scored_features,
    scored_records,
    with_model_output,
)

_NUMBERED_ROWS = "MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {0})"

_SCORED_OUTCOMES = f"""(
    SELECT model_name, output AS p, outcome AS y
    FROM {with_model_output(feature_inputs("feature_rows", "kind <> 'label'"))}
    JOIN {OUTCOMES} USING (customerid) WHERE output IS NOT NULL)"""

MODEL_AGREEMENT = f"""
WITH numbered AS {_NUMBERED_ROWS.format("feature_rows")},
votes AS (
    SELECT row_no, model_name, output > cutoff AS flags,
           CASE WHEN kind <> 'label' THEN output END AS p
    FROM {with_model_output(feature_inputs("numbered"))} WHERE output IS NOT NULL
), pairs AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b
    FROM saved_models a JOIN saved_models b ON a.model_name < b.model_name)
SELECT model_a, model_b, count(a.row_no) AS n_rows,
       count(*) FILTER (a.flags AND b.flags) AS n_both,
       count(*) FILTER (a.flags AND NOT b.flags) AS n_only_a,
       count(*) FILTER (b.flags AND NOT a.flags) AS n_only_b,
       count(*) FILTER (NOT a.flags AND NOT b.flags) AS n_neither,
       avg(abs(a.p - b.p)) AS mean_gap
FROM pairs LEFT JOIN (votes a JOIN votes b ON a.row_no = b.row_no)
  ON a.model_name = model_a AND b.model_name = model_b
GROUP BY ALL
"""

MODEL_QUALITY = f"""
WITH ranked AS (
    SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS kept,
           rank() OVER (PARTITION BY model_name ORDER BY p)
           + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS mid_rank
    FROM {_SCORED_OUTCOMES})
SELECT model_name, count(y) AS n_rows, count(*) FILTER (y = 1) AS n_churned,
       (sum(mid_rank * y) - n_churned * (n_churned + 1) / 2)
           / nullif(n_churned * (n_rows - n_churned), 0) AS auc,
       avg(-ln(CASE y WHEN 1 THEN kept ELSE 1 - kept END)) AS log_loss,
       avg((p - y) ** 2) AS brier
FROM saved_models LEFT JOIN ranked USING (model_name)
WHERE kind <> 'label' GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
SELECT pct::INTEGER AS threshold_pct,
       count(*) FILTER (p > pct / 100 AND y = 1) AS tp,
       count(*) FILTER (p > pct / 100 AND y = 0) AS fp,
       count(*) FILTER (p <= pct / 100 AND y = 1) AS fn,
       count(*) FILTER (p <= pct / 100 AND y = 0) AS tn,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM range(101) thresholds(pct) LEFT JOIN {_SCORED_OUTCOMES} ON model_name = 'network'
GROUP BY pct
"""

CALIBRATION_GAINS = f"""
SELECT model_name, band, count(*) AS n_rows, avg(p) AS mean_probability, avg(y) AS churn_rate,
       sum(sum(y)) OVER (PARTITION BY model_name ORDER BY band DESC)
           / nullif(sum(sum(y)) OVER (PARTITION BY model_name), 0) AS captured_share
FROM (SELECT *, least(floor(10 * p), 9)::INTEGER AS band FROM {_SCORED_OUTCOMES})
GROUP BY model_name, band
"""

REFIT_SHIFT = f"""
SELECT own.drop_ts, count(own.output) AS n_scored,
       count(*) FILTER ((own.output > 0.5) <> (trained.output > 0.5)) AS n_flips,
       avg(abs(own.output - trained.output)) AS mean_shift,
       max(abs(own.output - trained.output)) AS max_shift
FROM {scored_records(DEDUPED_DROPS, "network", "PARTITION BY drop_ts")} own
JOIN {scored_records(DEDUPED_DROPS, "network")} trained USING (row_id)
GROUP BY own.drop_ts
"""


def _cells(model_name: str) -> str:
    """Build a subquery with one row per (row_no, model input), with its value and feature mean."""
    return f"""(
        SELECT *, avg(value) OVER (PARTITION BY place) AS mean
        FROM (SELECT row_no, x, unnest(x) AS value, generate_subscripts(x, 1) AS place
              FROM {feature_inputs("numbered", f"model_name = '{model_name}'")})
        JOIN (SELECT unnest(inputs).feature AS feature, generate_subscripts(inputs, 1) AS place,
                     unnest(layers[1].weights[1]) AS weight
              FROM saved_models WHERE model_name = '{model_name}') USING (place))"""


TOP_REASONS = f"""
WITH numbered AS {_NUMBERED_ROWS.format(COMPLETE_ROWS)}
SELECT customerid, output AS churn_probability,
       row_number() OVER (
           PARTITION BY row_no ORDER BY weight * (value - mean) DESC, place
       )::INTEGER AS reason_rank,
       feature, weight * (value - mean) AS contribution
FROM {scored_features("logistic", "numbered")} JOIN {_cells("logistic")} USING (row_no)
WHERE output > cutoff
QUALIFY reason_rank <= 3
"""

_CONTRACT_TERMS = ("month_to_month", "one_year", "two_year")


def _join_term_scores(term: str) -> str:
    overrides = format_each(
        lambda other: f"{int(other == term)} AS contract_{other}", _CONTRACT_TERMS
    )
    scored_sql = scored_features(
        "network", f"(SELECT * REPLACE ({overrides}) FROM numbered)"
    )
    return f"JOIN (SELECT row_no, output AS p_{term} FROM {scored_sql}) USING (row_no)"


CONTRACT_OFFERS = f"""
WITH numbered AS {_NUMBERED_ROWS.format(COMPLETE_ROWS)}
SELECT customerid, output AS p_current, {format_each("p_{0}", _CONTRACT_TERMS)},
       CASE least({format_each("p_{0}", _CONTRACT_TERMS)}) WHEN p_month_to_month THEN 'Month-to-month'
            WHEN p_one_year THEN 'One year' ELSE 'Two year' END AS best_contract
FROM {scored_features("network", "numbered")} {format_each(_join_term_scores, _CONTRACT_TERMS, " ")}
"""

FEATURE_IMPORTANCE = f"""
WITH numbered AS {_NUMBERED_ROWS.format(COMPLETE_ROWS)},
replaced AS (
    SELECT row_no, feature, layers,
           list_transform(x, lambda v, at_place: CASE at_place WHEN place THEN mean ELSE v END) AS x
    FROM {_cells("network")} JOIN saved_models ON model_name = 'network'
), changes AS (
    SELECT feature, actual.output AS actual, varied.output AS varied
    FROM {scored_features("network", "numbered")} actual
    JOIN {with_model_output("replaced")} varied USING (row_no))
SELECT feature, count(actual) AS n_rows, avg(abs(actual - varied)) AS mean_change,
       count(*) FILTER ((actual > 0.5) <> (varied > 0.5)) AS n_flips
FROM (SELECT unnest(inputs).feature AS feature FROM saved_models WHERE model_name = 'network')
LEFT JOIN changes USING (feature)
GROUP BY feature
"""

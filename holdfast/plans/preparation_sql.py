"""DuckDB reference SQL for the preparation queries."""

from holdfast.plans.sql_parts import (
    ENCODED_COLUMNS,
    HEADERS,
    DEDUPED_DROPS,
    DEDUPED_EXTRACT,
    numeric_sql,
    ascii_lower,
    binary_case_sql,
    csv_fields,
    format_each,
    finite_or_null,
    indicators,
    integer_sql,
    scaled,
    unpivot_sql,
    string_list_literal,
    strip_bom,
)
from holdfast.schema import CATEGORIES, CUSTOMER_COLUMNS, FEATURES, MEASURES


def _clean_column_sql(name: str) -> str:
    if name in ENCODED_COLUMNS:
        return f"{binary_case_sql(name, '1', '0', integer_sql(name))} AS {name}"
    if name in ("seniorcitizen", "tenure"):
        return f"{integer_sql(name)} AS {name}"
    return f"{numeric_sql(name)} AS {name}" if name in MEASURES else name


def _scale_by_extract_sql(name: str) -> str:
    min_sql, max_sql = (
        f"(SELECT {agg}({numeric_sql(name)}) FROM kept)" for agg in ("min", "max")
    )
    return f"{scaled(numeric_sql(name), min_sql, max_sql)} AS {name}"


_IS_UNSEEN = (
    "(d.{0} IS NOT NULL AND NOT EXISTS (FROM kept WHERE kept.{0} = d.{0}))::INTEGER"
)

PARSED_RESELLER_LINES = f"""
SELECT file_name, line_no,
       CASE WHEN NOT list_contains(names, 'customerid') THEN 'no_key'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) < len(names) THEN 'short'
            WHEN len(fields) > len(names) THEN 'long' ELSE 'ok' END AS status,
       {format_each("nullif(fields[list_position(names, '{0}')], '') AS {0}", CUSTOMER_COLUMNS)}
FROM (
    SELECT *,
           CASE WHEN list_contains(names, 'customerid') THEN {csv_fields("line_text")} END AS fields
    FROM csv_lines JOIN {HEADERS} USING (file_name)
    WHERE line_text <> '' AND {strip_bom("line_text")} <> header)
"""

FIRST_ROW_PER_CUSTOMER = """
SELECT *, count(*) OVER customer AS n_rows FROM customer_drops
WINDOW customer AS (PARTITION BY customerid)
QUALIFY row_id = min(row_id) OVER customer
"""

CLEANED_ROWS = f"SELECT row_id, {format_each(_clean_column_sql, CUSTOMER_COLUMNS)} FROM customer_drops"

CATEGORY_VOCABULARY = f"""
SELECT column_name, value AS category,
       row_number() OVER (
           ORDER BY list_position({string_list_literal(CATEGORIES)}, column_name), value)::INTEGER - 1
           AS indicator_no,
       indicator_name,
       count(*) OVER (PARTITION BY {ascii_lower("indicator_name")}) > 1 AS name_clash,
       n_customers
FROM (
    SELECT column_name, value, column_name || '_' || replace(value, ' ', '_') AS indicator_name,
           count(*) AS n_customers
    FROM {unpivot_sql(DEDUPED_EXTRACT, "row_id", {name: name for name in CATEGORIES})}
    WHERE value IS NOT NULL GROUP BY ALL)
"""

MEASURE_RANGES = f"""
SELECT drop_ts, column_name, count(value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, coalesce(min(value) <> max(value), false) AS is_scaled
FROM {unpivot_sql(DEDUPED_DROPS, "drop_ts", {name: numeric_sql(name) for name in MEASURES})}
GROUP BY drop_ts, column_name
"""

FEATURE_MATRIX = f"""
SELECT *, (len(features) - list_count(features))::INTEGER AS n_missing
FROM (SELECT customerid, [{format_each(finite_or_null("{0}::DOUBLE"), FEATURES)}] AS features FROM feature_rows)
"""

ORDER_FEATURES = f"""
WITH kept AS (
    SELECT *, {finite_or_null("o_totalprice")} AS price FROM orders
    QUALIFY o_orderkey = min(o_orderkey) OVER (PARTITION BY o_custkey))
SELECT o_custkey, o_orderkey,
       CASE o_orderstatus WHEN 'F' THEN '1' WHEN 'O' THEN '0' ELSE o_orderstatus END
           AS o_orderstatus,
       {scaled("price", "min(price) OVER ()", "max(price) OVER ()")} AS o_totalprice,
       {indicators(["o_orderpriority"], "kept")} AS indicators,
       'o_orderpriority_' || replace(o_orderpriority, ' ', '_') AS indicator_name
FROM kept
"""

DROPS_UNDER_EXTRACT_FIT = f"""
WITH kept AS {DEDUPED_EXTRACT}
SELECT row_id, {format_each(_scale_by_extract_sql, MEASURES)},
       {indicators(CATEGORIES, "kept")} AS indicators,
       {format_each(_IS_UNSEEN, CATEGORIES, " + ")} AS n_unseen
FROM customer_drops d
"""

"""DuckDB SQL fragments shared by the `_sql` modules.

The SQL favors readability and is not optimized for data skew or performance.
"""

from collections.abc import Callable, Iterable

from holdfast.schema import (
    ADD_ONS,
    CATEGORIES,
    CUSTOMER_COLUMNS,
    FEATURES,
    FLAGS,
    MEASURES,
)

ENCODED_COLUMNS = ("gender", *FLAGS)

# Number of layers unrolled in `with_model_output`. Increase it to support deeper models.
MAX_LAYERS = 3


def format_each(
    template: str | Callable[[str], str], names: Iterable[str], separator: str = ", "
) -> str:
    """Apply a template (a callable or a {0} format string) to each name and join the results."""
    return separator.join(
        map(template.format if isinstance(template, str) else template, names)
    )


def string_list_literal(names: Iterable[str]) -> str:
    """Build a SQL list literal of the quoted names."""
    return "[" + format_each("'{0}'", names) + "]"


def names_where(conditions: dict[str, str]) -> str:
    """Build a SQL list of the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Parse a string as a double, yielding null if it is invalid or not finite."""
    numeric_text = (
        f"regexp_extract({text}, '^[[:space:]]*({DECIMAL_PATTERN})[[:space:]]*$', 1)"
    )
    return finite_or_null(f"TRY_CAST({numeric_text} AS DOUBLE)")


def integer_sql(text: str) -> str:
    """Parse a string as a number and truncate it toward zero, yielding null on 32-bit overflow."""
    return f"TRY_CAST(trunc({number(text)}) AS INTEGER)"


def numeric_sql(column: str) -> str:
    """Parse a measure column or `seniorcitizen` as a double."""
    if column in ("tenure", "seniorcitizen"):
        return f"{integer_sql(column)}::DOUBLE"
    return number(f"replace({column}, ' ', '')" if column == "totalcharges" else column)


def binary_case_sql(column: str, when_one: str, when_zero: str, otherwise: str) -> str:
    """Build a CASE expression on whether a flag or gender value encodes to 1, 0 or neither."""
    if column == "gender":
        return f"CASE gender WHEN 'Female' THEN {when_one} WHEN 'Male' THEN {when_zero} ELSE {otherwise} END"
    no_service = {"multiplelines": ", 'No phone service'"}
    no_service.update(dict.fromkeys(ADD_ONS, ", 'No internet service'"))
    return (
        f"CASE WHEN {column} = 'Yes' THEN {when_one}"
        f" WHEN {column} IN ('No'{no_service.get(column, '')}) THEN {when_zero} ELSE {otherwise} END"
    )


def scaled(value: str, low: str, high: str) -> str:
    """Min-max scale the value if `low` < `high`, otherwise leave it unchanged."""
    return f"CASE WHEN {low} < {high} THEN ({value} - {low}) / ({high} - {low}) ELSE {value} END"


def prepared(column: str) -> str:
    """Preprocess a plain feature, keeping its name. Measures are min-max scaled over all rows."""
    if column in ENCODED_COLUMNS:
        return binary_case_sql(column, "'1'", "'0'", column) + f" AS {column}"
    if column in MEASURES:
        value = numeric_sql(column)
        return f"{scaled(value, f'min({value}) OVER ()', f'max({value}) OVER ()')} AS {column}"
    return f"{integer_sql(column)} AS {column}"


def unpivot_sql(relation: str, id_columns: str, values: dict[str, str]) -> str:
    """Unpivot the named expressions into (column_name, value) rows, retaining `id_columns`."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS column_name, {value} AS value FROM {relation}"
        for name, value in values.items()
    )
    return "(" + " UNION ALL ".join(selects) + ")"


def with_model_output(relation: str) -> str:
    """Run the forward pass, replacing the input list `x` and the model's `layers` with `output`."""
    subquery = f"""(
        SELECT * EXCLUDE (x), list_count(x) = len(x) AS is_complete,
               list_transform(x, lambda v: coalesce(v, 0)) AS units
        FROM {relation})"""
    for i in range(1, MAX_LAYERS + 1):
        subquery = f"""(
            SELECT * EXCLUDE (activation, weights, bias) REPLACE (coalesce(list_transform(
                list_transform(weights, lambda w, j: bias[j] + list_dot_product(w, units)),
                lambda z: CASE activation WHEN 'relu' THEN greatest(z, 0)
                                          WHEN 'sigmoid' THEN 1 / (1 + exp(-z)) ELSE z END
            ), units) AS units)
            FROM (SELECT *, unnest(layers[{i}]) FROM {subquery}))"""
    return f"""(
        SELECT * EXCLUDE (layers, units, is_complete),
               CASE WHEN is_complete THEN units[1] END AS output
        FROM {subquery})"""


def feature_inputs(relation: str, model_filter: str = "true") -> str:
    """Join feature rows to the saved models matching `model_filter` and add the input list `x`."""
    values = (
        "["
        + format_each(lambda name: finite_or_null(f"{name}::DOUBLE"), FEATURES)
        + "]"
    )
    positions = f"list_transform(inputs, lambda i: list_position({string_list_literal(FEATURES)}, i.feature))"
    return f"""(
        SELECT r.*, m.* EXCLUDE (inputs, places), list_select({values}, places) AS x
        FROM {relation} r JOIN (SELECT *, {positions} AS places FROM saved_models) m ON {model_filter})"""


def record_inputs(
    relation: str, model_name: str, scaling_window: str | None = None
) -> str:
    """Add a saved model's input list `x` to raw records.

    Measures are min-max scaled over `scaling_window` if given, otherwise by the training range.
    """
    values = {
        name: binary_case_sql(name, "1", "0", number(name)) for name in ENCODED_COLUMNS
    }
    values |= {name: numeric_sql(name) for name in ("seniorcitizen", *MEASURES)}
    input_exprs = {name: f"v_{name}" for name in values}
    if scaling_window is not None:
        for name in MEASURES:
            bounds = [
                f"{agg}(v_{name}) OVER ({scaling_window})" for agg in ("min", "max")
            ]
            input_exprs[name] = scaled(f"v_{name}", *bounds)
    value = (
        f"numbers[list_position({string_list_literal(input_exprs)}, i.source_column)]"
    )
    category = (
        "CASE i.source_column "
        + format_each("WHEN '{0}' THEN {0} ", CATEGORIES, "")
        + "END"
    )
    return f"""(
        SELECT r.* EXCLUDE (numbers), inputs, layers, list_transform(inputs, lambda i:
            CASE WHEN i.category IS NOT NULL
                 THEN ({category} IS NOT DISTINCT FROM i.category)::DOUBLE
                 ELSE {scaled(value, "i.low", "i.high") if scaling_window is None else value} END) AS x
        FROM (SELECT *, [{", ".join(input_exprs.values())}] AS numbers
              FROM (SELECT *, {format_each(lambda name: f"{values[name]} AS v_{name}", values)}
                    FROM {relation})) r
        JOIN saved_models ON model_name = '{model_name}')"""


def scored_features(model_name: str, relation: str = "feature_rows") -> str:
    """Score feature rows with a saved model, adding its `output` and `cutoff`."""
    return with_model_output(feature_inputs(relation, f"model_name = '{model_name}'"))


def scored_records(
    relation: str, model_name: str, scaling_window: str | None = None
) -> str:
    """Score raw records with a saved model, adding its `output`."""
    subquery = record_inputs(relation, model_name, scaling_window)
    return with_model_output(f"(SELECT * EXCLUDE (inputs) FROM {subquery})")


def indicators(columns: Iterable[str], fit_relation: str) -> str:
    """One-hot encode the columns as one list, using their sorted distinct values in `fit_relation`."""
    levels = (
        "(SELECT coalesce(list_sort(list_distinct(list(f.{0}))), []) FROM "
        + fit_relation
        + " f)"
    )
    return format_each(
        f"list_transform({levels}, lambda level: (level IS NOT DISTINCT FROM {{0}})::INTEGER)",
        columns,
        " || ",
    )


CUSTOMER_SELECT_LIST = format_each("{0}", CUSTOMER_COLUMNS)
PREDICTION_SELECT_LIST = (
    "coalesce(output > 0.5, false)::INTEGER AS prediction, output AS churn_probability"
)

DEDUPED_EXTRACT = """(
    SELECT * FROM customer_extract QUALIFY row_id = min(row_id) OVER (PARTITION BY customerid))"""

DEDUPED_DROPS = """(
    SELECT * FROM customer_drops
    QUALIFY row_id = min(row_id) OVER (PARTITION BY drop_ts, customerid))"""

LATEST_RECORDS = """(
    SELECT *, coalesce(exported_at, drop_ts) AS as_of FROM customer_drops
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid ORDER BY as_of DESC, drop_ts DESC, row_id) = 1)"""

COMPLETE_ROWS = f"""(
    SELECT * FROM feature_rows WHERE {format_each("isfinite({0}::DOUBLE)", FEATURES, " AND ")})"""

CURRENT_SCORES = """(
    SELECT customerid, run_ts, churn_probability FROM prediction_runs
    WHERE customerid IS NOT NULL AND churn_probability BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY customerid ORDER BY run_ts DESC, churn_probability DESC) = 1)"""

RUN_LABELS = """(
    SELECT customerid, run_ts, max(prediction) AS label FROM prediction_runs
    WHERE customerid IS NOT NULL AND prediction IN (0, 1) GROUP BY ALL)"""

OUTCOMES = """(
    SELECT customerid, max(churned) AS outcome FROM churn_outcomes
    WHERE customerid IS NOT NULL AND churned IN (0, 1) GROUP BY ALL)"""

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def csv_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, yielding null if its quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*')
        THEN list_transform(regexp_extract_all({line} || ',', '{CSV_FIELD_PATTERN},', 1),
                            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END"""


def strip_bom(line: str) -> str:
    """Strip a leading byte order mark from the line."""
    return f"regexp_replace({line}, '^' || chr(65279), '')"


HEADERS = f"""(
    SELECT *, coalesce(list_transform({csv_fields("nullif(header, '')")},
                                      lambda name: {ascii_lower("name")}), []) AS names
    FROM (SELECT file_name, {strip_bom("arg_min(line_text, line_no)")} AS header,
                 count(*) AS n_lines
          FROM csv_lines GROUP BY file_name))"""

"""Column names, expected values and Spark schemas for the customer data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "customerid"
ROW_ID = "row_id"
PREDICTION = "prediction"
PROBABILITY = "churn_probability"

# A customer is considered likely to churn when the probability is strictly above this threshold.
RISK_THRESHOLD = 0.5

ADD_ONS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)
FLAGS = (
    "partner",
    "dependents",
    "phoneservice",
    "multiplelines",
    *ADD_ONS,
    "paperlessbilling",
)
MEASURES = ("tenure", "monthlycharges", "totalcharges")

# The values expected from the billing system in each categorical column.
EXPECTED_CATEGORIES = {
    "internetservice": ("DSL", "Fiber optic", "No"),
    "contract": ("Month-to-month", "One year", "Two year"),
    "paymentmethod": (
        "Bank transfer",
        "Credit card",
        "Electronic check",
        "Mailed check",
    ),
}
CATEGORIES = tuple(EXPECTED_CATEGORIES)

# The columns of a customer file, in their standard order.
CUSTOMER_COLUMNS = (
    KEY,
    "gender",
    "seniorcitizen",
    "partner",
    "dependents",
    "tenure",
    "phoneservice",
    "multiplelines",
    *ADD_ONS,
    "internetservice",
    "contract",
    "paperlessbilling",
    "paymentmethod",
    "monthlycharges",
    "totalcharges",
)
ATTRIBUTES = CUSTOMER_COLUMNS[1:]


def normalize_feature_name(feature: str) -> str:
    """Convert a feature name to the standard feature file's format, e.g. contract_one_year."""
    return feature.lower().replace(" ", "_").replace("-", "_")


# Standard feature file columns: plain features, then a one-hot indicator per expected category.
PLAIN_FEATURES = tuple(column for column in ATTRIBUTES if column not in CATEGORIES)
INDICATOR_FEATURES = {
    normalize_feature_name(f"{column}_{category}"): (column, category)
    for column, categories in EXPECTED_CATEGORIES.items()
    for category in categories
}
FEATURES = (*PLAIN_FEATURES, *INDICATOR_FEATURES)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


CUSTOMER_TYPES = dict.fromkeys(CUSTOMER_COLUMNS, STRING)
PREDICTION_TYPES = {KEY: STRING, PREDICTION: INT, PROBABILITY: DOUBLE}

EXTRACT_SCHEMA = struct(row_id=LONG, **CUSTOMER_TYPES)
DROP_SCHEMA = struct(
    row_id=LONG, drop_ts=TIMESTAMP_NTZ, exported_at=TIMESTAMP_NTZ, **CUSTOMER_TYPES
)
LINE_SCHEMA = struct(file_name=STRING, line_no=LONG, line_text=STRING)
FEATURE_SCHEMA = struct(
    customerid=STRING,
    **{name: DOUBLE if name in MEASURES else INT for name in FEATURES},
)
PREDICTION_SCHEMA = struct(**PREDICTION_TYPES)
LABEL_SCHEMA = struct(customerid=STRING, prediction=INT)
RUN_SCHEMA = struct(run_ts=TIMESTAMP_NTZ, **PREDICTION_TYPES)
OUTCOME_SCHEMA = struct(
    customerid=STRING, observed_at=TIMESTAMP_NTZ, reported_at=TIMESTAMP_NTZ, churned=INT
)
MODEL_SCHEMA = struct(
    model_name=STRING,
    kind=STRING,
    cutoff=DOUBLE,
    inputs=ArrayType(
        struct(
            feature=STRING,
            source_column=STRING,
            category=STRING,
            low=DOUBLE,
            high=DOUBLE,
        )
    ),
    layers=ArrayType(
        struct(
            activation=STRING,
            weights=ArrayType(ArrayType(DOUBLE)),
            bias=ArrayType(DOUBLE),
        )
    ),
)

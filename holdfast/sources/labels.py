"""Label type inference for externally produced prediction files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from holdfast.schema import PREDICTION, PREDICTION_TYPES, STRING, struct

STRING_LABEL_SCHEMA = struct(**PREDICTION_TYPES | {PREDICTION: STRING})

# Match standard numeric formats only. A label such as 007 stays a string with its leading zeros.
_NUMBER_PATTERNS = {
    "int": r"^-?(0|[1-9]\d{0,8})\z",
    "double": r"^-?(0|[1-9]\d{0,14})(\.\d+)?([eE][+-]?\d+)?\z",
}


def with_typed_labels(predictions_df: DataFrame) -> DataFrame:
    """Cast string labels to int, or else double, if all match that type. Requires one scan."""
    label = col(PREDICTION)
    mismatch_counts_df = predictions_df.agg(
        *[count_if(~label.rlike(p)) for p in _NUMBER_PATTERNS.values()]
    )
    matching_types = (
        dtype
        for dtype, n_mismatches in zip(_NUMBER_PATTERNS, mismatch_counts_df.first())
        if n_mismatches == 0
    )
    return predictions_df.withColumn(
        PREDICTION, label.cast(next(matching_types, "string"))
    )

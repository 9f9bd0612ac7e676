"""Lossless packing of many short string columns to reduce shuffle size.

Spark stores eight bytes of offset and length per string field and pads its value to a multiple of
eight bytes. For values such as "Yes" and "No", this overhead dominates the row size, and the
offsets compress poorly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    is_valid_utf8,
    struct,
    to_json,
    when,
)

from holdfast.functions.text import named

PACKED_COLUMN = "_packed"

# By default, the JSON parser rejects strings longer than 20 million characters.
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def pack_string_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Replace the given string columns with a single non-null JSON column, `PACKED_COLUMN`.

    Two rows produce the same JSON if and only if all packed columns are null-safe equal.
    """
    columns = [named(name) for name in column_names]
    string_values = array(*columns)
    # Invalid UTF-8 bytes would all become U+FFFD, so rows containing any are base64-encoded.
    is_utf8 = is_valid_utf8(concat_ws(" ", *columns))
    binary_struct = struct(string_values.cast("array<binary>").alias("bytes"))
    packed = when(is_utf8, to_json(string_values)).otherwise(to_json(binary_struct))
    return df.withColumn(PACKED_COLUMN, packed).drop(*column_names)


def unpack_string_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_string_columns`, appending them after the others."""
    values = parse_packed_values(col(PACKED_COLUMN))
    unpacked_columns = {name: col("_values")[i] for i, name in enumerate(column_names)}
    return (
        df.withColumn("_values", values)
        .withColumns(unpacked_columns)
        .drop(PACKED_COLUMN, "_values")
    )


def parse_packed_values(packed: Column) -> Column:
    """Parse JSON from `pack_string_columns` into an array of strings in packed column order."""
    string_values = from_json(packed, "array<string>", _UNLIMITED_STRING_OPTIONS)
    binary_values = from_json(packed, "bytes array<binary>", _UNLIMITED_STRING_OPTIONS)[
        "bytes"
    ]
    return when(packed.startswith("["), string_values).otherwise(
        binary_values.cast("array<string>")
    )

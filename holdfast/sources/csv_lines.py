"""Parse reseller CSV files, which each have their own header and may be malformed.

The input is a DataFrame of lines: file_name, line_no and line_text. No file is ever collected
into a single task. Only its header is aggregated, then joined back to the lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    size,
    transform,
    when,
)

from holdfast.functions.csv_text import split_fields, strip_byte_order_mark
from holdfast.functions.text import ascii_lower
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import CUSTOMER_COLUMNS, KEY
from holdfast.scratch import materialize

UNREADABLE_STATUSES = ("no_key", "bad_quotes")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in a directory as one row per line, numbered from 1 within each file.

    Large files are read in splits. A line's number is its position in its split plus the number
    of lines in the file's earlier splits. Spark skips names that start with an underscore or dot.
    """
    split_keys = ["file_name", "file_block_start"]
    lines_df = materialize(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in split_keys],
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets_df = lines_df.groupBy(*split_keys).agg(
        (cumulative_count - F.max("place")).alias("shift")
    )
    return lines_df.join(broadcast_if_small(offsets_df), split_keys).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line_text"
    )


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its `header` line, lowercase column `names` and `n_lines`.

    `names` is empty if the header is empty or has malformed quoting.
    """
    header = col("header")
    column_names = when(header != "", transform(split_fields(header), ascii_lower))
    return (
        lines_df.groupBy("file_name")
        .agg(
            min_by("line_text", "line_no").alias("header"), count("*").alias("n_lines")
        )
        .withColumn("header", strip_byte_order_mark(header))
        .withColumn("names", coalesce(column_names, array().cast("array<string>")))
    )


def parse_customer_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line using its file's header, adding a `status` and the customer columns.

    Empty lines, headers and repeated headers are dropped. The status is the first match among
    'no_key' (the header lacks the key), 'bad_quotes', 'short', 'long' and 'ok'. The first two yield
    all-null values. Duplicate column names use the first occurrence; empty and missing fields
    are null.
    """
    column_indices = [
        nullifzero(array_position("names", name)) - 1 for name in CUSTOMER_COLUMNS
    ]
    layouts_df = file_headers(lines_df).select(
        "file_name",
        "header",
        size("names").alias("width"),
        array_contains("names", KEY).alias("has_key"),
        array(*column_indices).cast("array<int>").alias("places"),
    )
    text, fields = col("line_text"), col("fields")
    status = (
        when(~col("has_key"), "no_key")
        .when(fields.isNull(), "bad_quotes")
        .when(size(fields) < col("width"), "short")
        .when(size(fields) > col("width"), "long")
        .otherwise("ok")
    )
    values = transform("places", lambda index: nullif(get(fields, index), lit("")))
    return (
        lines_df.filter(text != "")
        .join(broadcast_if_small(layouts_df), "file_name")
        .filter(strip_byte_order_mark(text) != col("header"))
        .withColumn("fields", when(col("has_key"), split_fields(text)))
        .withColumns({"status": status, "values": values})
        .select(
            "file_name",
            "line_no",
            "line_text",
            "status",
            *[get("values", i).alias(name) for i, name in enumerate(CUSTOMER_COLUMNS)],
        )
    )

"""Shared helpers for corpus operators: row keys, derived columns and bounded sampling."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from holdfast.operators.skew import broadcast_if_small
from holdfast.scratch import materialize
from holdfast.session import default_settings

# Batches slightly overshoot this limit, and the JVM only reuses Arrow buffers of up to 4 MB.
TEXT_BATCH_BYTES = 2 << 20

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a non-null struct key that identifies a document and sorts by id.

    Null ids sort last. Rows that share an id are distinguished by a hash of their text, so only
    duplicate rows have the same key.
    """
    sort_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return struct(sort_id.alias("id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, evaluating it once per row.

    Wrapping it in a generator (`explode`) stops Catalyst from inlining it into downstream filters.
    """
    temp_col = unique_column_name(df, "fields")
    computed = df.withColumn(temp_col, explode(array(struct_col)))
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize `df`, passing texts to Python UDFs in Arrow batches of a few megabytes.

    Spark's default batches hold up to 64 MB. Each is copied several times off-heap, and a Python
    worker retains much of that memory in later stages. A text over the limit is still passed whole.
    """
    batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BATCH_BYTES)}
    with default_settings(df.sparkSession, batch_conf):
        return materialize(df)


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join each document's `verdict` as `output_col`, which is null if there is no match.

    `results` must have at most one row per `key`, which is a `row_key`. It is broadcast when small
    enough, which avoids shuffling the texts.
    """
    join_key = unique_column_name(docs, f"{output_col}_key")
    lookup = broadcast_if_small(
        results.select("key", "verdict").toDF(join_key, output_col)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(lookup, join_key, "left")
        .drop(join_key)
    )


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping invalid rows and resolving conflicts to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def sample_texts(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Deterministically sample distinct, non-empty, untruncated texts within both limits."""
    text_hash = xxhash64("text")
    size = octet_length("text")
    texts = docs.select("text").filter(size.between(1, max_bytes // 8))
    sizes = texts.select(text_hash.alias("draw"), size.alias("size")).distinct()
    candidates = sizes.orderBy("draw").limit(max_texts).collect()
    cumulative_bytes = accumulate(row["size"] for row in candidates)
    hashes = [
        row.draw
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        texts.filter(text_hash <= hashes[-1]).distinct() if hashes else texts.limit(0)
    )

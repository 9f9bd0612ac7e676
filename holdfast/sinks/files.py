"""CSV and Parquet writers. Each output "file" is a folder of part files written in parallel."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import (
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from holdfast import storage
from holdfast.session import get_parallelism
from holdfast.sources.csv_files import CSV_DIALECT

# For each partition value, rows from this many upstream tasks are sent to a single writer.
TASKS_PER_WRITER = 8

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Run a write and return the number of rows written, without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, count(lit(1)).alias("n_rows")).write)
    return observation.get["n_rows"]


def write_csv(df: DataFrame, path: str) -> int:
    """Write `df` as CSV with a header, creating or overwriting `path`, and return the row count."""
    return write_and_count(
        df, lambda writer: writer.csv(path, mode="overwrite", **CSV_DIALECT)
    )


def write_lines(lines: DataFrame, header: str, path: str) -> int:
    """Write a column of preformatted lines like `write_csv`, starting each part with `header`."""
    is_first_row = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
    header_prefix = when(is_first_row, f"{header}\n").otherwise("")
    output_df = lines.toDF("line").select(concat(header_prefix, "line").alias("line"))
    n_rows = write_and_count(
        output_df,
        lambda writer: writer.option("maxRecordsPerFile", 0)
        .mode("overwrite")
        .text(path),
    )
    if n_rows == 0:
        header_path = storage.join(path, "part-header.txt")
        storage.write_bytes(lines.sparkSession, header_path, f"{header}\n".encode())
    return n_rows


def write_version(df: DataFrame, path: str) -> int:
    """Write one table load or version with a _SUCCESS marker, even if the cluster disables it."""
    options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    return write_and_count(
        df, lambda writer: writer.options(**options).parquet(path, "overwrite")
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite")
    return _read_back(df, path)


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition so that large output partitions get many writers and small ones a single file.

    Large partitions are salted by source partition ID, which also spreads exact duplicates and
    needs no sampling pass. No file gets more rows than `TASKS_PER_WRITER` upstream tasks held.
    """
    salt = floor(spark_partition_id() / TASKS_PER_WRITER)
    n_writers = get_parallelism(df.sparkSession)
    salted_df = df.withColumn("_origin", salt)
    return salted_df.repartition(n_writers, *partition_by, "_origin").drop("_origin")


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite only the Parquet table partitions present in `df`, and return the whole table."""
    writer = repartition_for_write(df, *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return _read_back(df, path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

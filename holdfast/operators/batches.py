"""Helpers for applying NumPy functions to Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a batch of equal-length arrays to a matrix, one row per array. Nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def map_to_number(func: MatrixFunction, columns: list[Column]) -> Column:
    """Apply a function that maps an (n, len(columns)) matrix to n scalars. NaN becomes null."""
    width = len(columns)

    @arrow_udf("double")
    def scalar_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(func(to_matrix(vectors, width)), from_pandas=True)

    return scalar_udf(array(*columns).cast("array<double>"))


def map_to_vector(func: MatrixFunction, columns: list[Column]) -> Column:
    """Apply a function that maps an (n, len(columns)) matrix to an (n, k) matrix."""
    width = len(columns)

    @arrow_udf("array<double>")
    def vector_udf(vectors: pa.Array) -> pa.Array:
        result = func(to_matrix(vectors, width))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(result.ravel(), from_pandas=True)
        )

    return vector_udf(array(*columns).cast("array<double>"))


def sum_over_batches(df: DataFrame, func: MatrixFunction, shape: tuple) -> np.ndarray:
    """Apply `func` to each batch of `df` and sum the resulting arrays of fixed `shape`.

    `func` receives a matrix of all columns, which must be numeric. Each task emits a single
    partial sum, and Spark aggregates these element-wise.
    """
    n_cells = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            partial_sum += func(np.array(columns, dtype=float).T)
        yield pa.record_batch(
            {"cell": np.arange(n_cells), "value": partial_sum.ravel()}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(n_cells)
    result[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)

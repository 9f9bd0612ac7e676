"""Scratch storage for intermediate results that are reused and must survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from holdfast import storage
from holdfast.errors import HoldfastError

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in the cluster's shared storage and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    if _scope.get() is None:
        return storage.create_temp_folder(
            spark, _shared_root(spark), f"holdfast-{label}"
        )
    return storage.create_unique_folder(spark, _scope.get(), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within the block on exit, so they do not accumulate."""
    with storage.temporary_folder(
        spark, _shared_root(spark), "holdfast-scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, computing it once and truncating lineage."""
    spark = df.sparkSession
    path = storage.join(create_scratch_folder(spark, "table"), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise HoldfastError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # Local mode runs in a single process, so all tasks share the SparkFiles root directory.
    return f"file:{SparkFiles.getRootDirectory()}"

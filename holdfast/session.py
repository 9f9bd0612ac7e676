"""SparkSession creation, configuration and helpers."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Capturing the Python call site of a column expression costs more than building the expression,
# and streaming jobs rebuild their expressions for each micro-batch. Can only be set at startup.
START_UP_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

# The JVM does not JIT-compile methods over 8000 bytes. The code generated for cleaning twenty
# columns at once exceeds that limit, and runs twice as fast when Spark is told to split it.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **CODEGEN_SETTINGS,
    # Avoid a sort when partitioning output into accepted and quarantined rows.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Weeks of streaming deduplication and join state do not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build the session for CLI jobs. spark-submit and `settings` override `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map=START_UP_SETTINGS | dict(settings or {})).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of partitions for a wide transformation."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

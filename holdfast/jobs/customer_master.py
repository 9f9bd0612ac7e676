"""The customer master table, which stores the latest raw record for each customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType

from holdfast.functions.times import record_time
from holdfast.operators.dedup import keep_last, record_recency
from holdfast.schema import (
    CUSTOMER_COLUMNS,
    CUSTOMER_TYPES,
    KEY,
    LONG,
    TIMESTAMP_NTZ,
    struct,
)
from holdfast.sinks.merged_table import MAX_CHANGES, MergedTable

# Store each record's timestamps and row ID so it can be ranked against records that arrive later.
_STORED_SCHEMA = struct(
    **CUSTOMER_TYPES,
    as_of=TIMESTAMP_NTZ,
    drop_ts=TIMESTAMP_NTZ,
    row_id=LONG,
    in_extract=BooleanType()
)


class CustomerMaster:
    """A persistent table with one row per customer. Records with a null ID are dropped.

    The record with the latest export time is kept regardless of arrival order, so loads are
    idempotent and can be rebatched or reordered. Customers are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, max_changes: int = MAX_CHANGES):
        self._table = MergedTable(
            spark, path, _STORED_SCHEMA, KEY, _get_latest_records, max_changes
        )

    def merge_extract(self, extract: DataFrame) -> None:
        """Merge a full extract. Its records have no timestamp, so drop records take precedence."""
        self._merge(extract.withColumn("in_extract", lit(True)))

    def merge_drops(self, drops: DataFrame) -> None:
        """Upsert `drops`, updating existing customers only if the incoming record is newer."""
        self._merge(
            drops.withColumns({"as_of": record_time(), "in_extract": lit(False)})
        )

    def read(self) -> DataFrame:
        """Return the customer columns, `as_of` and `status` ('kept', 'inserted' or 'updated')."""
        status = (
            when(col("as_of").isNull(), "kept")
            .when(col("in_extract"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *CUSTOMER_COLUMNS, "as_of", status.alias("status")
        )

    def _merge(self, records: DataFrame) -> None:
        self._table.merge(records.filter(col(KEY).isNotNull()).to(_STORED_SCHEMA))


def _get_latest_records(records: DataFrame) -> DataFrame:
    return keep_last(records, [KEY], record_recency(), in_extract=F.max("in_extract"))

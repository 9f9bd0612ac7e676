"""Parquet tables with one row per key and support for upserts."""

from collections.abc import Callable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from holdfast import storage
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import INT
from holdfast.sinks.files import write_version

MAX_CHANGES = 16
N_BUCKETS = 1024
# Compaction rewrites the full table once the deltas reach this fraction of the snapshot size.
REWRITE_THRESHOLD = 0.5

_BUCKET = "_bucket"


@dataclass(frozen=True)
class MergedTable:
    """A single-writer, merge-on-read table stored as numbered versions in a directory.

    Each merge writes a new version and readers only see committed versions, so an interrupted
    write leaves the previous table readable. Batches are stored as deltas, so write cost scales
    with batch size. Deltas are periodically compacted together, and are merged into a full
    snapshot only when they approach its size. Versions older than the latest snapshot are never
    read again and can be expired by the storage retention policy.

    Files are sorted by a hash bucket of the key, so selective lookups skip most Parquet pages.

    Attributes:
        combine: Reduces rows of `schema` to one per `key`. Must be associative, commutative and
            idempotent so that late and replayed batches are safe.
        max_changes: Maximum number of delta versions a reader may have to merge. If 0, every
            merge rewrites the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    combine: Callable[[DataFrame], DataFrame]
    max_changes: int = MAX_CHANGES

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, creating the table if it does not exist."""
        live_versions = self._live_versions()
        version_type, superseded_versions = self._next_version(live_versions)
        df = updates_df.select(*self.schema.names)
        if superseded_versions:
            df = df.unionByName(self._scan(superseded_versions).drop(_BUCKET))
        version_number = (
            int(basename(live_versions[-1]).split("-")[0]) + 1 if live_versions else 1
        )
        bucketed_df = self.combine(df).withColumn(_BUCKET, self._bucket())
        version_path = storage.join(self.path, f"{version_number:08d}-{version_type}")
        write_version(bucketed_df.sortWithinPartitions(_BUCKET), version_path)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit, optionally filtered to the given keys."""
        live_versions = self._live_versions()
        df = self._scan(live_versions)
        if keys is not None and live_versions:
            lookup_df = broadcast_if_small(keys.select(self.key).distinct())
            buckets = lookup_df.agg(collect_set(self._bucket())).first()[0]
            if len(buckets) < N_BUCKETS:
                df = df.filter(col(_BUCKET).isin(buckets))
            df = df.join(lookup_df, self.key, "left_semi")
        df = df.drop(_BUCKET)
        return (self.combine(df) if len(live_versions) > 1 else df).select(
            *self.schema.names
        )

    def _next_version(self, live_versions: list[str]) -> tuple[str, list[str]]:
        """Return the type of the next version and the live versions it supersedes."""
        if not live_versions or self.max_changes == 0:
            return "full", live_versions
        if len(live_versions) <= self.max_changes:
            return "changes", []
        snapshot_size, *delta_sizes = (
            storage.total_size(self.spark, version) for version in live_versions
        )
        return (
            ("full", live_versions)
            if sum(delta_sizes) >= REWRITE_THRESHOLD * snapshot_size
            else ("merged", live_versions[1:])
        )

    def _live_versions(self) -> list[str]:
        live_versions = []
        for version in storage.list_committed_folders(self.spark, self.path):
            n_retained = {"full": 0, "merged": 1, "changes": len(live_versions)}[
                version.rpartition("-")[2]
            ]
            live_versions[n_retained:] = [version]
        return live_versions

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(N_BUCKETS)).cast("int")

    def _scan(self, versions: list[str]) -> DataFrame:
        stored_schema = StructType([*self.schema, StructField(_BUCKET, INT)])
        return self.spark.read.schema(stored_schema).parquet(*versions)

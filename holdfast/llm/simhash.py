"""Detect near-duplicate documents using SimHash fingerprints and BK-tree neighbour search.

Fingerprints within Hamming distance r match on at least one of any r + 1 disjoint bit blocks.
Each fingerprint is therefore assigned to one bucket per block. Buckets are grouped into shards,
and each shard is indexed by a BK-tree. A fingerprint probes only the trees of its own buckets.
"""

import math
from functools import reduce
from itertools import batched, chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from holdfast.llm import bk_tree
from holdfast.llm.chunks import Chunk
from holdfast.llm.components import connected_components, label_components
from holdfast.llm.documents import (
    materialize_in_small_batches,
    row_key,
    unique_column_name,
    text_or_empty,
    join_document_results,
)
from holdfast.operators.skew import broadcast_if_small, skew_join_lookup
from holdfast.scratch import materialize

SEED = 42
SHARD_SIZE = 1024

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    Text with fewer than `shingle_words` words forms one shingle; text with no words hashes to 0.
    """

    def compute_fingerprint(data: bytes) -> bytes:
        words = data.lower().split()
        shifted_words = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
        votes = np.zeros(64, np.int64)
        for batch in batched(hashes, _SHINGLES_PER_BATCH):
            bits = np.unpackbits(np.array(batch, np.uint64).view(np.uint8)).reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
        return np.packbits(votes > 0).tobytes()

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(compute_fingerprint, Chunk.of(texts).strings()))
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `radius`.

    Exact duplicates share a fingerprint, which is searched only once. Null and empty texts have
    fingerprint 0 and are linked like any other. All rows are returned, including duplicates and
    null ids. Empty input gives no rows.

    Returns:
        `doc_id`, row `key`, `fingerprint`, `component` (the group's representative fingerprint)
        and `component_id` (the group's minimum id, null only if all its ids are null).
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints_df = materialize_in_small_batches(
        docs.select("doc_id", row_key().alias("key"), fingerprint)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), radius)
    )
    linked_df = materialize(
        components_df.toDF("fingerprint", "component").join(distinct_df, "fingerprint")
    )
    component_ids_df = linked_df.groupBy("component").agg(
        F.min("smallest").alias("component_id")
    )
    labelled_df = skew_join_lookup(
        linked_df.drop("smallest"), component_ids_df, "component"
    )
    component_lookup_df = distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("component_id", "smallest").alias("component_id"),
    )
    groups_df = skew_join_lookup(
        fingerprints_df, materialize(component_lookup_df), "fingerprint"
    )
    return groups_df.select("doc_id", "key", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each `find_near_duplicate_groups` group.

    Null ids sort last and ties are broken by text hash. Only one copy of a duplicate row is kept.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, radius)
    key_counts_df = materialize(groups_df.groupBy("key", "component").count())
    canonical_keys_df = key_counts_df.groupBy("component").agg(
        F.min("key").alias("key")
    )
    is_canonical = col("stays").isNotNull()
    duplicates_df = (
        key_counts_df.join(
            canonical_keys_df.select("key", lit(True).alias("stays")), "key", "left"
        )
        .filter(~is_canonical | (col("count") > 1))
        .select(
            "key",
            when(is_canonical, "repeated").otherwise("duplicate").alias("verdict"),
        )
    )
    status_column = unique_column_name(docs, "verdict")
    flagged_df = join_document_results(docs, duplicates_df, status_column)
    deduped_df = flagged_df.filter(col(status_column) == "repeated").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        flagged_df.filter(col(status_column).isNull())
        .union(deduped_df)
        .drop(status_column)
    )


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `radius` bits.

    `fingerprints_df` must be unique on `fingerprint`. The trees are broadcast to the probe blocks
    if their measured size is small enough; otherwise the two are shuffle-joined on shard.
    """
    buckets_df = _build_candidate_buckets(
        fingerprints_df, radius, max(shard_size, 1 << radius)
    )
    n_probes = buckets_df.agg(F.sum(size("members"))).first()[0] or 1
    shard = pmod(xxhash64("mask", "bits"), lit(math.ceil(n_probes / shard_size)))
    sharded_df = buckets_df.withColumn("shard", shard)
    members = sort_array(array_distinct(flatten(collect_list("members"))))

    @arrow_udf("array<bigint>")
    def build_trees(shards: pa.Array) -> pa.Array:
        slots = [bk_tree.build_slots(nodes.values.to_numpy()) for nodes in shards]
        return pa.array(slots, pa.list_(pa.int64()))

    def probe_trees(batches):
        for batch in batches:
            for row in zip(*batch.columns):
                yield _spanning_edges(
                    *(array.values.to_numpy() for array in row), radius
                )

    trees_df = (
        sharded_df.groupBy("shard")
        .agg(members.alias("nodes"))
        .withColumn("slots", build_trees("nodes"))
    )
    probes_df = sharded_df.groupBy("shard", "mask").agg(members.alias("probes"))
    searches_df = probes_df.join(broadcast_if_small(trees_df), "shard").select(
        "nodes", "slots", "probes"
    )
    return searches_df.mapInArrow(probe_trees, "a bigint, b bigint")


def _build_candidate_buckets(
    fingerprints_df: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Build buckets of 2 to `max_size` fingerprints so every pair within `radius` bits shares one.

    A bucket holds the fingerprints with the same `bits` under a `mask`. Oversized buckets are
    split by reapplying the pigeonhole principle to the bits outside their mask.
    """
    pending_df, masks, bucketed_dfs = (
        fingerprints_df.withColumn("mask", lit(0).cast("bigint")),
        [0],
        [],
    )
    while masks:
        refinements = (
            (
                _signed_long_literal(mask),
                F.array(*map(_signed_long_literal, _refine_mask(mask, radius))),
            )
            for mask in masks
        )
        masked_df = pending_df.withColumn(
            "mask", explode(create_map(*chain(*refinements))[col("mask")])
        )
        masked_df = masked_df.distinct() if bucketed_dfs else masked_df
        masked_df = masked_df.withColumn(
            "bits", col("fingerprint").bitwiseAND(col("mask"))
        )
        bucket_sizes_df = masked_df.groupBy("mask", "bits").count()
        oversized_df = broadcast_if_small(
            bucket_sizes_df.filter(col("count") > max_size)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        bucketed_dfs.append(
            masked_df.join(oversized_df, ["mask", "bits"], "left_anti")
            if masks
            else masked_df
        )
        if masks:
            pending_df = materialize(
                masked_df.join(oversized_df, ["mask", "bits"], "left_semi").drop("bits")
            )
    bucket_groups = reduce(DataFrame.unionByName, bucketed_dfs).groupBy("mask", "bits")
    buckets_df = bucket_groups.agg(collect_set("fingerprint").alias("members"))
    return materialize(buckets_df.filter(size("members") > 1))


def _refine_mask(mask: int, radius: int) -> list[int]:
    unmasked_bits = [bit for bit in range(64) if not mask >> bit & 1]
    blocks = [unmasked_bits[offset :: radius + 1] for offset in range(radius + 1)]
    return [mask | sum(1 << bit for bit in block) for block in blocks]


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("bigint")


def _spanning_edges(
    nodes: np.ndarray, slots: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Search a tree for `probes`, a subset of its sorted `nodes`; return at most one edge per node."""
    probe_indices, match_indices = bk_tree.search(nodes, slots, probes, radius)
    roots = nodes[
        label_components(
            len(nodes), np.searchsorted(nodes, probes)[probe_indices], match_indices
        )
    ]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

"""Distributed connected components using iterative contraction of bounded edge groups."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from holdfast.operators.skew import skew_join_lookup
from holdfast.scratch import materialize

EDGES_PER_GROUP = 250_000


def connected_components(
    edges: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return `node` and `component` for every endpoint of the undirected edges (`a`, `b`).

    A component is identified by one of its nodes. Edges are hash-partitioned into groups, so even a
    node with a third of all edges causes no task skew. Each pass finds the components within each
    group and assigns every node to one of its local leaders (component representatives). The
    remaining edges between leaders form the next, smaller graph. Leaders are chosen by a new random
    rank in each pass, which shrinks even a long chain by a constant factor per pass.
    """
    leader_maps = []
    while True:
        edges = materialize(edges)
        n_groups = max(1, math.ceil(edges.count() / edges_per_group))
        star_edges = materialize(
            _contract_local_components(edges, n_groups, salt=len(leader_maps))
        )
        if n_groups == 1:
            break
        leaders = materialize(
            star_edges.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
        )
        leader_maps.append(leaders)
        edges = _build_leader_edges(star_edges, leaders)
    components = star_edges.select("node", col("leader").alias("component"))
    for leaders in reversed(leader_maps):
        components = materialize(_propagate_components(leaders, components))
    return components


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _contract_local_components(edges: DataFrame, n_groups: int, salt: int) -> DataFrame:
    def contract(group: pa.Table) -> pa.Table:
        endpoints = np.concatenate([group["a"], group["b"]])
        ranks = np.concatenate([group["rank_a"], group["rank_b"]])
        # XXH64 is a bijection on 64-bit values, so a rank uniquely identifies its node.
        ranks, first_idx, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        root = label_components(len(ranks), *inverse.reshape(2, -1))
        return pa.table({"node": nodes, "leader": nodes[root], "rank": ranks[root]})

    ranked = edges.select(
        "a",
        "b",
        xxhash64(lit(salt), "a").alias("rank_a"),
        xxhash64(lit(salt), "b").alias("rank_b"),
        pmod(xxhash64("a", "b"), lit(n_groups)).alias("group"),
    )
    return ranked.groupBy("group").applyInArrow(
        contract, "node bigint, leader bigint, rank bigint"
    )


def _build_leader_edges(star_edges: DataFrame, leaders: DataFrame) -> DataFrame:
    src_mapped = materialize(
        skew_join_lookup(star_edges, leaders.toDF("node", "a"), "node")
    )
    edges = skew_join_lookup(src_mapped, leaders.toDF("leader", "b"), "leader").filter(
        "a != b"
    )
    return edges.select(least("a", "b"), greatest("a", "b")).toDF("a", "b").distinct()


def _propagate_components(leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each node its leader's component. An isolated leader forms its own component."""
    leader_components = (
        leaders.select("leader")
        .distinct()
        .join(components.toDF("leader", "component"), "leader", "left")
        .withColumn("component", coalesce("component", "leader"))
    )
    return skew_join_lookup(leaders, leader_components, "leader").select(
        "node", "component"
    )

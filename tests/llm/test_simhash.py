"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
import re
from functools import partial

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from holdfast.llm import bk_tree, simhash
from holdfast.llm.components import connected_components
from holdfast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from holdfast.operators.skew import broadcast_if_small
from holdfast.schema import LONG, struct
from holdfast.session import create_local_df
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def find_pairs_within_radius(values, radius: int) -> list[tuple[int, int]]:
    unsigned_values = np.array([value % 2**64 for value in values], np.uint64)
    pairs = zip(
        *np.nonzero(
            np.bitwise_count(unsigned_values[:, None] ^ unsigned_values) <= radius
        )
    )
    return [(values[i], values[j]) for i, j in pairs]


def generate_clustered_values(n_values: int) -> list[int]:
    """Generate distinct signed 64-bit values clustered by Hamming distance.

    About a third of the samples cluster around zero before being offset into the signed range.
    """
    rng = random.Random(0)
    centers = [0] * 25 + [rng.getrandbits(64) for _ in range(50)]
    bit_masks = [1 << bit for bit in range(64)]
    flip_masks = (sum(rng.sample(bit_masks, rng.randrange(5))) for _ in range(n_values))
    return sorted({(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.array([*generate_clustered_values(600), 2**63 - 1])
    slots = bk_tree.build_slots(values)
    parents, distances = np.divmod(slots, bk_tree.SLOTS)
    assert len(set(slots)) == len(values)
    assert (
        np.bitwise_count((values ^ values[parents]).view(np.uint64)) == distances
    ).all()
    probe_indices, node_indices = bk_tree.search(values, slots, values, radius)
    assert sorted(zip(values[probe_indices], values[node_indices])) == sorted(
        find_pairs_within_radius(values.tolist(), radius)
    )


@pytest.mark.parametrize(("shard_size", "max_bytes"), [(1024, 1 << 20), (100, 0)])
def test_links_all_near_duplicates_regardless_of_shard_size_and_join_strategy(
    spark, monkeypatch, no_automatic_broadcast, shard_size, max_bytes
):
    broadcast_with_limit = partial(broadcast_if_small, max_bytes=max_bytes)
    monkeypatch.setattr(simhash, "broadcast_if_small", broadcast_with_limit)
    values = generate_clustered_values(900)
    fingerprints_df = create_local_df(
        spark, zip(values), struct(fingerprint=LONG)
    ).coalesce(2)
    edges_df = link_fingerprints(fingerprints_df, 2, shard_size)
    assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(max_bytes)
    assert find_connected_components(
        collect_sorted_rows(edges_df)
    ) == find_connected_components(
        p for p in find_pairs_within_radius(values, 2) if p[0] != p[1]
    )


def test_connected_components_of_chain_star_and_pairs_with_small_group_size(spark):
    edges = [(node, node + 1) for node in range(120)] + [
        (-1, -node) for node in range(2, 80)
    ]
    edges += [(1000 + 2 * i, 1001 + 2 * i) for i in range(20)] * 2
    results = connected_components(
        create_local_df(spark, edges, struct(a=LONG, b=LONG)), 30
    ).collect()
    assert len(results) == len({node for edge in edges for node in edge})
    components = {
        frozenset(
            node
            for node, node_component_id in results
            if node_component_id == component_id
        )
        for _, component_id in results
    }
    assert components == find_connected_components(edges)


def test_groups_exact_duplicates_near_duplicates_and_edge_case_rows(spark):
    rows = [
        (doc_id, f"{prose(doc_id % 12, 700)} {prose(doc_id, doc_id % 5)}")
        for doc_id in range(60)
    ]
    rows += [(100 + i, "The same SHORT text") for i in range(40)]
    rows += [(200, "two words"), (201, "TWO\x0bwords"), *EDGE_CASE_ROWS]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    expected = []
    for component in find_connected_components(
        find_pairs_within_radius([value for _, value in fingerprints], 2)
    ):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    results = find_near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len({row.component_id for row in results}) < len(
        {row.fingerprint for row in results}
    )


def test_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (3, prose(1, 900)),
        (2, prose(1, 900) + " x"),
        (None, prose(2, 9)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    duplicate_rows = [rows[0], (None, None), (9002, ""), (9003, " \n\t\r\n ")]
    expected_df = with_conflicting_columns(
        create_documents_df(spark, set(rows) - set(duplicate_rows))
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []

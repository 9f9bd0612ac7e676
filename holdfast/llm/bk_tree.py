"""BK-trees over 64-bit values under Hamming distance, built and searched breadth-first.

A tree is stored as two arrays: its distinct values (root first) and the slot index of each value.
Slot `parent * SLOTS + d` holds the parent's only child at distance d.
"""

import numpy as np

SLOTS = 65


def build_slots(values: np.ndarray) -> np.ndarray:
    """Return the slot index of each value when inserted in order. The root has slot 0."""
    slots = np.zeros(len(values), np.int64)
    pending = np.arange(1, len(values))
    parents = np.zeros_like(pending)
    while len(pending):
        target_slots = parents * SLOTS + _hamming_distance(
            values[pending], values[parents]
        )
        unique_slots, first_idx, inverse = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        slots[pending[first_idx]] = unique_slots
        parents = pending[first_idx][inverse]
        is_pending = parents != pending
        pending = pending[is_pending]
        parents = parents[is_pending]
    return slots


def search(
    values: np.ndarray, slots: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and node indices of all pairs within Hamming distance `radius`.

    By the triangle inequality, a query at distance d from a node can only match in subtrees with
    edge labels from d - radius to d + radius. All other subtrees are pruned.
    """
    child_by_slot = np.zeros(len(values) * SLOTS, np.int32)
    child_by_slot[slots] = np.arange(len(values))
    query_idx = np.arange(len(queries))
    node_idx = np.zeros_like(query_idx)
    matches = [np.empty((2, 0), np.int64)]
    while len(query_idx):
        distance = _hamming_distance(queries[query_idx], values[node_idx])
        matches.append(np.stack([query_idx, node_idx])[:, distance <= radius])
        edges = distance[:, None] + np.arange(-radius, radius + 1)
        edges[(edges < 0) | (edges >= SLOTS)] = 0
        children = child_by_slot[node_idx[:, None] * SLOTS + edges]
        query_idx = query_idx[np.nonzero(children)[0]]
        node_idx = children[children > 0]
    return tuple(np.hstack(matches))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)

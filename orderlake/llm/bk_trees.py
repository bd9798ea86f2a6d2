"""Burkhard-Keller (BK) trees over 64-bit fingerprints, vectorized across trees level by level.

Each edge is labelled with the Hamming distance between parent and child. By the triangle
inequality, a query at distance d from a node only needs the edges from d - radius to d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderlake.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_slices,
)

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 1 << 20


def build_trees(nodes: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Build trees of the given sizes and return each node's parent index within its tree.

    The first node of each tree is the root and is its own parent.
    """
    roots = np.repeat(counts_to_offsets(tree_sizes)[:-1], tree_sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        # The first node with each edge key becomes the child; the rest descend into its subtree.
        edge_keys = _edge_keys(nodes, parents, pending)
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_children = pending[first_idx][edge_idx]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return parents - roots


def search_trees(
    nodes: np.ndarray,
    parents: np.ndarray,
    tree_sizes: np.ndarray,
    probes: np.ndarray,
    probe_counts: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe and node indices for matches within ``radius``. Each tree has its own probes."""
    roots = counts_to_offsets(tree_sizes)[:-1]
    parents = parents + np.repeat(roots, tree_sizes)
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    edge_keys = _edge_keys(nodes, parents, children)
    order = np.argsort(edge_keys)
    children = children[order]
    edge_keys = edge_keys[order]

    tree_ids = counts_to_row_indices(probe_counts)
    for batch in row_slices(tree_sizes[tree_ids], _VISIT_BATCH_SIZE):
        probe_idx = np.arange(batch.start, batch.stop)
        node_idx = roots[tree_ids[batch]]
        while len(probe_idx):
            distance = np.bitwise_count(probes[probe_idx] ^ nodes[node_idx]).astype(
                np.int64
            )
            is_match = distance <= radius
            yield probe_idx[is_match], node_idx[is_match]
            min_key = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_key = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(edge_keys, min_key)
            counts = np.searchsorted(edge_keys, max_key, "right") - starts
            probe_idx = np.repeat(probe_idx, counts)
            node_idx = children[concat_ranges(starts, counts)]


def _edge_keys(
    nodes: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    """Encode each child's edge as a key that sorts by parent index, then by Hamming distance."""
    parent_idx = parents[children]
    return parent_idx * _NUM_DISTANCES + np.bitwise_count(
        nodes[children] ^ nodes[parent_idx]
    )

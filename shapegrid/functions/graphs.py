"""Vectorised graph algorithms on a task-local subgraph. Nodes are numbered from 0."""

from __future__ import annotations

import numpy as np

UNREACHED = np.iinfo(np.int64).max


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given undirected edges ``src[n] - dst[n]``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent


def find_spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a small subset of edges that preserves the connectivity of a bipartite adjacency matrix.

    The first edge of each row and column is kept, which is enough to connect a dense block. Of the
    edges that still join separate components, one is added per pair of components.
    """
    num_rows, num_cols = adjacency.shape
    rows = np.flatnonzero(adjacency.any(axis=1))
    columns = np.flatnonzero(adjacency.any(axis=0))
    i = np.concatenate([rows, adjacency[:, columns].argmax(axis=0)])
    j = np.concatenate([adjacency[rows].argmax(axis=1), columns])
    labels = label_connected_components(i, j + num_rows, num_rows + num_cols)
    cross_i, cross_j = np.nonzero(
        adjacency & (labels[:num_rows, None] != labels[num_rows:])
    )
    _, first_idx = np.unique(
        labels[cross_i] * len(labels) + labels[cross_j + num_rows], return_index=True
    )
    return np.concatenate([i, cross_i[first_idx]]), np.concatenate(
        [j, cross_j[first_idx]]
    )


def relax_edges(
    src: np.ndarray, dst: np.ndarray, cost: np.ndarray, edge_weight: int
) -> np.ndarray:
    """Return each node's minimum path cost, where every directed edge adds ``edge_weight``."""
    cost = cost.copy()
    frontier = cost < UNREACHED
    while frontier.any():
        active_edges = frontier[src]
        prev_cost = cost.copy()
        np.minimum.at(
            cost, dst[active_edges], prev_cost[src[active_edges]] + edge_weight
        )
        frontier = cost < prev_cost
    return cost

"""Walking a batch of payments down many trees at once, inside a task.

Nodes are parallel arrays, sorted by tree and node number. The children of node n are 2n and 2n + 1, so
they lie next to each other, and a node's depth follows from its number. `roots` lists where each tree starts.
"""

from collections.abc import Mapping

import numpy as np

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Nodes = Mapping[str, np.ndarray]

# Pairs of a payment and a tree that advance in one array operation.
TRAVERSAL_BATCH_SIZE = 2**14


def sum_leaf_values(
    nodes: Nodes, points: np.ndarray, n_trees: int, max_depth: int, min_split: int
) -> np.ndarray:
    """For each point, the summed value of the leaves that it reaches in the first `n_trees` trees.

    Only the visited nodes are touched, so the cost does not depend on the size of the forest.
    """
    roots = nodes["roots"][:n_trees]
    cells = points.ravel()
    row_starts = np.arange(len(points)) * points.shape[1]

    sums = np.zeros(len(points))
    step = max(TRAVERSAL_BATCH_SIZE // max(len(points), 1), 1)
    for first in range(0, len(roots), step):
        at = np.repeat(roots[first : first + step, None], len(points), axis=1)
        for _ in range(max_depth):
            walking = nodes["split_rows"].take(at) >= min_split
            if not walking.any():
                break
            # The first lookup has checked the positions. Clipping spares the others that check.
            feature, split_at, left = (
                nodes[name].take(at, mode="clip")
                for name in ("feature", "split_at", "left")
            )
            at = np.where(
                walking, left + (cells.take(row_starts + feature) > split_at), at
            )
        # Adding tree by tree keeps a payment's score independent of the batch that it arrives in.
        for values in nodes["value"].take(at):
            sums += values
    return sums


def to_heap_indices(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Renumber nodes that count from 0 in each tree and name their children, so that n has 2n and 2n + 1."""
    numbers = np.ones(len(ids), np.int32)
    tree_start = np.arange(len(ids)) - ids
    level = np.flatnonzero(ids == 0)
    while len(level := level[left[level] >= 0]):
        children = np.concatenate(
            [tree_start[level] + left[level], tree_start[level] + right[level]]
        )
        numbers[children] = np.concatenate([2 * numbers[level], 2 * numbers[level] + 1])
        level = children
    return numbers

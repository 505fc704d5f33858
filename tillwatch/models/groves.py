"""Serialization, pruning and scoring of tree batches: a few consecutive trees stored in a single row.

A tree batch (the `grove` column) is a node table sorted by tree and node number, as in `traversal`. `left` is the
index of a node's left child, and the right child comes directly after it. A leaf points to itself.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.models.traversal import TRAVERSAL_BATCH_SIZE, Nodes
from tillwatch.operators.parcels import deserialize_points, serialize_points
from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TREES_PER_BATCH = 25
TREE_BATCH_SCHEMA = "fit_no bigint, first_tree bigint, grove binary"

# Rows per chunk, sized so that their features stay in the CPU cache while all trees in a batch are traversed.
TRAVERSAL_CHUNK_ROWS = 2**11

# Levels between checks for traversals that have reached a leaf. They are skipped once at least a quarter have finished.
LEVELS_PER_CHECK = 3


class TreeLevel(NamedTuple):
    """The nodes at one depth of one tree. Split nodes route bins of `feature` up to `last_bin` to the left child."""

    tree_no: np.ndarray
    node_no: np.ndarray
    splits: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    n_samples: np.ndarray
    value: np.ndarray
    weight: np.ndarray


class PruningLimits(NamedTuple):
    """Keep the first `n_trees` trees, treating nodes at `max_depth` or with fewer than `min_split` rows as leaves."""

    n_trees: int
    max_depth: int
    min_split: int


def bin_features(points: np.ndarray, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's upper bin edges, computed as quantiles, and the bin index of each point."""
    edges = np.empty((points.shape[1], max_bins - 1))
    bins = np.empty(points.T.shape, np.min_scalar_type(max_bins))
    for feature, values in enumerate(points.T):
        edges[feature] = np.quantile(values, np.arange(1, max_bins) / max_bins)
        bins[feature] = np.searchsorted(edges[feature], values)
    return edges, bins


def serialize_tree_batch(
    fit_no: int, levels: Iterable[TreeLevel], edges: np.ndarray
) -> pa.RecordBatch:
    """Serialize trees into one `TREE_BATCH_SCHEMA` row. `levels` must be in the order they were grown."""
    nodes = TreeLevel(*map(np.concatenate, zip(*levels)))
    cum_roots = np.cumsum(nodes.node_no == 1)
    split_indices = np.cumsum(nodes.splits) - 1
    left = np.where(
        nodes.splits, cum_roots + 2 * split_indices, np.arange(len(nodes.splits))
    )
    columns = {
        name: getattr(nodes, name).astype(np.int32)
        for name in ("tree_no", "node_no", "feature", "n_samples")
    }
    columns |= {
        "left": left.astype(np.int32),
        "is_leaf": ~nodes.splits,
        "split_at": np.where(
            nodes.splits, edges[nodes.feature, nodes.last_bin], np.inf
        ),
        "value": nodes.value,
        "weight": nodes.weight,
    }
    return pa.record_batch(
        {
            "fit_no": [fit_no],
            "first_tree": nodes.tree_no[:1],
            "grove": [serialize_points(pa.table(columns))],
        }
    )


def deserialize_tree_batch(payload: pa.BinaryScalar) -> Nodes:
    """Deserialize a tree batch into node arrays."""
    table = deserialize_points([payload])
    return {name: table[name].to_numpy() for name in table.column_names}


def compute_split_mask(nodes: Nodes, limits: PruningLimits) -> np.ndarray:
    """Return a boolean mask of the nodes that still split after pruning to `limits`."""
    within_limits = (nodes["tree_no"] <= limits.n_trees) & (
        nodes["node_no"] < 2**limits.max_depth
    )
    return within_limits & ~nodes["is_leaf"] & (nodes["n_samples"] >= limits.min_split)


def sum_pruned_leaf_values(
    nodes: Nodes, points: np.ndarray, pruning_limits: Sequence[PruningLimits]
) -> np.ndarray:
    """Sum the leaf values for each set of pruning limits and each point, sharing one traversal of the full trees."""
    pruned_values = [_compute_pruned_values(nodes, limits) for limits in pruning_limits]
    sums = np.zeros((len(pruning_limits), len(points)))
    for row_slice, leaves in _iter_leaf_nodes(
        nodes, points, max(limits.max_depth for limits in pruning_limits)
    ):
        for total, node_values in zip(sums, pruned_values, strict=True):
            # Accumulate one tree at a time so that a payment's score does not depend on how rows are batched.
            for tree_values in node_values.take(leaves):
                total[row_slice] += tree_values
    return sums


def _iter_leaf_nodes(
    nodes: Nodes, points: np.ndarray, max_depth: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """For each chunk of rows and trees, yield the row slice and each row's final node index in each tree."""
    roots = np.flatnonzero(nodes["node_no"] == 1)
    left = np.intp(nodes["left"])
    feature = np.intp(nodes["feature"])
    max_node_nos = np.maximum.reduceat(nodes["node_no"], roots)
    step = TRAVERSAL_BATCH_SIZE // TRAVERSAL_CHUNK_ROWS
    node_arrays = {
        "left": left,
        "feature": feature,
        "split_at": nodes["split_at"],
        "splits": ~nodes["is_leaf"],
    }
    for start in range(0, len(points), TRAVERSAL_CHUNK_ROWS):
        row_slice = slice(start, start + TRAVERSAL_CHUNK_ROWS)
        flat_points = points[row_slice].ravel()
        row_offsets = np.arange(0, len(flat_points), points.shape[1])
        for first_tree in range(0, len(roots), step):
            chunk_roots = roots[first_tree : first_tree + step]
            depth = min(
                int(max_node_nos[first_tree : first_tree + step].max()).bit_length()
                - 1,
                max_depth,
            )
            leaves = _descend_levels(
                node_arrays,
                flat_points,
                np.tile(row_offsets, len(chunk_roots)),
                np.repeat(chunk_roots, len(row_offsets)),
                depth,
            )
            yield row_slice, leaves.reshape(len(chunk_roots), -1)


def _descend_levels(
    nodes: Nodes,
    flat_points: np.ndarray,
    row_offsets: np.ndarray,
    node_idx: np.ndarray,
    n_levels: int,
) -> np.ndarray:
    """Descend `n_levels` from `node_idx` and return the node indices reached.

    `row_offsets` gives the start of each traversal's row in `flat_points`.
    """
    for level in range(1, n_levels + 1):
        flat_idx = nodes["feature"].take(node_idx, mode="clip")
        flat_idx += row_offsets
        goes_right = flat_points.take(flat_idx, mode="clip") > nodes["split_at"].take(
            node_idx, mode="clip"
        )
        node_idx = nodes["left"].take(node_idx, mode="clip")
        node_idx += goes_right
        if level % LEVELS_PER_CHECK == 0 and level < n_levels:
            is_active = nodes["splits"].take(node_idx, mode="clip")
            if 4 * np.count_nonzero(is_active) <= 3 * len(node_idx):
                if len(active := np.flatnonzero(is_active)):
                    node_idx[active] = _descend_levels(
                        nodes,
                        flat_points,
                        row_offsets.take(active),
                        node_idx.take(active),
                        n_levels - level,
                    )
                break
    return node_idx


def _compute_pruned_values(nodes: Nodes, limits: PruningLimits) -> np.ndarray:
    """Return each node's value after pruning. Pruned nodes inherit the value of the ancestor that becomes a leaf."""
    values = np.where(nodes["tree_no"] <= limits.n_trees, nodes["value"], 0)
    is_split = compute_split_mask(nodes, limits)
    frontier = np.flatnonzero(nodes["node_no"] == 1)
    while len(frontier := frontier[~nodes["is_leaf"][frontier]]):
        pruned = frontier[~is_split[frontier]]
        values[nodes["left"][pruned]] = values[nodes["left"][pruned] + 1] = values[
            pruned
        ]
        frontier = (nodes["left"][frontier, None] + [0, 1]).ravel()
    return values

"""Cached blocks of binned training data, and helpers for growing shallow trees from their histograms.

A block is a tuple of arrays: bin indices by feature and row, labels, and a deterministic random key derived from
each row's id. This takes about 40 bytes per row regardless of the number of trees, because per-tree random values
are derived from the key on demand.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tillwatch.functions.draws import SEED, random_uniform, random_sort_key
from tillwatch.models.traversal import Nodes
from tillwatch.runtime import register_pickle_by_value
from tillwatch.schema import FRAUD_LABEL, ID_COL, LABEL_COL, NORMAL

register_pickle_by_value(__name__)

Block = tuple[np.ndarray, ...]

# The split feature and the highest bin routed to the left child, both indexed by node number.
TreeSplits = tuple[np.ndarray, np.ndarray]

# As in MLlib, bin edges are quantiles of a sample. The trees are still fitted on every row.
EDGE_SAMPLE_ROWS = 50_000

BATCHES_PER_BLOCK = 5
MIN_PARTITION_ROWS = 150_000
MAX_PARTITION_ROWS = 2_000_000

RANDOM_BITS = 16

# Up to this many nodes, scanning a full feature column per node is faster than looking up each row's node.
MAX_SCANNED_NODES = 64


class BinnedRows(NamedTuple):
    """A binned dataset of `n_rows` rows stored in `blocks`, with the upper bin `edges` of each feature."""

    blocks: RDD
    edges: np.ndarray
    n_rows: int


class GrowingTree:
    """A tree under construction, stored as arrays indexed by node number.

    The children of node n are 2n and 2n + 1. `sums` holds two totals over each node's rows.
    """

    def __init__(self, max_depth: int, n_bins: int) -> None:
        size = 2 ** (max_depth + 1)
        self.feature = np.zeros(size, np.int32)
        self.last_bin = np.full(size, n_bins, np.min_scalar_type(n_bins))
        self.splits = np.zeros(size, bool)
        self.sums = np.zeros((size, 2))

    def route(self, depth: int) -> TreeSplits:
        """Return the splits that route rows down to `depth`. Below a leaf, rows always go left."""
        return self.feature[: 2**depth].copy(), self.last_bin[: 2**depth].copy()

    def split(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        last_bin: np.ndarray,
        left_sums: np.ndarray,
    ) -> np.ndarray:
        """Split the nodes, given the sums of their left children, and return all child node numbers in order."""
        self.splits[nodes], self.feature[nodes], self.last_bin[nodes] = (
            True,
            feature,
            last_bin,
        )
        self.sums[2 * nodes], self.sums[2 * nodes + 1] = (
            left_sums,
            self.sums[nodes] - left_sums,
        )
        return (2 * nodes[:, None] + [0, 1]).ravel()

    def nodes(self, edges: np.ndarray, **node_attrs: np.ndarray) -> Nodes:
        """Return the reachable nodes with their values from `node_attrs`, which are indexed by node number."""
        node_nos = np.append(1, 2 * np.flatnonzero(self.splits)[:, None] + [0, 1])
        is_split = self.splits[node_nos]
        feature = self.feature[node_nos] * is_split
        last_bin = self.last_bin[node_nos] * is_split
        split_at = np.where(is_split, edges[feature, last_bin], 0.0)
        columns = {
            "node_no": node_nos.astype(np.int32),
            "is_leaf": ~is_split,
            "feature": feature,
            "split_at": split_at,
        }
        return columns | {name: values[node_nos] for name, values in node_attrs.items()}


@contextmanager
def binned_rows(
    rows: DataFrame,
    features: Sequence[str],
    n_rows: int,
    max_bins: int,
    class_weights: Mapping[int, float],
) -> Iterator[BinnedRows]:
    """Bin each feature by weighted quantiles and cache all rows on the executors until the context exits."""
    sample = (
        rows.filter(random_uniform("edges", ID_COL) < EDGE_SAMPLE_ROWS / n_rows)
        .select(LABEL_COL, *features)
        .toArrow()
    )
    weights = np.where(
        sample[LABEL_COL].to_numpy() == FRAUD_LABEL,
        class_weights[FRAUD_LABEL],
        class_weights[NORMAL],
    )
    edges = np.array(
        [
            _compute_bin_edges(np.asarray(sample[name], float), weights, max_bins)
            for name in features
        ]
    )
    bin_dtype = np.min_scalar_type(max_bins)

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for labels, random_keys, *columns in (
            batch.columns for batch in batches if len(batch)
        ):
            bins = [
                np.searchsorted(col_edges, np.asarray(col, float))
                for col_edges, col in zip(edges, columns, strict=True)
            ]
            arrays = (
                np.array(bins, bin_dtype),
                np.asarray(labels).astype(np.uint8),
                np.asarray(random_keys),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["bins", "labels", "draws"]
            )

    def merge_into_blocks(serialized_batches: Iterator[Row]) -> Iterator[Block]:
        while batches := list(islice(serialized_batches, BATCHES_PER_BLOCK)):
            yield (
                np.hstack(
                    [
                        np.frombuffer(batch.bins, bin_dtype).reshape(len(edges), -1)
                        for batch in batches
                    ]
                ),
                np.hstack([np.frombuffer(batch.labels, np.uint8) for batch in batches]),
                np.hstack([np.frombuffer(batch.draws, np.uint64) for batch in batches]),
            )

    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        math.ceil(n_rows / MIN_PARTITION_ROWS),
        cores * math.ceil(n_rows / MAX_PARTITION_ROWS / cores),
    )
    keyed_df = rows.select(
        LABEL_COL, random_sort_key("trees", ID_COL).alias("_draw"), *features
    )
    serialized_df = keyed_df.mapInArrow(
        bin_and_serialize, "bins binary, labels binary, draws binary"
    ).repartition(n_partitions)
    blocks = cache_uncompressed(serialized_df.rdd.mapPartitions(merge_into_blocks))
    try:
        yield BinnedRows(blocks, edges, n_rows)
    finally:
        blocks.unpersist()


def cache_uncompressed(blocks: RDD) -> RDD:
    """Persist blocks uncompressed to avoid decompressing them on every pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def derive_tree_random_ints(random_keys: np.ndarray, tree_no: int) -> np.ndarray:
    """Derive a uniform `RANDOM_BITS`-bit integer for each row from its random key and the tree number."""
    multiplier = np.random.SeedSequence([SEED, tree_no]).generate_state(1, np.uint64)[
        0
    ] | np.uint64(1)
    return (random_keys * multiplier >> np.uint64(64 - RANDOM_BITS)).view(np.int64)


def assign_nodes(
    bins: np.ndarray, rows: np.ndarray, tree_splits: TreeSplits
) -> np.ndarray:
    """Return the number of the node that each of `rows` reaches after applying `tree_splits`."""
    (feature, last_bin), flat_bins = tree_splits, bins.ravel()
    feature_offsets = np.intp(feature) * bins.shape[1]
    node_nos = np.ones(len(rows), np.intp)
    for _ in range(len(feature).bit_length() - 1):
        flat_indices = feature_offsets.take(node_nos, mode="clip")
        flat_indices += rows
        goes_right = flat_bins.take(flat_indices, mode="clip") > last_bin.take(
            node_nos, mode="clip"
        )
        node_nos += node_nos
        node_nos += goes_right
    return node_nos


def assign_all_nodes(bins: np.ndarray, tree_splits: TreeSplits) -> np.ndarray:
    """Like `assign_nodes`, but for every row in a block. Node membership is tracked with one bitmask per node."""
    feature, last_bin = tree_splits
    if len(feature) > MAX_SCANNED_NODES:
        return assign_nodes(bins, np.arange(bins.shape[1]), tree_splits)
    node_nos = np.ones(bins.shape[1], np.uint8)
    masks = np.packbits(node_nos)[None]
    while (first := len(masks)) < len(feature):
        right_masks = masks & [
            np.packbits(bins[feature[node]] > last_bin[node])
            for node in range(first, 2 * first)
        ]
        masks = np.stack([masks ^ right_masks, right_masks], axis=1).reshape(
            2 * first, -1
        )
        node_nos += node_nos
        node_nos += np.unpackbits(
            np.bitwise_or.reduce(right_masks), count=len(node_nos)
        )
    return node_nos


def trees_to_node_arrays(trees: Sequence[Nodes]) -> Nodes:
    """Concatenate the node arrays of several trees and add a 1-based `tree_no`."""
    tree_nos = np.repeat(
        np.arange(1, len(trees) + 1), [len(tree["node_no"]) for tree in trees]
    )
    return {"tree_no": tree_nos} | {
        name: np.concatenate([tree[name] for tree in trees]) for name in trees[0]
    }


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints between adjacent distinct values that are closest to the weighted quantiles.

    With at most `max_bins` distinct values, every midpoint is used.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    cum_weights = np.bincount(inverse, weights).cumsum()
    if len(midpoints) >= max_bins:
        targets = cum_weights[-1] * np.arange(1, max_bins) / max_bins
        nearest = np.searchsorted(
            (cum_weights[:-2] + cum_weights[1:-1]) / 2, targets, side="right"
        )
        # A frequent value can span several quantiles, so shift duplicate edges to the following midpoints.
        offsets = np.arange(max_bins - 1)
        edge_indices = np.maximum.accumulate(nearest - offsets) + offsets
        midpoints = midpoints[edge_indices[edge_indices < len(midpoints)]]
    return np.pad(midpoints, (0, max_bins - 1 - len(midpoints)), constant_values=np.inf)

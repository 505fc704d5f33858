"""Distributed connected components by iterative graph contraction.

Edges are partitioned into groups of bounded size, and each group contracts its local components to their minimum
node. When a node gets different roots in different groups, those roots are linked in the next, smaller graph.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, pmod, xxhash64

from tillwatch.operators.joins import join_lookup
from tillwatch.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_GROUP = 500_000


def connected_components(
    edges: DataFrame, group_edges: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component. `edges` has bigint columns `left` and `right`."""
    parents_by_iteration = []
    edges = materialize(edges.select("left", "right").dropna())
    while True:
        n_groups = max(math.ceil(edges.count() / group_edges), 1)
        roots = _find_local_roots(
            edges, n_groups, 2 * group_edges, seed=len(parents_by_iteration)
        )
        if n_groups == 1:
            break
        roots = materialize(roots)
        parents = materialize(roots.groupBy("node").agg(F.min("root").alias("parent")))
        conflicts = roots.join(parents, "node").filter(col("root") != col("parent"))
        edges = materialize(
            conflicts.select(
                col("root").alias("left"), col("parent").alias("right")
            ).distinct()
        )
        parents_by_iteration.append(parents)

    for parents in reversed(parents_by_iteration):
        resolved = join_lookup(
            parents,
            roots.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
            row_bytes=48,
        )
        roots = resolved.select("node", coalesce("root", "parent").alias("root"))
    return roots


def find_components_in_memory(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the minimum node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _find_local_roots(
    edges: DataFrame, n_groups: int, max_chunk_edges: int, seed: int
) -> DataFrame:
    """Find roots within chunks of up to roughly `max_chunk_edges` edges, returning one row per node per chunk."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        return pa.record_batch(
            list(find_components_in_memory(*endpoints)), names=["node", "root"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) > max_chunk_edges:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    # Partition each edge by a random endpoint, so adjacent edges tend to be co-located and long paths shrink.
    partition_key = greatest(xxhash64("left", lit(seed)), xxhash64("right", lit(seed)))
    partitioned = edges.repartition(
        n_groups, pmod(partition_key, lit(n_groups * n_groups))
    )
    return partitioned.mapInArrow(contract_partition, "node bigint, root bigint")

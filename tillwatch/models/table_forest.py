"""Load tree ensembles from a node table, and score with ensembles that are too large for a single broadcast."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillwatch.errors import ModelError
from tillwatch.models.classifiers import (
    Classifier,
    TreeEnsemble,
    leaf_sum_to_probability,
    shares,
)
from tillwatch.runtime import materialize
from tillwatch.schema import FEATURE_COLS

# Maximum number of nodes to collect or broadcast at once (about 250 MB).
BROADCAST_NODES = 2**22


def fits_broadcast(n_nodes: int) -> bool:
    """Return whether `n_nodes` is within the limit for a single collect and broadcast."""
    return n_nodes <= BROADCAST_NODES


def split_into_broadcast_groups(node_counts: Sequence[int]) -> list[slice]:
    """Group consecutive items into slices within the broadcast limit. An oversized item gets its own slice."""
    starts, group_nodes = [], 0
    for index, n_nodes in enumerate(node_counts):
        if not starts or not fits_broadcast(group_nodes + n_nodes):
            starts.append(index)
            group_nodes = 0
        group_nodes += n_nodes
    return [
        slice(start, stop)
        for start, stop in zip(starts, [*starts[1:], len(node_counts)])
    ]


def load_trees(
    nodes_df: DataFrame, features: Sequence[str] = FEATURE_COLS, boosted: bool = False
) -> Classifier:
    """Load a model from a node table. Nodes are counted first and collected only if they fit in a broadcast."""
    tree_stats = sorted(
        nodes_df.groupBy("tree_no").agg(count("*"), F.max("node_no")).collect()
    )
    if not tree_stats or not all(
        fits_broadcast(n_nodes) for _, n_nodes, _ in tree_stats
    ):
        raise ModelError(f"a model needs trees of 1 to {BROADCAST_NODES} nodes each")
    tree_ids, node_counts, max_node_ids = zip(*tree_stats)
    if fits_broadcast(sum(node_counts)):
        return TreeEnsemble.from_table(nodes_df, features, boosted)
    groups = [
        (tree_ids[group][0], tree_ids[group][-1])
        for group in split_into_broadcast_groups(node_counts)
    ]
    return TableBackedForest(
        nodes_df,
        tuple(features),
        groups,
        len(tree_stats),
        max(max_node_ids).bit_length() - 1,
        boosted,
    )


@dataclass(frozen=True)
class TableBackedForest(Classifier):
    """Tree ensemble backed by a node table. `groups` holds inclusive ranges of tree numbers, loaded one at a time."""

    nodes: DataFrame
    features: tuple[str, ...]
    groups: Sequence[tuple[int, int]]
    n_trees: int
    max_depth: int
    boosted: bool = False

    def with_score(
        self, rows: DataFrame, features: Sequence[str], name: str
    ) -> DataFrame:
        indexed_df = materialize(rows.withColumn("_row", monotonically_increasing_id()))
        partial_sum_dfs = [
            materialize(
                indexed_df.select(
                    "_row",
                    lit(group_id).alias("group"),
                    trees.leaf_sum(features).alias("sum"),
                )
            )
            for group_id, trees in enumerate(self._each_group(features))
        ]
        ordered_sums = sort_array(collect_list(struct("group", "sum")))["sum"]
        total = aggregate(ordered_sums, lit(0.0), lambda acc, x: acc + x)
        score = leaf_sum_to_probability(total, self.n_trees, self.boosted).alias(name)
        scores_df = reduce(DataFrame.union, partial_sum_dfs).groupBy("_row").agg(score)
        return indexed_df.drop(name).join(scores_df, "_row").drop("_row")

    def importances(self, features: Sequence[str]) -> np.ndarray:
        return shares(
            sum(trees.summed_shares(features) for trees in self._each_group(features))
        )

    def to_table(
        self, spark: SparkSession, features: Sequence[str] = FEATURE_COLS
    ) -> DataFrame:
        """Return one row per node, in the same format as `TreeEnsemble.to_table`."""
        return self.nodes

    def trimmed(self, n_trees: int, max_depth: int, min_split: int = 0) -> Classifier:
        """Return the first `n_trees` trees, pruned to `max_depth` and `min_split`. Trees must be numbered from 1."""
        is_split = (
            ~col("is_leaf")
            & (col("node_no") < 2**max_depth)
            & (col("n_samples") >= min_split)
        )
        nodes_df = self.nodes.filter(col("tree_no") <= n_trees)
        parents_df = nodes_df.filter(is_split).select(
            "tree_no", col("node_no").alias("parent_no")
        )
        with_parent_df = nodes_df.withColumn("parent_no", shiftright("node_no", 1))
        children_df = with_parent_df.join(
            parents_df, ["tree_no", "parent_no"], "left_semi"
        ).drop("parent_no")
        pruned_cols = {
            "is_leaf": ~is_split,
            "split_feature": when(is_split, col("split_feature")).otherwise(""),
            "split_at": when(is_split, col("split_at")).otherwise(0.0),
        }
        pruned_df = (
            nodes_df.filter(col("node_no") == 1)
            .unionByName(children_df)
            .withColumns(pruned_cols)
        )
        return load_trees(materialize(pruned_df), self.features, self.boosted)

    def _each_group(self, features: Sequence[str]) -> Iterator[TreeEnsemble]:
        for bounds in self.groups:
            trees = TreeEnsemble.from_table(
                self.nodes.filter(col("tree_no").between(*bounds)),
                features,
                self.boosted,
            )
            yield trees
            trees.release()

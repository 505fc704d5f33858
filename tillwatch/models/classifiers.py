"""Fitted classifiers, stored as plain parameters, that score feature columns.

MLlib fits the models, but cannot load a forest from a node table or prune one after fitting. These classes
give freshly fitted forests and those loaded from the registry the same representation.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col, exp, expr, lit, when

from tillwatch.errors import ModelError
from tillwatch.functions.numeric import columns_to_array
from tillwatch.models.traversal import Nodes, sum_leaf_values
from tillwatch.operators.arrays import to_matrix
from tillwatch.schema import FEATURE_COLS

MODEL_NO = "model_no"


class Classifier(ABC):
    """Base class for fitted models that expect features in a fixed order."""

    @abstractmethod
    def with_score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the fraud probability as `output_col`."""

    @abstractmethod
    def importances(self, features: Sequence[str]) -> np.ndarray:
        """Return each feature's coefficient or, for ensembles, its normalized impurity decrease averaged over trees."""

    def release(self) -> None:
        """Unpersist any copies of the model on the executors. The model remains usable."""


@dataclass(frozen=True)
class LinearModel(Classifier):
    """A logistic regression model."""

    coefficients: tuple[float, ...]
    intercept: float

    def with_score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        terms = (
            f"{weight!r}D * `{feature}`"
            for weight, feature in zip(self.coefficients, features, strict=True)
        )
        return df.withColumn(
            output_col, _sigmoid(expr(" + ".join(terms)) + self.intercept)
        )

    def importances(self, features: Sequence[str]) -> np.ndarray:
        return np.array(self.coefficients)


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """A random forest, whose leaves hold fraud rates, or `boosted` trees, whose leaves hold log-odds.

    Only the first `n_trees` trees are used. Nodes at `max_depth` or with fewer than `min_split` rows are treated as
    leaves. The limits are applied at read time, so pruned copies share a single broadcast of the nodes.
    """

    nodes: Broadcast[Nodes]
    n_trees: int
    max_depth: int
    min_split: int = 0
    boosted: bool = False

    @classmethod
    def from_arrays(
        cls, spark: SparkSession, columns: Nodes, *, boosted: bool = False
    ) -> Self:
        """Build an ensemble from arrays tree_no, node_no, is_leaf, feature, split_at, n_samples, weight and value."""
        order = np.lexsort((columns["node_no"], columns["tree_no"]))
        nodes = {name: values[order] for name, values in columns.items()}
        nodes["tree_no"] = np.cumsum(nodes["node_no"] == 1, dtype=np.int32)
        node_keys = (nodes["tree_no"].astype(np.int64) << 33) + nodes["node_no"]
        nodes["left"] = np.searchsorted(node_keys, node_keys + nodes["node_no"]).astype(
            np.int32
        )
        nodes["roots"] = np.flatnonzero(nodes["node_no"] == 1)
        nodes["split_rows"] = np.where(
            nodes["is_leaf"], -1, np.maximum(nodes["n_samples"], 0)
        )
        depth = int(nodes["node_no"].max()).bit_length() - 1
        return cls(
            spark.sparkContext.broadcast(nodes),
            int(nodes["tree_no"][-1]),
            depth,
            boosted=boosted,
        )

    @classmethod
    def from_table(
        cls,
        nodes_df: DataFrame,
        features: Sequence[str] = FEATURE_COLS,
        boosted: bool = False,
    ) -> Self:
        """Build an ensemble from a DataFrame with the `to_table` schema; `weight` is optional.

        This collects all nodes to the driver. `load_trees` checks the row count first.
        """
        arrow_table = nodes_df.select(
            "tree_no",
            "node_no",
            "is_leaf",
            "split_at",
            "n_samples",
            when(col("is_leaf"), 0)
            .otherwise(split_feature_index(features))
            .alias("feature"),
            col("weight" if "weight" in nodes_df.columns else "n_samples")
            .cast("double")
            .alias("weight"),
            col(get_value_column_name(boosted)).alias("value"),
        ).toArrow()
        arrays = {
            name: arrow_table[name].to_numpy() for name in arrow_table.column_names
        }
        if (arrays["feature"] < 0).any():
            raise ModelError(
                "the model splits on a column that is not one of its features"
            )
        return cls.from_arrays(nodes_df.sparkSession, arrays, boosted=boosted)

    def to_table(
        self, spark: SparkSession, features: Sequence[str] = FEATURE_COLS
    ) -> DataFrame:
        """Return one row per node. Node n routes values <= `split_at` to node 2n and all others to 2n + 1."""
        nodes, is_split = self.nodes.value, self._splits()
        reachable = (nodes["node_no"] == 1) & (nodes["tree_no"] <= self.n_trees)
        reachable[nodes["left"][is_split]] = reachable[nodes["left"][is_split] + 1] = (
            True
        )
        columns = {
            "tree_no": nodes["tree_no"],
            "node_no": nodes["node_no"].astype(np.int32),
            "is_leaf": ~is_split,
            "split_feature": np.where(
                is_split, np.array(features)[nodes["feature"]], ""
            ),
            "split_at": np.where(is_split, nodes["split_at"], 0.0),
            "n_samples": nodes["n_samples"],
            get_value_column_name(self.boosted): nodes["value"],
            "weight": nodes["weight"],
        }
        return spark.createDataFrame(
            pa.table({name: values[reachable] for name, values in columns.items()})
        )

    def trimmed(self, n_trees: int, max_depth: int, min_split: int = 0) -> Self:
        """Return a copy pruned as if training had stopped at these limits."""
        return replace(
            self,
            n_trees=n_trees,
            max_depth=min(max_depth, self.max_depth),
            min_split=min_split,
        )

    def with_score(
        self, df: DataFrame, features: Sequence[str], output_col: str
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            leaf_sum_to_probability(
                self.leaf_sum(features), self.n_trees, self.boosted
            ),
        )

    def leaf_sum(self, features: Sequence[str]) -> Column:
        """Return a column with each row's leaf values summed over the trees."""
        # Thousands of nested CASE branches would exceed JVM codegen limits, so the trees are traversed in NumPy.
        nodes = self.nodes
        n_features = len(features)
        limits = (self.n_trees, self.max_depth, self.min_split)

        @arrow_udf("double")
        def leaf_sum(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(nodes.value, to_matrix(vectors, n_features), *limits)
            )

        return leaf_sum(columns_to_array(features))

    def release(self) -> None:
        self.nodes.unpersist()

    def importances(self, features: Sequence[str]) -> np.ndarray:
        return shares(self.summed_shares(features))

    def summed_shares(self, features: Sequence[str]) -> np.ndarray:
        """Return each feature's impurity decrease, normalized per tree and summed over the trees."""
        nodes = self.nodes.value
        parents = np.flatnonzero(self._splits())
        # For two classes, the Gini decrease is proportional to the children's weighted squared deviation from the parent.
        impurity_decrease = sum(
            nodes["weight"][child]
            * (nodes["value"][child] - nodes["value"][parents]) ** 2
            for child in (nodes["left"][parents], nodes["left"][parents] + 1)
        )
        decrease_by_tree = np.zeros((self.n_trees, len(features)))
        np.add.at(
            decrease_by_tree,
            (nodes["tree_no"][parents] - 1, nodes["feature"][parents]),
            impurity_decrease,
        )
        return shares(decrease_by_tree).sum(axis=0)

    def _splits(self) -> np.ndarray:
        nodes = self.nodes.value
        within_limits = (nodes["tree_no"] <= self.n_trees) & (
            nodes["node_no"] < 2**self.max_depth
        )
        return within_limits & (nodes["split_rows"] >= self.min_split)


def leaf_sum_to_probability(leaf_sum: Column, n_trees: int, boosted: bool) -> Column:
    """Convert the sum of leaf values over all trees to a fraud probability."""
    return _sigmoid(leaf_sum) if boosted else leaf_sum / n_trees


def split_feature_index(features: Sequence[str]) -> Column:
    """Return the 0-based index of a node's `split_feature` in `features`, or -1 if it is not found."""
    return array_position(lit(list(features)), col("split_feature")).cast("int") - 1


def shares(values: np.ndarray) -> np.ndarray:
    """Normalize the values to sum to 1 along the last axis. All-zero slices stay zero."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def get_value_column_name(boosted: bool) -> str:
    """Return the name of the value column in a node table."""
    return "log_odds" if boosted else "fraud_share"

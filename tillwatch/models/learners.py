"""Hyperparameters and training logic for the three model families.

Every model is trained with exactly its learner's hyperparameters, regardless of data size. Configurations that
differ only in their stopping criteria share one fit: the largest model is trained and then pruned to produce the
others. Pruning also enforces an exact minimum split size, which MLlib does not support.

Shallow trees on large training sets use MLlib's algorithm, but run on `binned_rows` with different random sampling.
"""

import math
from abc import ABC, abstractmethod
from collections import ChainMap, Counter, defaultdict
from collections.abc import Callable, Hashable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, lit, try_divide, when, zeroifnull

from tillwatch.errors import ClassSizeError
from tillwatch.functions.draws import SEED
from tillwatch.functions.numeric import columns_to_array, array_literal, name_at
from tillwatch.models.binned_boosting import boost
from tillwatch.models.binned_forest import grow_forest
from tillwatch.models.binned_rows import BinnedRows, binned_rows
from tillwatch.models.boosting_sweep import sweep_boosting
from tillwatch.models.classifiers import (
    Classifier,
    LinearModel,
    TreeEnsemble,
    get_value_column_name,
)
from tillwatch.models.forest_sweep import sweep_forests
from tillwatch.models.grove_ensemble import GroveEnsemble
from tillwatch.models.groves import bin_features
from tillwatch.models.penalty_sweep import sweep_penalties
from tillwatch.models.table_forest import fits_broadcast, load_trees
from tillwatch.models.traversal import to_heap_indices
from tillwatch.operators.arrays import to_matrix
from tillwatch.operators.selection import count_by_class
from tillwatch.operators.splitting import (
    compute_class_weights,
    stratified_sample,
    class_weight_column,
)
from tillwatch.runtime import map_concurrently, materialize, run_once
from tillwatch.schema import FEATURE_COLS, FRAUD_LABEL, ID_COL, LABEL_COL, NORMAL
from tillwatch.sources.folders import TemporaryHadoopDirectory

FittedTrees = RandomForestClassificationModel | GBTClassificationModel

# The partition count scales with the square root of the row count, until partitions reach the maximum size.
SMALL_PARTITION_ROWS = 2_000
MAX_PARTITION_ROWS = 500_000

# Default `max_rows` for models whose size is not bounded by their depth, such as hyperparameter search trials.
DEEP_FIT_ROWS = 250_000

# Number of quantiles per feature considered as split candidates.
DEFAULT_MAX_BINS = 32

# Node indices double at each level and must fit in an int.
MAX_DEPTH = 30

# MLlib can cache each row's node ID for every tree, but that cache is several times larger than the features.
# Up to this depth, skip the cache and traverse from the root instead.
MAX_UNCACHED_DEPTH = 10

# An MLlib pass has less startup overhead than a pass over binned blocks, but a much higher per-row cost.
MAX_MLLIB_ROWS = 250_000

# MLlib caches a bootstrap count per row and tree, so forests that each saturate the cluster are fitted one at a time.
_LARGE_FOREST_LOCK = Lock()

# Keep at most one unbinned sample in memory, regardless of how many sweeps run concurrently.
_BINNING_LOCK = Lock()


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors with deterministic partitioning and row order.

    MLlib draws bootstrap samples per partition, so a layout that depends only on the data makes a fit reproducible
    across clusters, input orderings and executor failures. The vectors are built lazily on first use.
    """

    rows: DataFrame
    sizes: Counter[int]
    features: tuple[str, ...]
    lay_out: Callable[[], DataFrame]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str] = FEATURE_COLS,
        max_rows: int | None = None,
        laid_out: bool = True,
    ) -> Self:
        """Build a training set from payments with unique IDs and finite features.

        If `laid_out` is false and the input has enough partitions, it is neither shuffled nor materialized.
        Raises `ClassSizeError` unless both classes are present.
        """
        class_counts = count_by_class(rows)
        if not (class_counts[NORMAL] and class_counts[FRAUD_LABEL]):
            raise ClassSizeError(
                "fitting a model needs both normal payments and frauds"
            )
        n_rows = class_counts.total()
        if max_rows is not None and n_rows > max_rows:
            return cls.of(
                materialize(stratified_sample(rows, max_rows)),
                features,
                laid_out=laid_out,
            )
        n_partitions = math.ceil(
            max(math.sqrt(n_rows / SMALL_PARTITION_ROWS), n_rows / MAX_PARTITION_ROWS)
        )
        columns = (
            array_to_vector(columns_to_array(features)).alias("features"),
            LABEL_COL,
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism

        def build_vectors() -> DataFrame:
            if not laid_out and 2 * rows.rdd.getNumPartitions() > min(
                n_partitions, n_cores
            ):
                return rows.select(*columns).coalesce(n_partitions)
            return materialize(
                rows.repartition(n_partitions, ID_COL)
                .sortWithinPartitions(ID_COL)
                .select(*columns)
            )

        return cls(rows, class_counts, tuple(features), run_once(build_vectors))

    @property
    def vectors(self) -> DataFrame:
        """The `features` vector and label of each row."""
        return self.lay_out()

    @property
    def fills_cluster(self) -> bool:
        """Whether the vectors have more partitions than the cluster has cores."""
        return (
            self.vectors.rdd.getNumPartitions()
            > self.vectors.sparkSession.sparkContext.defaultParallelism
        )

    def class_weights(self, balanced: bool) -> dict[int, float]:
        """Return the weight for each label: 1 by default, or weights that equalize the class totals if `balanced`."""
        weights = (
            compute_class_weights(self.sizes)
            if balanced
            else {NORMAL: 1.0, FRAUD_LABEL: 1.0}
        )
        # Single-precision weights sum exactly as doubles, regardless of the order in which partial sums are merged.
        return {
            label: float(np.float32(weights[label])) for label in (NORMAL, FRAUD_LABEL)
        }

    def weighted(self, balanced: bool) -> DataFrame:
        """Return the vectors with a `weight` column holding each row's class weight."""
        return self.vectors.withColumn(
            "weight", class_weight_column(self.class_weights(balanced))
        )

    def needs_blocks(self, max_depth: int) -> bool:
        """Return whether trees of this depth should be trained on `blocks` rather than with MLlib."""
        return (
            self.sizes.total() > MAX_MLLIB_ROWS and 0 < max_depth <= MAX_UNCACHED_DEPTH
        )

    def blocks(
        self, max_bins: int, balanced: bool = False
    ) -> AbstractContextManager[BinnedRows]:
        """Return a context manager that bins all rows and caches them on the executors."""
        return binned_rows(
            self.rows,
            self.features,
            self.sizes.total(),
            max_bins,
            self.class_weights(balanced),
        )

    def binned(self, max_bins: int) -> Broadcast:
        """Broadcast the bin edges, binned features and labels for a sweep. The rows must be capped by `max_rows`."""
        with _BINNING_LOCK:
            sample = self.vectors.select(
                vector_to_array(col("features")).alias("vector"), LABEL_COL
            ).toArrow()
            edges, bins = bin_features(
                to_matrix(sample["vector"], len(self.features)), max_bins
            )
            return self.vectors.sparkSession.sparkContext.broadcast(
                (edges, bins, sample[LABEL_COL].to_numpy())
            )


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for the hyperparameters of a single model.

    `max_rows` caps the number of labelled training rows; larger inputs are reduced to a stratified random
    sample. Validation, testing and scoring always use all rows.
    """

    family: ClassVar[str]
    draws_rows: ClassVar[bool] = True
    max_rows: int | None = field(default=None, kw_only=True)

    @abstractmethod
    def fit_key(self) -> Hashable:
        """Return a grouping key. Learners with equal keys can share a fit."""

    @classmethod
    @abstractmethod
    def fit_together(
        cls, data: TrainingSet, learners: Sequence[Self]
    ) -> list[Classifier]:
        """Fit one classifier per learner. All learners must have the same `fit_key`."""


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """L2-regularized logistic regression, minimizing `c` times the total loss plus half the squared coefficient norm.

    A single `c` value is fitted with MLlib, to `tolerance`. Multiple values are fitted together by `sweep_penalties`.
    """

    family = "logistic"
    draws_rows = False

    c: float = 1.0
    balanced: bool = False
    tolerance: float = 1e-6

    def fit_key(self) -> Hashable:
        return LogisticLearner, self.balanced, self.max_rows

    @classmethod
    def fit_together(
        cls, data: TrainingSet, learners: Sequence[Self]
    ) -> list[Classifier]:
        first_learner = learners[0]
        weighted_df = data.weighted(learners[0].balanced)
        if len(learners) > 1:
            arrays_df = weighted_df.select(
                vector_to_array(col("features")).alias("vector"), LABEL_COL, "weight"
            )
            solutions = sweep_penalties(
                arrays_df, len(data.features), [learner.c for learner in learners]
            )
            return [
                LinearModel(tuple(params[:-1]), params[-1])
                for params in solutions.tolist()
            ]
        model = LogisticRegression(
            labelCol=LABEL_COL,
            weightCol="weight",
            regParam=1 / (first_learner.c * data.sizes.total()),
            standardization=False,
            maxIter=1000,
            tol=first_learner.tolerance,
        ).fit(weighted_df)
        return [
            LinearModel(tuple(model.coefficients.toArray().tolist()), model.intercept)
        ]


@dataclass(frozen=True)
class ForestLearner(Learner):
    """Random forest that considers sqrt(n_features) candidate features at each split."""

    family = "forest"

    n_trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    balanced: bool = False
    max_bins: int = DEFAULT_MAX_BINS

    def fit_key(self) -> Hashable:
        return replace(self, n_trees=0, max_depth=0, min_split=0)

    @classmethod
    def fit_together(
        cls, data: TrainingSet, learners: Sequence[Self]
    ) -> list[Classifier]:
        limits = {
            name: max(getattr(learner, name) for learner in learners)
            for name in ("n_trees", "max_depth")
        }
        full_forest = replace(learners[0], **limits)._grow(data)
        return [
            full_forest.trimmed(learner.n_trees, learner.max_depth, learner.min_split)
            for learner in learners
        ]

    def _grow(self, data: TrainingSet) -> Classifier:
        if data.needs_blocks(self.max_depth):
            config = asdict(self) | {
                "class_weights": tuple(data.class_weights(self.balanced).values())
            }
            with data.blocks(self.max_bins, self.balanced) as blocks:
                return TreeEnsemble.from_arrays(
                    data.rows.sparkSession, grow_forest(blocks, config)
                )
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy="sqrt",
            weightCol="weight",
            **_build_tree_params(self.max_depth, self.max_bins),
        )
        with _LARGE_FOREST_LOCK if data.fills_cluster else nullcontext():
            model = estimator.fit(data.weighted(self.balanced))
        return export_trees(data.rows.sparkSession, model, data.features)


@dataclass(frozen=True)
class ForestSweepLearner(ForestLearner):
    """Random forest for deep trees and hyperparameter searches.

    `sweep_forests` trains any number of configurations in parallel, on at most `max_rows` rows.
    """

    max_rows: int = field(default=DEEP_FIT_ROWS, kw_only=True)

    def __post_init__(self) -> None:
        if self.max_rows is None:
            raise ValueError(
                "a sweep holds its rows in memory, so it needs a bound on them"
            )
        if self.max_depth > MAX_DEPTH or self.min_leaf < 1:
            raise ValueError(
                f"trees have a depth of at most {MAX_DEPTH} and at least one row in a leaf"
            )

    def fit_key(self) -> Hashable:
        return ForestSweepLearner, self.max_bins, self.max_rows

    @classmethod
    def fit_together(
        cls, data: TrainingSet, learners: Sequence[Self]
    ) -> list[Classifier]:
        groups = defaultdict(list)
        for learner in learners:
            groups[ForestLearner.fit_key(learner)].append(learner)
        configs = [
            {
                "n_trees": max(learner.n_trees for learner in group),
                "max_depth": max(learner.max_depth for learner in group),
                "min_leaf": key.min_leaf,
                "class_weights": tuple(data.class_weights(key.balanced).values()),
            }
            for key, group in groups.items()
        ]
        trees_df = materialize(
            sweep_forests(
                data.vectors.sparkSession, data.binned(learners[0].max_bins), configs
            )
        )
        return [
            GroveEnsemble(
                trees_df,
                list(groups).index(ForestLearner.fit_key(x)),
                x.n_trees,
                x.max_depth,
                x.min_split,
            )
            for x in learners
        ]


@dataclass(frozen=True)
class BoostingLearner(Learner):
    """Gradient-boosted trees with logistic loss. `row_share` and `feature_share` are the subsampling rates."""

    family = "boosting"

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    max_bins: int = DEFAULT_MAX_BINS

    def fit_key(self) -> Hashable:
        return BoostingLearner, self.max_bins, self.max_rows

    @classmethod
    def fit_together(
        cls, data: TrainingSet, learners: Sequence[Self]
    ) -> list[Classifier]:
        spark, models = data.rows.sparkSession, {}
        largest_by_config = {
            replace(x, n_trees=0): x for x in sorted(learners, key=lambda x: x.n_trees)
        }
        if block_learners := [
            x for x in largest_by_config.values() if data.needs_blocks(x.max_depth)
        ]:
            with data.blocks(learners[0].max_bins) as blocks:
                for learner, nodes in zip(
                    block_learners,
                    boost(blocks, [*map(asdict, block_learners)]),
                    strict=True,
                ):
                    models[learner] = TreeEnsemble.from_arrays(
                        spark, nodes, boosted=True
                    )
        mllib_learners = [x for x in largest_by_config.values() if x not in models]
        models.update(
            zip(
                mllib_learners,
                map_concurrently(spark, lambda x: x._grow(data), mllib_learners),
                strict=True,
            )
        )
        return [
            models[largest_by_config[replace(x, n_trees=0)]].trimmed(
                x.n_trees, x.max_depth
            )
            for x in learners
        ]

    def _grow(self, data: TrainingSet) -> Classifier:
        model = GBTClassifier(
            maxIter=self.n_trees,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            **_build_tree_params(self.max_depth, self.max_bins),
        ).fit(data.vectors)
        return export_trees(data.rows.sparkSession, model, data.features)


@dataclass(frozen=True)
class BoostingSweepLearner(BoostingLearner):
    """Gradient-boosted trees for hyperparameter searches.

    `sweep_boosting` trains any number of configurations in parallel, on at most `max_rows` rows.
    """

    max_rows: int = field(default=DEEP_FIT_ROWS, kw_only=True)

    def __post_init__(self) -> None:
        if self.max_rows is None:
            raise ValueError(
                "a sweep holds its rows in memory, so it needs a bound on them"
            )

    def fit_key(self) -> Hashable:
        return BoostingSweepLearner, self.max_bins, self.max_rows

    @classmethod
    def fit_together(
        cls, data: TrainingSet, learners: Sequence[Self]
    ) -> list[Classifier]:
        # Schedule the most expensive fits first to avoid stragglers.
        by_cost = sorted(
            learners, key=lambda x: -x.n_trees * x.max_depth**2 * x.feature_share
        )
        broadcast_sample = data.binned(learners[0].max_bins)
        trees_df = materialize(
            sweep_boosting(
                data.vectors.sparkSession, broadcast_sample, [*map(asdict, by_cost)]
            )
        )
        return [
            GroveEnsemble(
                trees_df, by_cost.index(x), x.n_trees, x.max_depth, boosted=True
            )
            for x in learners
        ]


BOOSTING_PRESETS = {
    "deep": BoostingLearner(
        max_depth=6, learning_rate=0.3, row_share=0.8, feature_share=0.8
    ),
    "gentle": BoostingLearner(max_depth=5, learning_rate=0.1),
}


def fit_all(
    rows: DataFrame, learners: Sequence[Learner], features: Sequence[str] = FEATURE_COLS
) -> list[Classifier]:
    """Fit one classifier per learner on the same input, sharing fits where possible and running them concurrently."""
    row_limits = {x.max_rows for x in learners}
    layout_limits = {x.max_rows for x in learners if x.draws_rows}
    datasets = {
        limit: TrainingSet.of(rows, features, limit, laid_out=limit in layout_limits)
        for limit in row_limits
    }
    groups = defaultdict(list)
    for learner in learners:
        groups[learner.fit_key()].append(learner)

    def fit_group(group: list[Learner]) -> dict[Learner, Classifier]:
        return dict(
            zip(
                group,
                group[0].fit_together(datasets[group[0].max_rows], group),
                strict=True,
            )
        )

    models = ChainMap(*map_concurrently(rows.sparkSession, fit_group, groups.values()))
    return [models[learner] for learner in learners]


def _build_tree_params(max_depth: int, max_bins: int) -> dict:
    use_cache = max_depth > MAX_UNCACHED_DEPTH
    return {
        "labelCol": LABEL_COL,
        "maxDepth": max_depth,
        "maxBins": max_bins,
        "cacheNodeIds": use_cache,
        "seed": SEED,
    }


def export_trees(
    spark: SparkSession, model: FittedTrees, features: Sequence[str] = FEATURE_COLS
) -> Classifier:
    """Convert an MLlib tree model to a `Classifier` via its saved files, the only way to read its nodes from Python.

    A model that is too large to broadcast is never collected: Spark reindexes it tree by tree into a node table.
    """
    with TemporaryHadoopDirectory(spark) as temp_dir:
        model.save(f"{temp_dir}/model")
        return _load_from_saved_nodes(
            spark.read.parquet(f"{temp_dir}/model/data"), model, features
        )


def _load_from_saved_nodes(
    saved_df: DataFrame, model: FittedTrees, features: Sequence[str]
) -> Classifier:
    """Build a classifier from MLlib's saved nodes. The result does not depend on the files behind `saved_df`."""
    spark = saved_df.sparkSession
    boosted = isinstance(model, GBTClassificationModel)
    impurity_stats = col("nodeData.impurityStats")
    weight = impurity_stats[0] if boosted else impurity_stats[0] + impurity_stats[1]
    value = zeroifnull(try_divide(impurity_stats[1], weight))
    if boosted:
        # MLlib's margin is half the log-odds.
        value = 2 * get(array_literal(model.treeWeights), "treeID") * value
    flat_df = saved_df.select(
        (col("treeID") + 1).alias("tree_no"),
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        (col("nodeData.leftChild") < 0).alias("is_leaf"),
        greatest("nodeData.split.featureIndex", lit(0)).alias("feature"),
        zeroifnull(get("nodeData.split.leftCategoriesOrThreshold", 0)).alias(
            "split_at"
        ),
        col("nodeData.rawCount").alias("n_samples"),
        value.alias("value"),
        weight.alias("weight"),
    )

    def reindex_nodes(trees: pa.Table) -> pa.Table:
        trees = trees.sort_by([("tree_no", "ascending"), ("id", "ascending")])
        id_cols = ["id", "leftChild", "rightChild"]
        heap_indices = to_heap_indices(*(trees[name].to_numpy() for name in id_cols))
        return trees.drop_columns(id_cols).add_column(
            1, "node_no", pa.array(heap_indices)
        )

    if fits_broadcast(model.totalNumNodes):
        table = reindex_nodes(flat_df.toArrow())
        arrays = {name: table[name].to_numpy() for name in table.column_names}
        return TreeEnsemble.from_arrays(spark, arrays, boosted=boosted)

    schema = (
        flat_df.drop("leftChild", "rightChild")
        .withColumnRenamed("id", "node_no")
        .schema.toNullable()
    )
    nodes_df = flat_df.groupBy("tree_no").applyInArrow(reindex_nodes, schema)
    named_df = nodes_df.withColumn(
        "feature", when(col("is_leaf"), "").otherwise(name_at(features, "feature"))
    )
    renamed_df = named_df.withColumnsRenamed(
        {"feature": "split_feature", "value": get_value_column_name(boosted)}
    )
    return load_trees(materialize(renamed_df), features, boosted)

"""Exact k-nearest-neighbour search over payments, without a full row-level cross join.

Payments are clustered into small cells around k-means centroids, and nearby cells are packed into blocks. A
first pass within each cell gives every payment an upper bound on the radius of its k nearest neighbours. Each
class is then materialized once, as tiles (serialized batches of points). A search cross joins the query tiles with
the candidate tiles, prunes comparisons using the radii and cells, and merges the top k across tiles. This shuffles
no vectors, and each task emits only the top k over all the tiles it reads, so disk usage grows linearly with the
table. Distances are Euclidean, a payment is never its own neighbour, and ties are broken by the lower id.

Three measures bound task size regardless of data skew: a block with a very large cell is split into shards,
tiles have a fixed maximum size, and only the k + 1 lowest ids of a large group of exact duplicates are
searched, since the remaining duplicates can never be neighbours. Anything collected or broadcast has a bounded
number of entries per cell, and there are at most `MAX_CELLS` cells; the cell count affects the cost but never
the result.

In high dimensions the bounds prune only some of the pairs, so runtime grows superlinearly with the table. See
`probing` for an approximate search that scales linearly.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    transform,
)

from tillwatch.functions.draws import random_uniform
from tillwatch.functions.numeric import columns_to_array
from tillwatch.operators.arrays import to_matrix
from tillwatch.operators.joins import join_sparse_lookup
from tillwatch.operators.parcels import (
    cross_join_tiles,
    serialize_by_block,
    serialize_tiles,
    choose_tile_partition_count,
    deserialize_points,
)
from tillwatch.operators.scaling import IDENTITY_SCALER, Scaler
from tillwatch.operators.voronoi import (
    MATCH_SCHEMA,
    SAMPLE_ROWS_PER_CELL,
    with_radius_bounds,
    fit_centroids,
    assign_cells,
    mark_duplicates,
    update_nearest_from_shard,
    with_radius,
)
from tillwatch.runtime import materialize, run_once
from tillwatch.schema import FEATURE_COLS, ID_COL, LABEL_COL

# The cell count is roughly the square root of the row count, subject to these limits.
MAX_CELLS = 2**14
MIN_CELL_ROWS = 256
CELLS_PER_REGION = 16

# Blocks are as large as possible while still using every core, subject to these limits.
MIN_BLOCK_ROWS = 2**11
MAX_BLOCK_ROWS = 2**15

# Subsets smaller than this fraction of all points are repartitioned before tiling.
SCATTERED_SHARE = 0.25

# Candidate partitions are coalesced so that a search runs about this many tasks per core.
TASKS_PER_CORE = 4

_POINT_SCHEMA = "id bigint, label int, vector array<double>, cell int, radii array<double>, surplus boolean, crowded boolean"


class _BlockLayout:
    """Assignment of consecutive cells to blocks of about `rows` points. An oversized cell gets its own block."""

    def __init__(self, cell_sizes: np.ndarray, parallelism: int) -> None:
        self.rows = min(
            max(int(cell_sizes.sum()) // parallelism, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
        )
        offset_buckets = (np.cumsum(cell_sizes) - cell_sizes) // self.rows
        self.of_cell = (
            np.cumsum(
                (np.diff(offset_buckets, prepend=-1) > 0) | (cell_sizes > self.rows)
            )
            - 1
        )
        self.shards = np.maximum(
            np.bincount(self.of_cell, cell_sizes).astype(int) // self.rows, 1
        )


class NeighbourIndex:
    """Index for finding up to `k` nearest neighbours per payment, with distances computed after applying `scaler`.

    The payments must have unique ids and finite features.
    """

    def __init__(
        self,
        payments: DataFrame,
        k: int,
        scaler: Scaler = IDENTITY_SCALER,
        features: Sequence[str] = FEATURE_COLS,
    ) -> None:
        sc = payments.sparkSession.sparkContext
        points = to_scaled_points(payments, scaler, features)
        self._k = k
        self._size = points.count()
        self._parallelism = sc.defaultParallelism
        if self._is_one_block:
            self._centres = sc.broadcast(np.zeros((1, len(features))))
            self._points = points.withColumns(
                {"cell": lit(0), "radii": array_repeat(lit(math.inf), k)}
            )
            return

        n_cells = min(math.isqrt(self._size), self._size // MIN_CELL_ROWS, MAX_CELLS)
        sample = _sample_vectors(
            points, n_cells * SAMPLE_ROWS_PER_CELL / self._size, len(features)
        )
        self._centres = sc.broadcast(_fit_ordered_centroids(sample, n_cells))
        self._points = materialize(self._with_radii(points, sample))
        marked_points, group_counts = self._points, _count_points_by_group(self._points)
        if any(row.crowded for row in group_counts):
            marked_points = _mark_duplicates_across_shards(self._points, k)
            group_counts = _count_points_by_group(marked_points)
        self._parts = {}
        for label, is_surplus, n_points, _ in group_counts:
            group_points = marked_points.where(
                col("label").eqNullSafe(label) & (col("surplus") == is_surplus)
            )
            self._parts[label, is_surplus] = run_once(
                partial(self._stored_tiles, group_points, n_points)
            )

    def nearest(
        self,
        k: int | None = None,
        *,
        of_class: int | None = None,
        within: DataFrame | None = None,
        among_class: int | None = None,
    ) -> DataFrame:
        """Return one row per payment and `rank_no` up to `k`, with the neighbour's id, label and distance.

        `of_class` restricts the queries to one class. `within`, a DataFrame of ids and `distance` values, restricts
        them to those ids; neighbours beyond an id's minimum distance may be omitted. `among_class` restricts the
        candidates to one class, which is much cheaper if that class is rare: the result includes at least the
        members of that class that are among the overall k nearest.
        """
        k = self._k if k is None else k
        if not 1 <= k <= self._k:
            raise ValueError(f"this index finds 1 to {self._k} neighbours")
        if within is None:
            queries = self._tiles(of_class, with_surplus=True)
        else:
            distance_limits = within.groupBy(col(ID_COL).alias("id")).agg(
                F.min("distance").alias("limit")
            )
            query_points = join_sparse_lookup(
                _filter_by_label(self._points, of_class), distance_limits, "id"
            )
            capped_points = materialize(
                query_points.withColumn(
                    "radii", transform("radii", lambda radius: least(radius, "limit"))
                )
            )
            queries = self._stored_tiles(
                capped_points.drop("limit"), capped_points.count()
            )
        return rename_match_columns(
            self._search(queries, self._tiles(among_class, with_surplus=False), k)
        )

    @property
    def _is_one_block(self) -> bool:
        """Whether the dataset is too small to benefit from partitioning into cells."""
        return self._size <= MIN_BLOCK_ROWS

    def _with_radii(self, points: DataFrame, sample: np.ndarray) -> DataFrame:
        centroids = self._centres
        k = self._k
        width = sample.shape[1]
        sample_counts = np.bincount(
            assign_cells(sample, centroids.value), minlength=len(centroids.value)
        )
        layout = _BlockLayout(
            sample_counts * self._size // len(sample), self._parallelism
        )
        cell_to_block = layout.of_cell
        shard_counts = layout.shards

        # Row order can change on a task retry, so the shard within a block must depend only on the id.
        def assign_shards(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            block_ids = cell_to_block[
                assign_cells(to_matrix(batch["vector"], width), centroids.value)
            ]
            hashed_ids = pd.util.hash_array(batch["id"].to_numpy()).astype(np.int64)
            return (
                np.arange(len(batch)),
                block_ids * shard_counts.max() + hashed_ids % shard_counts[block_ids],
            )

        def compute_shard_bounds(shard: pa.Table) -> pa.Table:
            has_complete_cells = (
                shard_counts[shard["block"][0].as_py() // shard_counts.max()] == 1
            )
            return mark_duplicates(
                with_radius_bounds(
                    deserialize_points(shard["parcel"]), centroids.value, k
                ),
                k,
                has_complete_cells,
            )

        n_partitions = max(
            choose_tile_partition_count(points.sparkSession, self._size),
            min(self._parallelism, int(shard_counts.sum())),
        )
        by_shard = (
            serialize_by_block(points, assign_shards)
            .repartition(n_partitions, "block")
            .groupBy("block")
        )
        return by_shard.applyInArrow(compute_shard_bounds, _POINT_SCHEMA)

    def _search(self, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
        centroids = self._centres

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matches_by_tile = {}
            for candidate_tile, query_tile, tile_no in (
                pair for batch in batches for pair in zip(*batch.columns, strict=True)
            ):
                query_points = with_radius(deserialize_points([query_tile]), k)
                tile_id = tile_no.as_py()
                matches_by_tile[tile_id] = update_nearest_from_shard(
                    query_points,
                    matches_by_tile.get(tile_id),
                    deserialize_points([candidate_tile]),
                    centroids.value,
                    k,
                )
            for matches in matches_by_tile.values():
                yield from matches.to_batches()

        n_candidate_partitions = math.ceil(
            TASKS_PER_CORE * self._parallelism / max(queries.rdd.getNumPartitions(), 1)
        )
        indexed_queries = queries.toDF("asked").withColumn(
            "tile_no", monotonically_increasing_id()
        )
        tile_pairs = cross_join_tiles(
            candidates.toDF("served").coalesce(n_candidate_partitions), indexed_queries
        )
        return best_matches(tile_pairs.mapInArrow(search_partition, MATCH_SCHEMA), k)

    def _tiles(self, of_class: int | None, *, with_surplus: bool) -> DataFrame:
        """Return the tiles for one class or all classes, materialized on first use and reused by later searches."""
        if self._is_one_block:
            return serialize_tiles(
                _filter_by_label(self._points, of_class).repartition(1)
            )
        tile_dfs = [
            get_tiles()
            for (label, is_surplus), get_tiles in self._parts.items()
            if of_class in (None, label) and (with_surplus or not is_surplus)
        ]
        return (
            reduce(DataFrame.union, tile_dfs)
            if tile_dfs
            else serialize_tiles(self._points.limit(0))
        )

    def _stored_tiles(self, points: DataFrame, n_points: int) -> DataFrame:
        n_partitions = choose_tile_partition_count(points.sparkSession, n_points)
        if n_points < SCATTERED_SHARE * self._size:
            points = points.repartitionByRange(
                n_partitions, "cell", "id"
            ).sortWithinPartitions("cell")
        return materialize(serialize_tiles(points.coalesce(n_partitions)))


def to_scaled_points(
    payments: DataFrame, scaler: Scaler, features: Sequence[str]
) -> DataFrame:
    """Convert payments to points with an `id`, a `label` and a scaled feature `vector`."""
    point_cols = (
        col(ID_COL).cast("bigint"),
        col(LABEL_COL).cast("int"),
        columns_to_array(features),
    )
    return scaler.apply(payments).select(*point_cols).toDF("id", "label", "vector")


def best_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each point's k nearest matches with their `rank_no`. Spark drops most other rows before the shuffle."""
    rank_no = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    return matches.withColumn("rank_no", rank_no).where(col("rank_no") <= k)


def rename_match_columns(matches: DataFrame) -> DataFrame:
    """Rename the id and label columns of ranked matches to those of the payment schema."""
    renamed_df = matches.withColumnsRenamed({"id": ID_COL, "label": LABEL_COL})
    return renamed_df.select(
        ID_COL, "rank_no", LABEL_COL, "neighbour_id", "neighbour_label", "distance"
    )


def _filter_by_label(points: DataFrame, label: int | None) -> DataFrame:
    return points if label is None else points.where(col("label") == label)


def _sample_vectors(points: DataFrame, fraction: float, width: int) -> np.ndarray:
    """Sample a fraction of the vectors, in a random order that is independent of partitioning."""
    randomized_df = points.select(
        random_uniform("centres", "id").alias("draw"), "vector"
    )
    return to_matrix(
        randomized_df.where(col("draw") < fraction).toArrow().sort_by("draw")["vector"],
        width,
    )


def _fit_ordered_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids and sort them by region, so that nearby cells tend to share a block."""
    centroids = fit_centroids(sample, count)
    shuffled = np.random.default_rng(0).permutation(centroids)
    region_centroids = fit_centroids(
        shuffled, math.ceil(len(centroids) / CELLS_PER_REGION)
    )
    return centroids[
        np.argsort(assign_cells(centroids, region_centroids), kind="stable")
    ]


def _count_points_by_group(points: DataFrame) -> list[Row]:
    """Count all points and `crowded` points, grouped by `label` and `surplus`."""
    counts = F.count("*").alias("points"), count_if("crowded").alias("crowded")
    return points.groupBy("label", "surplus").agg(*counts).collect()


def _mark_duplicates_across_shards(points: DataFrame, k: int) -> DataFrame:
    """Set `surplus` for duplicate groups that span shards. Only a group's k + 1 remaining rows per shard are shuffled."""
    duplicate_rank = row_number().over(
        Window.partitionBy("vector", "label").orderBy("id")
    )
    surplus_ids = (
        points.where("crowded")
        .select("id", (duplicate_rank > k + 1).alias("later"))
        .where("later")
    )
    marked_points = join_sparse_lookup(points, surplus_ids, "id", "left")
    return marked_points.withColumn("surplus", coalesce("later", "surplus")).drop(
        "later"
    )

"""Approximate maximum inner product search using multi-probe p-stable locality-sensitive hashing (LSH).

An extra coordinate gives all rows the same norm, so the nearest row by Euclidean distance is the one with the
largest inner product. Rows are sharded by id, so duplicate vectors cause no skew. Each block of queries is paired
with each shard to form a tile. A task probes the shard's hash tables, merges the candidates from all tables and
ranks them by exact inner product, emitting only the top k per query.

Bucket width and probe count are tuned on the data: exact neighbours are computed for a bounded sample of queries,
and the setting that reaches the target recall with the fewest candidates is selected.

Vectors that are null, zero or contain a null or non-finite component are dropped, as are rows with a null id.
Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from tillwatch.functions.draws import SEED, random_int_below, random_uniform
from tillwatch.llm.multiprobe import BucketIndex, HashTables
from tillwatch.llm.sampling import bounded_sample
from tillwatch.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

N_TABLES = 24
N_HASHES = 10
TARGET_RECALL = 0.96
TUNING_QUERIES = 64
# Candidate bucket widths for points on the unit sphere.
BUCKET_WIDTHS = (0.25, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0, 8.0)

# Shards are replicated per query block and vice versa, so make both as large as memory and parallelism allow.
MAX_TILE_SIDE_BYTES = 2**26
MIN_SHARD_ROWS = 8192
SHARDS_PER_CORE = 2

QUERIES_PER_CHUNK = 32
ROWS_PER_CHUNK = 1024

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class UnitSphereTransform:
    """Maps rows and queries onto the unit sphere with one extra dimension."""

    dimension: int
    longest: float

    def matrix(self, vectors: pa.ChunkedArray) -> np.ndarray:
        """Return the original vectors as a zero-padded float64 matrix, one vector per row."""
        list_array = vectors.combine_chunks()
        matrix = np.zeros((len(list_array), self.dimension))
        matrix[
            np.arange(self.dimension) < list_array.value_lengths().to_numpy()[:, None]
        ] = list_array.flatten().to_numpy()
        return matrix

    def of_rows(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def of_queries(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return np.column_stack(
            [
                scaled / np.linalg.norm(scaled, axis=1, keepdims=True),
                np.zeros(len(matrix)),
            ]
        )


@dataclass(frozen=True)
class ProbePlan:
    """Hash tables and probes per query, with the recall and fraction of rows ranked as measured during tuning."""

    tables: HashTables
    n_probes: int
    recall: float
    ranked_share: float


class VectorSearch:
    """Searches a table of rows for each query. Both tables need an integer `key` column and an array `vector` column.

    `shard_rows` and `block_queries` override `compute_tile_shape`. They affect performance but not results.
    """

    def __init__(
        self,
        rows: DataFrame,
        queries: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        shard_rows: int | None = None,
        block_queries: int | None = None,
    ) -> None:
        self._rows, self._queries = (
            materialize(_select_valid_vectors(df, key, vector))
            for df in (rows, queries)
        )
        norm = aggregate(
            "vector", lit(0.0), lambda acc, component: hypot(acc, component)
        )
        stats_exprs = (
            count("*"),
            coalesce(F.max(size("vector")), lit(1)),
            coalesce(F.max(norm), lit(1.0)),
        )
        n_rows, row_dimension, max_norm = self._rows.agg(*stats_exprs).first()
        self._n_queries, query_dimension, _ = self._queries.agg(*stats_exprs).first()
        self._sphere = UnitSphereTransform(
            max(row_dimension, query_dimension), max_norm
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        default_shard_rows, default_block_queries = compute_tile_shape(
            n_rows, self._sphere.dimension, n_cores
        )
        self._n_shards = max(math.ceil(n_rows / (shard_rows or default_shard_rows)), 1)
        self._block_queries = block_queries or default_block_queries

    def nearest(self, k: int, plan: ProbePlan | None = None) -> DataFrame:
        """Return the approximate top `k` rows per query: `query_id`, 1-based `rank`, `vec_id` and the exact `score`.

        A query never matches the row with its own id, and ties are broken by the smaller id. A query with fewer
        than `k` candidates falls back to exact search, so it gets fewer results only if no more rows exist.
        """
        matches_df = materialize(
            self._best(self._queries, self._n_queries, k, plan or self.tune(k))
        )
        complete_ids_df = matches_df.filter(col("rank") == k).select(
            col("query_id").alias("id")
        )
        fallback_queries_df = materialize(
            self._queries.join(complete_ids_df, "id", "left_anti")
        )
        if not (n_fallback := fallback_queries_df.count()):
            return matches_df
        complete_matches_df = matches_df.join(
            complete_ids_df.withColumnRenamed("id", "query_id"), "query_id", "left_semi"
        )
        return complete_matches_df.unionByName(
            self._best(fallback_queries_df, n_fallback, k, None)
        )

    def exact(self, k: int) -> DataFrame:
        """Return the exact top `k` rows per query using blocked brute-force search, for measuring recall."""
        return self._best(self._queries, self._n_queries, k, None)

    def tune(
        self,
        k: int,
        target_recall: float = TARGET_RECALL,
        n_queries: int = TUNING_QUERIES,
    ) -> ProbePlan:
        """Return the cheapest plan that reaches `target_recall` on a sample of at most `n_queries` queries."""
        sample_df = materialize(
            bounded_sample(self._queries, random_uniform("tuning", "id"), n_queries)
        )
        ground_truth = self._best(sample_df, n_queries, k, None).groupBy(
            col("query_id").alias("id")
        )
        labelled_df = sample_df.join(
            ground_truth.agg(collect_list("vec_id").alias("neighbours")), "id"
        )

        transform = self._sphere
        tables = HashTables.draw(
            transform.dimension + 1, N_TABLES, N_HASHES, math.inf, SEED
        )
        probe_hits_df = self._per_tile(
            labelled_df,
            n_queries,
            lambda queries, rows: _count_probe_hits(queries, rows, transform, tables),
            "width double, probe bigint, neighbours bigint, rows bigint",
        )
        counts = np.zeros((len(BUCKET_WIDTHS), tables.max_probes + 1, 2))
        for width, probe, *hit_counts in (
            probe_hits_df.groupBy("width", "probe").sum("neighbours", "rows").collect()
        ):
            counts[BUCKET_WIDTHS.index(width), probe] = hit_counts

        # Infinitely wide buckets contain every row, so this fallback plan always reaches the target.
        plans = [ProbePlan(tables, 1, 1.0, 1.0)]
        for width, cumulative_hits in zip(
            BUCKET_WIDTHS, counts.cumsum(axis=1), strict=True
        ):
            recall, ranked_fraction = (
                cumulative_hits[:-1] / np.maximum(cumulative_hits[-1], 1)
            ).T
            if recall[-1] >= target_recall:
                probe_idx = int(np.searchsorted(recall, target_recall))
                plans.append(
                    ProbePlan(
                        replace(tables, width=width),
                        probe_idx + 1,
                        recall[probe_idx],
                        ranked_fraction[probe_idx],
                    )
                )
        return min(plans, key=lambda plan: plan.ranked_share)

    def _best(
        self, queries: DataFrame, n_queries: int, k: int, plan: ProbePlan | None
    ) -> DataFrame:
        transform = self._sphere
        matches_df = self._per_tile(
            queries,
            n_queries,
            lambda block, rows: _search_tile(block, rows, transform, k, plan),
            _MATCH_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _per_tile(
        self,
        queries: DataFrame,
        n_queries: int,
        tile_func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `tile_func` to every pair of query block and row shard."""
        n_blocks = max(math.ceil(n_queries / self._block_queries), 1)

        def assign_tiles(
            df: DataFrame,
            split_col: str,
            n_splits: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            assigned_df = df.withColumn(
                split_col, random_int_below(n_splits, split_col, "id").cast("int")
            )
            replicated_df = assigned_df.withColumn(
                replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            # Tiles are small but compute-heavy, so repartition explicitly to stop AQE coalescing them into few tasks.
            return replicated_df.repartition(
                2 * n_splits * n_replicas, "block", "shard"
            )

        blocks = assign_tiles(
            queries, "block", n_blocks, "shard", self._n_shards
        ).groupBy("block", "shard")
        shards = assign_tiles(
            self._rows, "shard", self._n_shards, "block", n_blocks
        ).groupBy("block", "shard")
        return blocks.cogroup(shards).applyInArrow(tile_func, schema)


def compute_tile_shape(n_rows: int, dimension: int, n_cores: int) -> tuple[int, int]:
    """Return rows per shard and queries per block, each limited to `MAX_TILE_SIDE_BYTES` including hash keys."""
    max_vectors = max(MAX_TILE_SIDE_BYTES // (8 * (dimension + 2 * N_TABLES)), 1)
    return (
        min(max(n_rows // (SHARDS_PER_CORE * n_cores), MIN_SHARD_ROWS), max_vectors),
        max_vectors,
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in `approx_df`, or None if `exact_df` is empty."""
    hits_df = approx_df.select("query_id", "vec_id", lit(1).alias("hit"))
    return (
        exact_df.join(hits_df, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("hit")))
        .first()[0]
    )


def _select_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = rows.select(
        col(key).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    valid_df = vectors_df.filter(
        col("id").isNotNull()
        & is_finite
        & exists("vector", lambda component: component != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _build_bucket_index(tables: HashTables, points: np.ndarray) -> BucketIndex:
    chunks = np.array_split(points, math.ceil(len(points) / ROWS_PER_CHUNK))
    return BucketIndex(np.concatenate([tables.buckets(chunk) for chunk in chunks]))


def _iter_probe_lists(
    tables: HashTables, points: np.ndarray, n_probes: int
) -> Iterator[np.ndarray]:
    for start in range(0, len(points), QUERIES_PER_CHUNK):
        yield from tables.probes(points[start : start + QUERIES_PER_CHUNK], n_probes)


def _search_tile(
    queries: pa.Table,
    rows: pa.Table,
    transform: UnitSphereTransform,
    k: int,
    plan: ProbePlan | None,
) -> pa.Table:
    """Return the top `k` rows of one shard for each query in one block. Without a plan, all rows are candidates."""
    query_ids = [np.empty(0, np.int64)]
    vec_ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(queries) and len(rows):
        row_ids = rows["id"].to_numpy()
        row_matrix = transform.matrix(rows["vector"])
        query_matrix = transform.matrix(queries["vector"])
        candidate_lists = [np.arange(len(rows))] * len(queries)
        if plan:
            index = _build_bucket_index(plan.tables, transform.of_rows(row_matrix))
            probe_lists = _iter_probe_lists(
                plan.tables, transform.of_queries(query_matrix), plan.n_probes
            )
            candidate_lists = map(index.candidates, probe_lists)

        for query_id, query, candidates in zip(
            queries["id"].to_pylist(), query_matrix, candidate_lists
        ):
            candidates = candidates[row_ids[candidates] != query_id]
            products = _compute_inner_products(row_matrix, candidates, query)
            if len(candidates) > k:
                top_k_mask = products >= np.partition(products, -k)[-k]
                candidates = candidates[top_k_mask]
                products = products[top_k_mask]
            top_k_indices = np.lexsort((row_ids[candidates], -products))[:k]
            query_ids.append(np.full(len(top_k_indices), query_id))
            vec_ids.append(row_ids[candidates[top_k_indices]])
            scores.append(products[top_k_indices])
    return pa.table(
        [np.concatenate(arrays) for arrays in (query_ids, vec_ids, scores)],
        names=["query_id", "vec_id", "score"],
    )


def _compute_inner_products(
    matrix: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, unlike matmul, so that identical vectors tie exactly."""
    chunks = (
        rows[start : start + ROWS_PER_CHUNK]
        for start in range(0, max(len(rows), 1), ROWS_PER_CHUNK)
    )
    return np.concatenate(
        [np.einsum("ij,j->i", matrix.take(chunk, axis=0), query) for chunk in chunks]
    )


def _count_probe_hits(
    queries: pa.Table,
    rows: pa.Table,
    transform: UnitSphereTransform,
    tables: HashTables,
) -> pa.Table:
    """Count the true neighbours and total rows first retrieved by each probe, for each bucket width."""
    counts = np.zeros((2, len(BUCKET_WIDTHS), tables.max_probes + 1), np.int64)
    if len(queries) and len(rows):
        row_points = transform.of_rows(transform.matrix(rows["vector"]))
        query_points = transform.of_queries(transform.matrix(queries["vector"]))
        neighbour_masks = [
            np.isin(rows["id"].to_numpy(), neighbours)
            for neighbours in queries["neighbours"].to_pylist()
        ]
        for width_idx, width in enumerate(BUCKET_WIDTHS):
            trial_tables = replace(tables, width=width)
            index = _build_bucket_index(trial_tables, row_points)
            for probes, is_neighbour in zip(
                _iter_probe_lists(trial_tables, query_points, trial_tables.max_probes),
                neighbour_masks,
            ):
                first_probes = index.first_visits(probes)
                counts[0, width_idx] += np.bincount(
                    first_probes[is_neighbour], minlength=counts.shape[2]
                )
                counts[1, width_idx] += np.bincount(
                    first_probes, minlength=counts.shape[2]
                )
    width_indices, probes = np.nonzero(counts[1])
    columns = [
        np.array(BUCKET_WIDTHS)[width_indices],
        probes,
        *counts[:, width_indices, probes],
    ]
    return pa.table(columns, names=["width", "probe", "neighbours", "rows"])

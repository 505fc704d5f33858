"""Tests for multi-probe LSH, compared against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tillwatch.llm.multiprobe import HashTables, generate_probe_sequence
from tillwatch.llm.vector_search import (
    MAX_TILE_SIDE_BYTES,
    ProbePlan,
    VectorSearch,
    compute_recall,
    compute_tile_shape,
)
from tillwatch.runtime import records_to_df


def make_embeddings_df(spark, rows):
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return with_conflicting_columns(
        records_to_df(spark, records, "vec_id long, embedding array<double>")
    )


def make_vector_search(spark, vectors, **tile_sizes):
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    return VectorSearch(df, df.filter("vec_id % 20 = 0"), **tile_sizes)


def brute_force_top_k(vectors, k):
    """Return (query_id, vec_id) pairs for each query's top k matches by inner product, in rank order."""
    pairs = []
    for query_id in range(0, len(vectors), 20):
        ranked = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        pairs += [(query_id, int(vec_id)) for vec_id in ranked[ranked != query_id][:k]]
    return pairs


def to_id_pairs(rows):
    return [(row.query_id, row.vec_id) for row in sorted(rows)]


def test_perturbations_start_at_nearest_boundaries_and_never_cross_both_slot_boundaries():
    perturbations = generate_probe_sequence(3, 1000)
    assert [np.flatnonzero(row).tolist() for row in perturbations[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert (
        len(np.unique(perturbations, axis=0)) == 3**3
        and not (perturbations & perturbations[:, ::-1]).any()
    )


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    tables = HashTables.draw(16, 4, 8, 4.0, seed=0)
    points = rng.normal(size=(2000, 16))
    probes = tables.probes(points, 256)
    assert (np.sort(probes[:, :4]) == np.sort(tables.buckets(points))).all()
    neighbour_buckets = tables.buckets(
        points + rng.normal(scale=0.25, size=points.shape)
    )
    hits = (
        (probes[:, :, None] == neighbour_buckets[:, None])
        .sum(axis=(0, 2))
        .reshape(4, -1)
        .sum(axis=1)
    )
    assert (np.diff(hits) < 0).all()


@pytest.mark.parametrize(("cluster_spread", "most_ranked"), [(0, 0.9), (3, 0.25)])
def test_reaches_target_recall_on_vectors_with_different_norms(
    spark, cluster_spread, most_ranked
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)) + rng.choice(
        rng.normal(scale=cluster_spread, size=(60, 32)), 3000
    )
    vectors *= rng.uniform(0.8, 1.2, (3000, 1))
    search = make_vector_search(spark, vectors, shard_rows=1600, block_queries=80)
    plan = search.tune(10)
    result_df = search.nearest(10, plan)
    rows = result_df.collect()

    ground_truth = brute_force_top_k(vectors, 10)
    recall = len(set(to_id_pairs(rows)) & set(ground_truth)) / len(ground_truth)
    assert (
        recall >= 0.9
        and plan.ranked_share < most_ranked
        and len(rows) == len(ground_truth)
    )
    assert compute_recall(result_df, search.exact(10)) == pytest.approx(recall)
    assert [row.score for row in rows] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    )


def test_tile_size_grows_with_row_count_up_to_memory_limit():
    shard_rows = [
        compute_tile_shape(n_rows, 64, n_cores=8)[0]
        for n_rows in (0, 320_000, 10**7, 10**10)
    ]
    assert shard_rows[0] < shard_rows[1] < shard_rows[2] == shard_rows[3]
    for dimension in (1, 64, 4096, 10**6):
        assert (
            0
            < 8 * dimension * max(compute_tile_shape(10**10, dimension, n_cores=8))
            <= MAX_TILE_SIDE_BYTES
        )


def test_results_are_independent_of_tile_shape(spark):
    vectors = np.random.default_rng(1).normal(size=(2200, 9))
    plan = ProbePlan(
        HashTables.draw(10, 2, 6, 2.0, seed=0), n_probes=4, recall=0, ranked_share=0
    )
    untiled, tiled = (
        make_vector_search(spark, vectors, **tile_sizes)
        for tile_sizes in ({}, {"shard_rows": 1200, "block_queries": 60})
    )
    assert sorted(untiled.nearest(5, plan).collect()) == sorted(
        tiled.nearest(5, plan).collect()
    )


def test_breaks_ties_by_id_and_falls_back_to_exact_search_with_too_few_candidates(
    spark,
):
    vectors = np.random.default_rng(0).normal(size=(600, 9))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    narrow_plan = ProbePlan(
        HashTables.draw(10, 2, 10, 0.01, seed=0), n_probes=2, recall=0, ranked_share=0
    )
    assert to_id_pairs(
        make_vector_search(spark, vectors, shard_rows=300)
        .nearest(5, narrow_plan)
        .collect()
    ) == (brute_force_top_k(vectors, 5))


def test_ignores_invalid_vectors_and_returns_all_matches_when_fewer_than_k(spark):
    invalid_rows = [
        (20, None),
        (40, []),
        (60, [0.0, -0.0]),
        (80, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [math.inf, 1.0]),
    ]
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0]), (1, [-1.0]), (2, [3.0, 1.0, 9.0])]
    df = make_embeddings_df(spark, [*valid_rows, (None, [9.0]), *invalid_rows])
    actual = VectorSearch(df, df.filter("vec_id % 20 = 0")).nearest(20).collect()
    assert sorted(actual) == [(0, 1, 2, 5.0), (0, 2, 1, -1.0)]


def test_empty_input_returns_no_rows(spark):
    assert make_vector_search(spark, np.empty((0, 4))).nearest(20).collect() == []

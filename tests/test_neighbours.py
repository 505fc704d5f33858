"""Tests that compare the nearest-neighbour index with brute-force search."""

import numpy as np
import pytest

from tests.support import (
    FEATURE_LIST,
    to_sorted_pandas,
    make_payments,
    brute_force_knn,
    to_spark,
    z_scores,
)
from tillwatch.operators import neighbours, parcels, voronoi
from tillwatch.operators.neighbours import NeighbourIndex


@pytest.fixture
def small_blocks(monkeypatch, many_partitions):
    """Lower the size limits so a few thousand rows span many cells, blocks and search rounds, as billions would."""
    monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 8)
    monkeypatch.setattr(neighbours, "MIN_BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(parcels, "PARCEL_ROWS", 40)
    monkeypatch.setattr(voronoi, "GROUP_ROWS", 60)


def clustered(payments):
    return z_scores(payments)


def one_third_copies(payments):
    points = z_scores(payments)
    points[::3] = points[0]
    points[1:40:3] = points[1]
    points[2] = 1e4
    return points


def tied_on_a_grid(payments):
    points = np.zeros((len(payments), len(FEATURE_LIST)))
    points[:, :3] = np.random.default_rng(5).integers(0, 14, (len(payments), 3)) + 1000
    return points


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("arrange", [clustered, one_third_copies, tied_on_a_grid])
def test_exact_search_matches_brute_force(spark, arrange):
    payments = make_payments(2300, 100)
    payments[FEATURE_LIST] = points = arrange(payments)
    actual = to_sorted_pandas(
        NeighbourIndex(to_spark(spark, payments), 3).nearest(), "txn_id", "rank_no"
    )
    indices, distances = brute_force_knn(points, 3)
    assert (
        actual.neighbour_id.tolist()
        == payments.txn_id.to_numpy()[indices].ravel().tolist()
    )
    assert actual.distance.tolist() == distances.ravel().tolist()


@pytest.mark.usefixtures("small_blocks")
def test_index_supports_smaller_k_and_distance_limits(spark):
    payments = make_payments(900, 100)
    payments[FEATURE_LIST] = points = one_third_copies(payments)
    index = NeighbourIndex(to_spark(spark, payments), 5)
    indices, distances = brute_force_knn(points, 2)
    expected = payments.txn_id.to_numpy()[indices]
    assert (
        to_sorted_pandas(index.nearest(2), "txn_id", "rank_no").neighbour_id.tolist()
        == expected.ravel().tolist()
    )

    limits_df = to_spark(
        spark, payments[["txn_id"]].assign(distance=distances[:, -1])[::7]
    )
    actual = to_sorted_pandas(index.nearest(2, within=limits_df), "txn_id", "rank_no")
    assert actual.neighbour_id.tolist() == expected[::7].ravel().tolist()
    with pytest.raises(ValueError, match="1 to 5"):
        index.nearest(6)

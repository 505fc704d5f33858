"""Scalability tests for exact searches with many tiles or lookups too large to broadcast, using synthetic payments."""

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
from tillwatch.operators import neighbours, parcels, resampling


@pytest.fixture
def payments(monkeypatch):
    """Return payments with overlapping classes, with size limits lowered so the index spans about a dozen tiles."""
    for name, value in {"MIN_CELL_ROWS": 8, "MIN_BLOCK_ROWS": 100}.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(parcels, "TILE_ROWS", 40)
    pdf = make_payments(300, 60, separation=0.3)
    pdf[FEATURE_LIST] = z_scores(pdf)
    return pdf


@pytest.fixture
def unmerged(monkeypatch):
    """Capture the candidate matches that each search shuffles when there are far more tiles than cores."""
    captured = []
    original_best_matches = neighbours.best_matches

    def best_matches_spy(matches, k):
        captured.append(matches)
        return original_best_matches(matches, k)

    monkeypatch.setattr(neighbours, "best_matches", best_matches_spy)
    monkeypatch.setattr(neighbours, "TASKS_PER_CORE", 0.001, raising=False)
    return captured


def test_shuffled_matches_per_fraud_do_not_grow_with_tile_count(
    spark, payments, unmerged
):
    neighbours_df = neighbours.NeighbourIndex(to_spark(spark, payments), 5).nearest(
        of_class=1
    )
    nearest = brute_force_knn(payments[FEATURE_LIST].to_numpy(), 5)[0][
        payments.class_label == 1
    ]
    expected = payments.txn_id.to_numpy()[nearest]
    assert (
        to_sorted_pandas(neighbours_df, "txn_id", "rank_no").neighbour_id.tolist()
        == expected.ravel().tolist()
    )
    assert unmerged[0].count() == 5 * 60


def has_broadcast_prefilter(df, capsys):
    """Return whether the plan prefilters rows with a broadcast semi-join for a sort-merge join."""
    df.explain()
    plan = capsys.readouterr().out
    return "SortMergeJoin" in plan and "LeftSemi, BuildRight" in plan


def test_enn_shuffles_only_candidates_when_too_large_to_broadcast(
    spark, payments, monkeypatch, hidden_plans, capsys
):
    for name, value in {"FEW_ROWS": 1, "SIEVE_WORDS": 4}.items():
        monkeypatch.setattr(f"tillwatch.operators.joins.{name}", value)
    marked_df = resampling.mark_disputed(to_spark(spark, payments))
    labels = payments.class_label.to_numpy()
    nearest = brute_force_knn(payments[FEATURE_LIST].to_numpy(), 3)[0]
    assert (
        to_sorted_pandas(marked_df, "txn_id").kept.tolist()
        == ((labels == 1) | ~labels[nearest].any(axis=1)).tolist()
    )
    [candidates_df] = (
        df for df in hidden_plans if {"vector", "limit"} <= set(df.columns)
    )
    assert has_broadcast_prefilter(candidates_df, capsys) and has_broadcast_prefilter(
        marked_df, capsys
    )


def brute_force_links(pdf):
    """Return the txn_id of each row's Tomek link partner, or -1 if it has none."""
    labels = pdf.class_label.to_numpy()
    nearest = brute_force_knn(pdf[FEATURE_LIST].to_numpy(), 1)[0][:, 0]
    is_linked = (nearest[nearest] == np.arange(len(pdf))) & (labels[nearest] != labels)
    return np.where(is_linked, pdf.txn_id.to_numpy()[nearest], -1)


def test_tomek_shuffles_only_linked_rows_when_too_large_to_broadcast(
    spark, payments, monkeypatch, capsys
):
    for name, value in {"FEW_ROWS": 1, "SIEVE_WORDS": 4}.items():
        monkeypatch.setattr(f"tillwatch.operators.joins.{name}", value)
    marked_df = resampling.mark_tomek_links(to_spark(spark, payments))
    assert (
        to_sorted_pandas(marked_df, "txn_id").linked_id.fillna(-1).tolist()
        == brute_force_links(payments).tolist()
    )
    assert has_broadcast_prefilter(marked_df, capsys)


def test_synthetic_fraud_has_one_tomek_candidate_regardless_of_tile_count(
    spark, payments, unmerged
):
    balanced_df = resampling.smote(to_spark(spark, payments))
    marked = to_sorted_pandas(
        resampling.mark_tomek_links(balanced_df, drop_frauds=True), "txn_id"
    )
    assert marked.kept.tolist() == (brute_force_links(marked) < 0).tolist()
    candidates = to_sorted_pandas(unmerged[1], "id")
    assert len(candidates) and candidates.id.is_unique


@pytest.mark.parametrize("apart", [0.0, 1e-6], ids=["copies", "near_copies"])
def test_small_duplicate_groups_do_not_trigger_extra_shuffle(
    spark, hidden_plans, capsys, apart
):
    payments = make_payments(1050, 1050)
    points = np.tile(z_scores(payments)[:210], (10, 1))
    payments[FEATURE_LIST] = points = points + apart * np.random.default_rng(0).normal(
        size=points.shape
    )
    actual = to_sorted_pandas(
        neighbours.NeighbourIndex(to_spark(spark, payments), 1).nearest(), "txn_id"
    )
    expected = payments.txn_id.to_numpy()[brute_force_knn(points, 1)[0]]
    assert actual.neighbour_id.tolist() == expected.ravel().tolist()
    for df in hidden_plans:
        df.explain()
    assert "Window" not in capsys.readouterr().out


@pytest.mark.parametrize("few_rows", [1, 1000], ids=["sieved", "broadcast"])
def test_searches_only_lowest_ids_of_duplicates_across_shards(
    spark, payments, monkeypatch, few_rows
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 50)
    monkeypatch.setattr("tillwatch.operators.joins.FEW_ROWS", few_rows)
    is_duplicate = payments.index % 4 > 0
    payments.loc[is_duplicate, FEATURE_LIST] = 0.5
    tiles = neighbours.NeighbourIndex(to_spark(spark, payments), 2)._tiles(
        None, with_surplus=False
    )
    expected = [
        *payments.txn_id[~is_duplicate],
        *payments[is_duplicate].groupby("class_label").txn_id.nsmallest(3),
    ]
    assert sorted(
        parcels.deserialize_points(tiles.toArrow()["tile"])["id"].to_pylist()
    ) == sorted(expected)

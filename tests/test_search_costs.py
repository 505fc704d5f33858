"""Tests for the shuffle and storage costs of nearest-neighbour searches, using synthetic payments."""

from tests.support import (
    FEATURE_LIST,
    to_sorted_pandas,
    make_payments,
    brute_force_knn,
    to_spark,
    z_scores,
)
from tillwatch.operators import neighbours, parcels, resampling


def count_vector_batch_shuffles(dfs, capsys):
    """Count the DataFrames whose physical plans shuffle vector batches by block."""
    plans = []
    for df in dfs:
        df.explain()
        plans.append(capsys.readouterr().out)
    return sum("hashpartitioning(block" in plan for plan in plans)


def test_exact_search_over_many_tiles_shuffles_vectors_once(
    spark, monkeypatch, hidden_plans, capsys
):
    for name, value in {"MIN_CELL_ROWS": 8, "MIN_BLOCK_ROWS": 100}.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(parcels, "TILE_ROWS", 250)
    payments = make_payments(900, 60)
    payments[FEATURE_LIST] = points = z_scores(payments)
    neighbours_df = neighbours.NeighbourIndex(to_spark(spark, payments), 3).nearest()
    assert count_vector_batch_shuffles([*hidden_plans, neighbours_df], capsys) == 1
    expected = payments.txn_id.to_numpy()[brute_force_knn(points, 3)[0]]
    assert (
        to_sorted_pandas(neighbours_df, "txn_id", "rank_no").neighbour_id.tolist()
        == expected.ravel().tolist()
    )


def test_enn_search_does_not_shuffle_vectors(spark, hidden_plans, capsys):
    payments = to_spark(spark, make_payments(50, 10))
    resampling.mark_disputed(payments)
    assert hidden_plans and count_vector_batch_shuffles(hidden_plans, capsys) == 0


def test_adasyn_search_does_not_shuffle_vectors(spark, hidden_plans, capsys):
    payments = to_spark(spark, make_payments(50, 10))
    resampling.adasyn(payments)
    assert hidden_plans and count_vector_batch_shuffles(hidden_plans, capsys) == 0


def test_tomek_search_does_not_shuffle_vectors(spark, hidden_plans, capsys):
    payments = to_spark(spark, make_payments(50, 10))
    resampling.mark_tomek_links(payments)
    assert hidden_plans and count_vector_batch_shuffles(hidden_plans, capsys) == 0


def test_tomek_search_on_balanced_classes_does_not_shuffle_vectors(
    spark, hidden_plans, capsys
):
    payments = to_spark(spark, make_payments(30, 30))
    resampling.mark_tomek_links(payments, drop_frauds=True)
    assert hidden_plans and count_vector_batch_shuffles(hidden_plans, capsys) == 0

"""Tests for oversampling (SMOTE, ADASYN) and class boundary cleaning (Tomek links, edited nearest neighbours)."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    FEATURE_LIST,
    to_sorted_pandas,
    make_payments,
    brute_force_knn,
    make_collinear_payments,
    to_arrow,
    to_spark,
    read_valid_history,
    write_table,
)
from tillwatch.errors import ClassSizeError
from tillwatch.operators import resampling


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a history with overlapping classes, duplicates within and across classes, and a few invalid rows."""
    payments = make_payments(2500, 150, separation=1.0)
    payments.loc[100:130, FEATURE_LIST] = payments.loc[100, FEATURE_LIST].to_numpy()
    payments.loc[:2, "v3"] = np.nan
    payments.loc[3, "class_label"] = 2
    path = tmp_path_factory.mktemp("overlapping")
    write_table(path, "card_txns", to_arrow(payments))
    return str(path)


@pytest.fixture(scope="module")
def history(folder) -> pd.DataFrame:
    return read_valid_history(folder)


def assert_on_segments(synthetic, parent_ids, original, points):
    """Assert that each synthetic row is interpolated by `gap` between a fraud and one of its 5 nearest in `points`."""
    is_fraud = (original.class_label == 1).to_numpy()
    frauds = original[is_fraud].set_index("txn_id")[FEATURE_LIST]
    neighbour_ids = frauds.index.to_numpy()[brute_force_knn(points[is_fraud], 5)[0]]
    is_selected = (
        neighbour_ids[frauds.index.get_indexer(parent_ids)]
        == synthetic.neighbour_id.to_numpy()[:, None]
    )
    assert is_selected.any(axis=1).all() and (is_selected.mean(axis=0) > 0.12).all()
    assert (
        synthetic.gap.between(0, 1, inclusive="left").all()
        and abs(synthetic.gap.mean() - 0.5) < 0.05
    )
    if "v1" in synthetic:
        np.testing.assert_allclose(
            synthetic[FEATURE_LIST],
            interpolate(synthetic, parent_ids, original),
            atol=1e-9,
        )


def interpolate(synthetic, parent_ids, original):
    features = original.set_index("txn_id")[FEATURE_LIST]
    start, end = (
        features.loc[ids].to_numpy() for ids in (parent_ids, synthetic.neighbour_id)
    )
    return start + synthetic.gap.to_numpy()[:, None] * (end - start)


def find_tomek_partners(points, labels):
    """Return the index of each row's Tomek link partner, or -1 if it has none."""
    nearest = brute_force_knn(points, 1)[0][:, 0]
    return np.where(
        (nearest[nearest] == np.arange(len(labels))) & (labels[nearest] != labels),
        nearest,
        -1,
    )


def agrees_with_neighbours(points, labels):
    return (labels[brute_force_knn(points, 3)[0]] == labels[:, None]).all(axis=1)


def test_smote_is_independent_of_input_order(spark):
    payments = make_payments(90, 12)
    forward_df, reversed_df = (
        resampling.smote(to_spark(spark, pdf)) for pdf in (payments, payments[::-1])
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(forward_df, "txn_id"), to_sorted_pandas(reversed_df, "txn_id")
    )


def test_smote_adds_no_rows_when_fraud_is_majority_class(spark):
    assert resampling.smote(to_spark(spark, make_payments(4, 7))).count() == 11


def test_smote_requires_at_least_six_frauds(spark):
    with pytest.raises(ClassSizeError):
        resampling.smote(to_spark(spark, make_payments(50, 5)))


def test_adasyn_requires_fraud_with_normal_neighbour(spark):
    separated_df = make_collinear_payments(
        spark, [*range(6), *range(100, 110)], [1] * 6 + [0] * 10
    )
    with pytest.raises(ClassSizeError):
        resampling.adasyn(separated_df)


def test_tomek_link_drops_only_normal_payment(spark):
    marked = to_sorted_pandas(
        resampling.mark_tomek_links(
            make_collinear_payments(spark, [0, 1, 5, 5.1], [0, 0, 0, 1])
        ),
        "txn_id",
    )
    assert marked.kept.tolist() == [True, True, False, True]


def test_single_class_input_retains_all_rows(spark):
    payments = make_collinear_payments(spark, [0, 1, 5], [0, 0, 0])
    for mark_fn in (resampling.mark_tomek_links, resampling.mark_disputed):
        assert resampling.select_retained_rows(mark_fn(payments)).count() == 3

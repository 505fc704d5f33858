"""Tests that splits, folds and samples are exactly sized, uniform and independent of row order and partitioning."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.support import to_sorted_pandas, read_table
from tillwatch.errors import ClassSizeError
from tillwatch.operators.splitting import (
    SPLIT_64_16_20,
    SPLIT_60_20_20,
    TRAIN_TEST_SPLIT,
    fold_by_class,
    compute_holdout_sizes,
    split_by_class,
    summarize_splits,
    undersample,
)
from tillwatch.queries.preparation import (
    sample_drift_reference,
    assign_stratified_folds,
    stratified_split,
)


def make_labels_df(spark, normals, frauds):
    return spark.range(normals + frauds).selectExpr(
        "id AS txn_id", f"int(id < {frauds}) AS class_label"
    )


@pytest.mark.parametrize(
    ("normals", "frauds", "shares", "expected"),
    [
        (990, 10, TRAIN_TEST_SPLIT, {0: [198], 1: [2]}),
        (990, 10, SPLIT_60_20_20, {0: [198, 198], 1: [2, 2]}),
        (975, 25, SPLIT_64_16_20, {0: [195, 156], 1: [5, 4]}),
        (2, 2, TRAIN_TEST_SPLIT, {0: [0], 1: [1]}),
        (0, 0, SPLIT_60_20_20, {0: [0, 0], 1: [0, 0]}),
    ],
)
def test_compute_holdout_sizes(normals, frauds, shares, expected):
    assert compute_holdout_sizes(normals, frauds, shares) == expected


def test_split_is_exact_uniform_and_independent_of_partitioning(spark):
    payments = make_labels_df(spark, 49_501, 502)
    split = to_sorted_pandas(split_by_class(payments, SPLIT_60_20_20), "txn_id")
    assert split.groupby("split_name").class_label.agg(["size", "sum"]).T.to_dict(
        "list"
    ) == {
        "test": [10_001, 100],
        "validation": [10_001, 101],
        "train": [30_001, 301],
    }
    test_fraction_by_decile = (
        (split.split_name == "test").groupby(split.txn_id // 5001).mean()
    )
    assert test_fraction_by_decile.between(0.18, 0.22).all()
    reordered_df = split_by_class(
        payments.orderBy(desc("txn_id")).repartition(3), SPLIT_60_20_20
    )
    pd.testing.assert_frame_equal(to_sorted_pandas(reordered_df, "txn_id"), split)


def test_summary_includes_empty_splits(spark):
    split_df = split_by_class(make_labels_df(spark, 1, 0), SPLIT_60_20_20)
    summary = summarize_splits(split_df, ["test", "train"]).collect()
    assert [tuple(row) for row in summary] == [
        ("test", 1, 1, 0, 0.0),
        ("train", 0, 0, 0, None),
    ]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_stratified_split_includes_test_set_totals(spark, request, data):
    split = to_sorted_pandas(
        stratified_split(spark, request.getfixturevalue(data)), "txn_id"
    )
    test_set = split[split.split_name == "test"]
    assert split.txn_id.is_unique and set(split.class_label) == {0, 1}
    assert set(split.n_test) == {len(test_set)} == {math.ceil(len(split) / 5)}
    assert set(split.test_frauds) == {test_set.class_label.sum()}
    assert test_set.class_label.sum() == math.floor(
        len(test_set) * split.class_label.mean() + 0.5
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_folds_are_balanced_within_each_class(spark, request, data):
    folds = to_sorted_pandas(
        assign_stratified_folds(spark, request.getfixturevalue(data)), "txn_id"
    )
    for _, class_rows in folds.groupby("class_label"):
        assert (
            class_rows.ordered_fold.tolist()
            == (5 * np.arange(len(class_rows)) // len(class_rows)).tolist()
        )
        assert np.ptp(np.bincount(class_rows.shuffled_fold, minlength=5)) <= 1
    assert (folds.ordered_fold == folds.shuffled_fold).mean() < 0.35


def test_class_smaller_than_fold_count_skips_folds(spark):
    folds = to_sorted_pandas(
        fold_by_class(make_labels_df(spark, 1, 2), shuffle=False), "txn_id"
    )
    assert folds.fold_no.tolist() == [0, 2, 0]


@pytest.mark.parametrize(("normals", "frauds"), [(50, 0), (19, 2)])
def test_undersampling_requires_frauds_and_enough_normal_payments(
    spark, normals, frauds
):
    with pytest.raises(ClassSizeError):
        undersample(make_labels_df(spark, normals, frauds))


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_drift_reference_sample_matches_source_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    history = (
        read_table(data_dir, "card_txns")
        .to_pandas()
        .drop(columns="merchant_id")
        .set_index("txn_id")
    )
    sample = to_sorted_pandas(sample_drift_reference(spark, data_dir), "txn_id")
    assert sample.pop("sample_no").tolist() == list(
        range(1, min(1000, len(history)) + 1)
    )
    assert set(sample.pop("n_source")) == {len(history)} and sample.txn_id.is_unique
    pd.testing.assert_frame_equal(sample, history.loc[sample.txn_id].reset_index())

"""Tests for training trees on binned blocks of a large training set, using synthetic payments."""

import numpy as np
import pytest

from tests.support import pairwise_auc, to_sorted_pandas, make_payments, to_spark
from tillwatch.models import binned_rows, learners
from tillwatch.models.fraud_model import FraudModel
from tillwatch.schema import FEATURE_COLS


@pytest.fixture(scope="module")
def payments(spark):
    return to_spark(spark, make_payments(1800, 200, separation=1.5))


@pytest.fixture
def fit_as_large(monkeypatch):
    """Return a fit function that treats its input as too large for MLlib and for a single partition."""

    def fit(df, learner):
        with monkeypatch.context() as patch:
            patch.setattr(learners, "MAX_MLLIB_ROWS", 0)
            patch.setattr("tillwatch.models.binned_rows.MIN_PARTITION_ROWS", 700)
            return FraudModel.fit(df, learner)

    return fit


def collect_tree_nodes(spark, model):
    return to_sorted_pandas(model.classifier.to_table(spark), "tree_no", "node_no")


def compute_holdout_auc(spark, model):
    scored = to_sorted_pandas(
        model.with_score(
            to_spark(spark, make_payments(900, 100, separation=1.5, seed=1))
        ),
        "txn_id",
    )
    return pairwise_auc(scored.class_label, scored.score)


def test_binned_forest_does_not_copy_vectors_and_matches_mllib_quality(
    spark, payments, fit_as_large, hidden_plans
):
    learner = learners.ForestLearner(100, 6, balanced=True)
    binned_model = fit_as_large(payments, learner)
    assert not hidden_plans
    mllib_model = FraudModel.fit(payments, learner)
    importances = (
        model.classifier.importances(FEATURE_COLS)
        for model in (binned_model, mllib_model)
    )
    np.testing.assert_allclose(*importances, atol=0.06)
    assert (
        compute_holdout_auc(spark, binned_model)
        > compute_holdout_auc(spark, mllib_model) - 0.01
    )


def test_binned_forest_respects_hyperparameters_and_is_independent_of_row_order(
    spark, payments, fit_as_large
):
    learner = learners.ForestLearner(20, 5, min_split=20, min_leaf=4, balanced=True)
    input_dfs = payments, payments.orderBy("v7").repartition(5)
    nodes, shuffled_nodes = (
        collect_tree_nodes(spark, fit_as_large(df, learner)) for df in input_dfs
    )
    roots = nodes[nodes.node_no == 1]
    assert (
        nodes.equals(shuffled_nodes)
        and len(roots) == 20 == nodes.is_leaf.sum() - (~nodes.is_leaf).sum()
    )
    assert 2**5 <= nodes.node_no.max() < 2**6
    assert nodes.n_samples.min() == 4 and nodes.n_samples[~nodes.is_leaf].min() >= 20
    assert (
        roots.n_samples.mean() == pytest.approx(2000, rel=0.02)
        and roots.n_samples.nunique() > 10
    )
    assert roots.fraud_share.mean() == pytest.approx(0.5, rel=0.05)


def test_binned_boosting_subsampling_is_independent_of_row_order(
    spark, payments, fit_as_large
):
    learner = learners.BoostingLearner(4, 6, 0.3, row_share=0.8, feature_share=0.8)
    model, shuffled_model = (
        fit_as_large(df, learner)
        for df in (payments, payments.orderBy("v7").repartition(5))
    )
    nodes = collect_tree_nodes(spark, model)
    roots = nodes[nodes.node_no == 1]
    assert (
        nodes.equals(collect_tree_nodes(spark, shuffled_model))
        and 2**6 <= nodes.node_no.max() < 2**7
    )
    assert (
        roots.n_samples.tolist() == pytest.approx([1600] * 4, rel=0.04)
        and roots.n_samples.nunique() > 1
    )
    assert compute_holdout_auc(spark, model) > 0.85


@pytest.mark.parametrize("depth", [0, 1, 6, 8])
def test_block_node_assignment_matches_per_row_assignment(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 32, (7, 1003), np.uint8)
    splits = rng.integers(0, 7, 2**depth), rng.integers(0, 33, 2**depth, np.uint8)
    np.testing.assert_array_equal(
        binned_rows.assign_all_nodes(bins, splits),
        binned_rows.assign_nodes(bins, np.arange(1003), splits),
    )

"""Tests for fitting, pruning, saving and cross-validating classifiers."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    pairwise_auc,
    to_sorted_pandas,
    make_payments,
    make_collinear_payments,
    to_spark,
)
from tillwatch.errors import ModelError
from tillwatch.functions.numeric import array_to_columns
from tillwatch.models import registry, table_forest
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import (
    BoostingLearner,
    ForestLearner,
    LogisticLearner,
    BoostingSweepLearner,
    TrainingSet,
    export_trees,
    fit_all,
)
from tillwatch.models.table_forest import TableBackedForest
from tillwatch.operators.scaling import Scaler
from tillwatch.plans.baseline_models import score_with_holdout
from tillwatch.plans.evaluation import compare_versions
from tillwatch.runtime import get_shared_dir
from tillwatch.schema import FEATURE_COLS
from tillwatch.sources.folders import HadoopPath
from tillwatch.sources.stores import StoredTable


@pytest.fixture(scope="module")
def payments(spark):
    return to_spark(spark, make_payments(1400, 100, separation=1.5))


def collect_scores(model, payments):
    return to_sorted_pandas(model.with_score(payments), "txn_id").score.tolist()


def test_regularization_sweep_matches_separate_fits(payments):
    scaled_df = (
        Scaler.fit(payments, FEATURE_COLS).apply(payments).withColumn("v28", lit(0.0))
    )
    learners = [LogisticLearner(c, balanced=True, tolerance=1e-12) for c in (0.01, 100)]
    for learner, sweep_model in zip(
        learners, fit_all(scaled_df, learners), strict=True
    ):
        [standalone_model] = fit_all(scaled_df, [learner])
        assert sweep_model.coefficients == pytest.approx(
            standalone_model.coefficients, abs=1e-4
        )
        assert sweep_model.intercept == pytest.approx(
            standalone_model.intercept, abs=1e-4
        )


@pytest.mark.parametrize("boosted", [False, True])
def test_exported_trees_match_mllib_scores(spark, payments, boosted):
    train_df = (
        TrainingSet.of(payments)
        .weighted(balanced=True)
        .withColumn("vector", vector_to_array("features"))
    )
    estimator = (
        GBTClassifier(maxIter=6)
        if boosted
        else RandomForestClassifier(maxDepth=12, weightCol="weight")
    )
    model = estimator.setLabelCol("class_label").fit(train_df)
    exported = export_trees(spark, model)
    predictions_df = model.transform(train_df).select(
        "probability", *array_to_columns("vector", FEATURE_COLS)
    )
    abs_error = F.abs(col("score") - vector_to_array("probability")[1])
    assert (
        exported.with_score(predictions_df, FEATURE_COLS, "score")
        .agg(F.max(abs_error))
        .first()[0]
        < 1e-12
    )
    if not boosted:
        np.testing.assert_allclose(
            exported.importances(FEATURE_COLS), model.featureImportances.toArray()
        )


def test_fit_leaves_no_saved_model_in_shared_dir(spark, payments):
    shared_dir = HadoopPath(spark, get_shared_dir(spark))
    paths_before = shared_dir.find("tillwatch/*")
    model = FraudModel.fit(payments, ForestLearner(2, max_depth=2))
    assert (
        shared_dir.find("tillwatch/*") == paths_before
        and len(collect_scores(model, payments)) == 1500
    )


def test_pruned_forest_respects_limits_and_round_trips_through_save(
    spark, payments, tmp_path
):
    small, large = fit_all(
        payments,
        [ForestLearner(5, max_depth=4, min_split=40), ForestLearner(12, max_depth=9)],
    )
    assert small.nodes is large.nodes
    nodes = to_sorted_pandas(small.to_table(spark), "tree_no", "node_no")
    assert nodes.tree_no.nunique() == 5 and 2**4 <= nodes.node_no.max() < 2**5
    assert (
        nodes.n_samples[~nodes.is_leaf].min() >= 40
        and nodes.is_leaf.sum() == (~nodes.is_leaf).sum() + 5
    )

    FraudModel(small).save(spark, str(tmp_path))
    assert collect_scores(
        FraudModel.load(spark, str(tmp_path)), payments
    ) == collect_scores(FraudModel(small), payments)


def test_stored_forest_too_large_to_broadcast_matches_broadcast_results(
    workspace, monkeypatch
):
    version = registry.ModelRegistry(workspace).version(5)
    broadcast_model = version.load()
    expected_comparison = to_sorted_pandas(
        compare_versions(workspace, workspace.live()), "model_version"
    )
    monkeypatch.setattr(table_forest, "BROADCAST_NODES", version.entry["n_nodes"] - 1)
    table_model = version.load()
    assert (
        isinstance(table_model.classifier, TableBackedForest)
        and len(table_model.classifier.groups) == 2
    )
    assert collect_scores(table_model, workspace.live()) == collect_scores(
        broadcast_model, workspace.live()
    )
    np.testing.assert_allclose(
        table_model.classifier.importances(FEATURE_COLS),
        broadcast_model.classifier.importances(FEATURE_COLS),
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(
            compare_versions(workspace, workspace.live()), "model_version"
        ),
        expected_comparison,
    )


def test_forest_too_large_to_collect_is_exported_and_pruned_in_spark(
    spark, payments, monkeypatch
):
    learners = [
        ForestLearner(3, max_depth=4, min_split=40),
        ForestLearner(6, max_depth=30),
    ]
    collected_nodes = [
        to_sorted_pandas(forest.to_table(spark), "tree_no", "node_no")
        for forest in fit_all(payments, learners)
    ]
    monkeypatch.setattr(table_forest, "BROADCAST_NODES", len(collected_nodes[1]) - 1)
    small, large = fit_all(payments, learners)
    assert isinstance(large, TableBackedForest) and not isinstance(
        small, TableBackedForest
    )
    for forest, expected in zip((small, large), collected_nodes, strict=True):
        pd.testing.assert_frame_equal(
            to_sorted_pandas(forest.to_table(spark), "tree_no", "node_no"), expected
        )


def test_max_rows_does_not_affect_other_hyperparameters(spark, payments):
    assert TrainingSet.of(payments, max_rows=300).sizes == {0: 280, 1: 20}
    learners = [
        ForestLearner(10, 30, min_leaf=min_leaf, max_rows=max_rows)
        for min_leaf, max_rows in ((1, 300), (4, 300), (1, None))
    ]
    for learner, forest in zip(learners, fit_all(payments, learners), strict=True):
        nodes = to_sorted_pandas(forest.to_table(spark), "tree_no", "node_no")
        assert nodes.n_samples.min() == learner.min_leaf
        assert nodes.n_samples[nodes.node_no == 1].mean() == pytest.approx(
            learner.max_rows or 1500, rel=0.1
        )


def test_boosting_sweep_stump_takes_one_newton_step(spark):
    # Each half has 8 rows with residual 1/2 and Hessian 1/4, so its leaf value is 4 / (2 + 1) times the learning rate.
    train_df = make_collinear_payments(spark, range(16), [0] * 8 + [1] * 8)
    [stump] = fit_all(
        train_df, [BoostingSweepLearner(n_trees=1, max_depth=1, learning_rate=0.3)]
    )
    assert collect_scores(FraudModel(stump), train_df) == pytest.approx(
        np.repeat(1 / (1 + np.exp([0.4, -0.4])), 8)
    )


def test_boosting_sweep_respects_hyperparameters_and_matches_mllib_auc(spark, payments):
    learners = [
        BoostingSweepLearner(30, 2, 0.2),
        BoostingSweepLearner(25, 4, 0.3, 0.6, 0.1),
        BoostingLearner(10, 2, 0.2),
    ]
    sweep_model, subsampled_model, mllib_model = fit_all(payments, learners)
    nodes = to_sorted_pandas(subsampled_model.to_table(spark), "tree_no", "node_no")
    assert nodes.tree_no.nunique() == 25 and 2**4 <= nodes.node_no.max() < 2**5
    assert nodes[~nodes.is_leaf].groupby("tree_no").split_feature.nunique().max() == 3
    assert nodes.n_samples[nodes.node_no == 1].mean() == pytest.approx(900, rel=0.03)

    holdout = make_payments(900, 100, separation=1.5, seed=1)
    model_scores = (
        collect_scores(FraudModel(model), to_spark(spark, holdout))
        for model in (sweep_model, mllib_model)
    )
    sweep_auc, mllib_auc = (
        pairwise_auc(holdout.class_label, scores) for scores in model_scores
    )
    assert sweep_auc > max(mllib_auc - 0.01, 0.93)


@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(), ForestLearner(8, 5), BoostingLearner(5)],
    ids=lambda learner: type(learner).__name__,
)
def test_reloaded_model_matches_original_scores_on_raw_payments(
    spark, payments, tmp_path, learner
):
    model = FraudModel.fit(payments, learner, scaled=["time_s", "amount", "v1"])
    model.save(spark, str(tmp_path))
    incomplete_df = payments.drop("v2").withColumn(
        "amount", expr("CASE txn_id % 2 WHEN 0 THEN double('NaN') END")
    )
    imputed_df = payments.withColumns({"v2": lit(0.0), "amount": lit(0.0)})
    assert collect_scores(
        FraudModel.load(spark, str(tmp_path)), incomplete_df
    ) == collect_scores(model, imputed_df)


def test_load_first_skips_missing_and_corrupt_models(spark, payments, tmp_path):
    model = FraudModel.fit(payments, LogisticLearner())
    missing_path, corrupt_path, valid_path = (
        str(tmp_path / name) for name in ("absent", "damaged", "sound")
    )
    for path in (corrupt_path, valid_path):
        model.save(spark, path)
    for part_file in Path(corrupt_path).rglob("*.parquet"):
        part_file.write_bytes(b"damaged on purpose for this test")
    with pytest.raises(ModelError):
        FraudModel.load(spark, corrupt_path)
    assert (
        FraudModel.load_first(spark, [missing_path, corrupt_path, valid_path]) == model
    )


def test_transient_error_is_not_treated_as_corrupt_model(spark, tmp_path, monkeypatch):
    def raise_timeout(_table):
        raise PySparkException("the storage timed out on purpose")

    monkeypatch.setattr(StoredTable, "read", raise_timeout)
    with pytest.raises(PySparkException):
        FraudModel.load_first(spark, [str(tmp_path)])


def test_forest_is_independent_of_row_order(payments):
    shuffled_df = payments.orderBy("v7").repartition(5)
    first, second = (
        FraudModel.fit(df, ForestLearner(10, 8, balanced=True))
        for df in (payments, shuffled_df)
    )
    assert collect_scores(first, payments) == collect_scores(second, payments)


def test_holdout_rows_do_not_leak_into_training(spark):
    original = make_payments(900, 100)
    original_scored = to_sorted_pandas(
        score_with_holdout(to_spark(spark, original), BoostingLearner(8)), "txn_id"
    )
    is_holdout = original_scored.split_name == "test"
    assert (
        pairwise_auc(
            original_scored.class_label[is_holdout], original_scored.score[is_holdout]
        )
        > 0.9
    )

    altered = original.assign(v1=original.v1.mask(is_holdout, 50.0))
    altered_scored = to_sorted_pandas(
        score_with_holdout(to_spark(spark, altered), BoostingLearner(8)), "txn_id"
    )
    assert altered_scored.score[~is_holdout].tolist() == pytest.approx(
        original_scored.score[~is_holdout].tolist()
    )

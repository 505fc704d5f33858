"""Tests for the copying, caching and collection costs of model fitting, using synthetic payments."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.support import pairwise_auc, to_sorted_pandas, make_payments, to_spark
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import (
    ForestLearner,
    LogisticLearner,
    ForestSweepLearner,
    TrainingSet,
    fit_all,
)


def test_shallow_forest_does_not_cache_node_ids(spark, monkeypatch):
    cache_flags = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        cache_flags.append(estimator.getCacheNodeIds())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    fit_all(to_spark(spark, make_payments(30, 10)), [ForestLearner(2)])
    assert cache_flags == [False]


def test_forests_that_saturate_the_cluster_are_fitted_sequentially(spark, monkeypatch):
    events = []
    original_fit = RandomForestClassifier.fit

    def spy_fit(estimator, df):
        events.append("start")
        time.sleep(0.3)
        model = original_fit(estimator, df)
        events.append("end")
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    monkeypatch.setattr(TrainingSet, "fills_cluster", True)
    fit_all(
        to_spark(spark, make_payments(30, 10)),
        [ForestLearner(2, 1), ForestLearner(2, 1, balanced=True)],
    )
    assert events == ["start", "end"] * 2


def test_logistic_fit_does_not_copy_training_data(spark, hidden_plans):
    fit_all(to_spark(spark, make_payments(30, 10)), [LogisticLearner()], ["v1", "v2"])
    assert not hidden_plans


def test_forest_sweep_scores_are_independent_of_row_order(spark):
    payments = to_spark(spark, make_payments(90, 30))
    models = (
        FraudModel.fit(df, ForestSweepLearner(30, 8))
        for df in (payments, payments.orderBy("v7").repartition(3))
    )
    first, second = (
        to_sorted_pandas(model.with_score(payments), "txn_id") for model in models
    )
    assert (
        first.score.tolist() == second.score.tolist()
        and pairwise_auc(first.class_label, first.score) > 0.99
    )

"""Scoring, evaluation and monitoring tests using a serving model that flags payments with v1 above 1."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import awkward
from tests.support import make_payments, to_arrow, write_table
from tillwatch.models.learners import ForestLearner
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.baselines import Baseline
from tillwatch.operators.drift import (
    compare_profiles,
    detect_drift,
    compute_feature_profile,
)
from tillwatch.plans.evaluation import evaluate
from tillwatch.plans.scoring import score_payments, score_requests
from tillwatch.queries.preparation import sample_drift_reference

FRAUD_RATE = 0.05


@pytest.fixture
def served(blank_workspace):
    """Return a workspace whose serving model classifies every historical payment correctly."""
    history = make_payments(1140, 60, separation=3)
    history = history.assign(
        v1=np.where(history.class_label == 1, 2.0, 0.0),
        amount=history.amount.clip(0, 400),
    )
    tables = {
        "card_txns": to_arrow(history),
        "training_runs": awkward.training_runs(FRAUD_RATE),
        "model_versions": awkward.model_versions(),
        "model_nodes": awkward.model_nodes(),
    }
    for name, table in tables.items():
        write_table(blank_workspace.data_dir, name, table)
    return blank_workspace


def shift_features(payments, *features):
    return payments.withColumns({name: col(name) + 1 for name in features})


def with_fraud_signal_removed(payments):
    return payments.withColumn("v1", lit(0.0))


def test_drift_score_is_one_for_shift_of_one_stddev(spark):
    reference_df, current_df = (
        compute_feature_profile(spark.range(start, start + 3), ["id"])
        for start in (1, 2)
    )
    comparison = compare_profiles(reference_df, current_df).first()
    assert (comparison.drift_score, comparison.drifted) == (1 / (1 + 1e-6), True)


def test_detect_drift_assigns_drift_type_and_alert_level(served):
    history = served.history()
    cases = {
        "same": (history, None, "low"),
        "three": (
            shift_features(history, "v5", "v6", "v7"),
            "distribution_drift",
            "medium",
        ),
        "four": (
            shift_features(history, "v5", "v6", "v7", "v8"),
            "distribution_drift",
            "high",
        ),
        "rate": (
            history.withColumn("class_label", lit(0)),
            "class_imbalance_drift",
            "high",
        ),
        "unlabelled": (
            history.withColumn("class_label", lit(None).cast("int")),
            None,
            "low",
        ),
    }
    current_df = history.filter("false").withColumn("case", lit(""))
    for name, (payments, _, _) in cases.items():
        current_df = current_df.union(payments.withColumn("case", lit(name)))
    drift_df = detect_drift(
        compute_feature_profile(history),
        current_df,
        Baseline(1, FRAUD_RATE, 30, (), {}),
        "case",
    )
    actual = {row.case: [row.drift_type, row.alert_level] for row in drift_df.collect()}
    assert actual == {name: expected for name, (_, *expected) in cases.items()}


def test_evaluation_skips_cross_validation_without_frauds(served):
    summary = evaluate(
        served,
        ModelRegistry(served).version(4),
        served.history().filter("v1 = 0"),
        "calm",
    ).first()
    assert (
        summary.tn,
        summary.auc_roc,
        summary.cv_mean_auc,
        summary.best_threshold,
    ) == (1140, None, None, 0.5)


def test_rescoring_does_not_create_duplicates(workspace):
    requests = workspace.read("score_requests")
    for _ in range(2):
        scores = score_payments(workspace, workspace.live())
        responses = score_requests(workspace, requests)
    assert scores.count() == workspace.live().count()
    assert responses.count() == workspace.deliveries("score_requests").count()

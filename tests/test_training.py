"""Tests for the preprocessing, tuning, training and experiment jobs, using small search spaces."""

import math
from dataclasses import replace

import pandas as pd
import pytest

from tests.support import pairwise_auc, to_sorted_pandas, read_table
from tillwatch.models.learners import BoostingLearner, ForestLearner, LogisticLearner
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.neighbours import NeighbourIndex
from tillwatch.plans.baseline_models import compare_baselines
from tillwatch.plans.scoring import load_or_retrain


def test_retrains_only_when_no_saved_model_loads(workspace, small_dir, blank_workspace):
    workspace = replace(
        workspace, data_dir=small_dir, output_dir=workspace.location("first")
    )
    retrained = load_or_retrain(
        workspace, [workspace.location("absent")], ForestLearner(20, 8)
    )
    # The blank workspace has no training data, so this can only succeed by loading the saved model.
    loaded = load_or_retrain(blank_workspace, [workspace.location("current_model")])
    expected, actual = (
        to_sorted_pandas(model.with_score(workspace.live()), "txn_id")
        for model in (retrained, loaded)
    )
    assert (
        expected.score.equals(actual.score)
        and pairwise_auc(expected.class_label, expected.score) > 0.75
    )


def test_baseline_models_are_compared_and_reported(workspace):
    learners = {
        "logistic": LogisticLearner(balanced=True),
        "forest": ForestLearner(10, 5, balanced=True),
    }
    metrics = to_sorted_pandas(
        compare_baselines(workspace, workspace.history(), learners), "model_name"
    )
    assert (
        metrics.is_best.sum() == 1
        and metrics.auc_roc[metrics.is_best].item() == metrics.auc_roc.max()
    )
    assert (metrics.cv_mean_auc > 0.8).all() and metrics.cv_std_auc.equals(
        metrics.cv_std_auc.round(4)
    )
    confusion = to_sorted_pandas(
        workspace.table("baseline_models/confusion").read(), "model_name"
    )
    assert (confusion.tp + confusion.fn).tolist() == metrics.test_frauds.tolist()
    assert workspace.table("baseline_models/forest_importance").read().count() == 15

"""Tests for the model lifecycle, from tuning through the registry to production, and for models with custom features."""

import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import pairwise_auc, to_sorted_pandas, make_payments, to_spark
from tillwatch.errors import InputError, ModelError
from tillwatch.models.fraud_model import FraudModel
from tillwatch.models.learners import ForestLearner
from tillwatch.models.registry import ModelRegistry
from tillwatch.plans.custom_features import train_score_and_monitor
from tillwatch.plans.promotion import promote
from tillwatch.plans.scoring import score_payments


def get_stages_by_version(workspace):
    return dict(
        ModelRegistry(workspace)
        .versions()
        .select("model_version", "current_stage")
        .collect()
    )


def test_promotes_only_newer_staged_version_with_nodes(workspace, awkward_dir):
    workspace = replace(workspace, data_dir=awkward_dir)
    registry = ModelRegistry(workspace)
    for version, stage in {1: "Staging", 3: "Staging", 4: "Archived"}.items():
        registry.set_stage(version, stage)
    assert promote(workspace) == 2
    assert get_stages_by_version(workspace) == {
        1: "Staging",
        2: "Production",
        3: "Staging",
        4: "Archived",
    }

    registry.set_stage(4, "Staging")
    assert promote(workspace) == 2 == registry.serving().number
    assert (
        promote(replace(workspace, run_time=datetime(2026, 3, 13))) == 2
        and registry.serving().number == 4
    )
    for version, stage in ((3, "Production"), (99, "Archived")):
        with pytest.raises(ModelError):
            registry.set_stage(version, stage)


def test_promotion_fails_without_servable_version(blank_workspace):
    with pytest.raises(ModelError):
        promote(blank_workspace)


def test_regenerating_signatures_keeps_one_per_version(workspace, awkward_dir):
    workspace = replace(workspace, data_dir=awkward_dir)
    payments = make_payments(2, 0).assign(v1=[2.0, 0.0])
    assert (
        ModelRegistry(workspace)
        .sign_with_example(workspace.history())
        .where("example_value IS NOT NULL")
        .isEmpty()
    )
    signatures = to_sorted_pandas(
        ModelRegistry(workspace).sign_with_example(to_spark(workspace.spark, payments)),
        "model_version",
    )
    assert len(signatures) == 3 * 31 and signatures.example_value[
        signatures.field_name == "v1"
    ].tolist() == [2, 2, 2]
    assert signatures.example_value[signatures.direction == "output"].tolist() == [
        0,
        1,
        1,
    ]


def test_trains_scores_and_monitors_with_custom_features(blank_workspace):
    def make_orders(seed):
        rng = np.random.default_rng(seed)
        labels = np.int32(np.arange(1200) % 15 == 0)
        columns = {
            "noise": rng.normal(size=1200),
            "n_items": rng.poisson(2 + 8 * labels),
            "shop": "a",
        }
        return pd.DataFrame(
            {"txn_id": np.arange(1200), "class_label": labels, **columns}
        )

    workspace = blank_workspace
    history = make_orders(0)
    live = make_orders(0)
    history.loc[1, "noise"] = math.inf
    input_dfs = to_spark(workspace.spark, history), to_spark(
        workspace.spark, live
    ).withColumn("noise", col("noise") + 1)
    report = to_sorted_pandas(
        train_score_and_monitor(workspace, *input_dfs, forest=ForestLearner(10, 4)),
        "feature_name",
    )
    assert report[["feature_name", "n_rows", "drifted"]].to_numpy().tolist() == [
        ["n_items", 1199, False],
        ["noise", 1199, True],
    ]
    assert report.importance[0] > 0.8 and report.test_auc[0] > 0.9

    scores = to_sorted_pandas(
        workspace.table("custom_features/scores").read(), "txn_id"
    )
    assert report.live_auc[0] == pytest.approx(
        pairwise_auc(live.class_label, scores.fraud_probability)
    )
    model = FraudModel.load(
        workspace.spark, workspace.location("custom_features/model")
    )
    assert model.features == ("noise", "n_items")
    with pytest.raises(InputError, match="absent"):
        train_score_and_monitor(workspace, *input_dfs, features=["noise", "absent"])

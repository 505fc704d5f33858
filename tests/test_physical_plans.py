"""Tests for physical plan properties that matter at scale but have no visible effect on small datasets."""

import re

import pytest

from tillwatch.models.registry import ModelRegistry
from tillwatch.models.serving import predict_payments, predict_requests
from tillwatch.operators.curves import compute_operating_points
from tillwatch.operators.exports import parse_lines
from tillwatch.operators.splitting import fold_by_class, split_by_class, undersample
from tillwatch.queries import evaluation, profiling


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_filters_and_projections_are_pushed_down(spark, tiny_dir, plan_of):
    assert "EqualTo(class_label,1)" in plan_of(
        profiling.extract_fraud_features(spark, tiny_dir)
    )
    assert get_scanned_columns(plan_of(profiling.class_summary(spark, tiny_dir))) == {
        "time_s",
        "amount",
        "class_label",
    }


def test_partial_deduplication_and_column_pruning_precede_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(evaluation.classification_metrics(spark, tiny_dir))
    assert "row_number(), 1, Partial" in plan
    assert get_scanned_columns(plan) == {
        "prediction_id",
        "model_version",
        "score",
        "class_label",
    }


@pytest.mark.parametrize("draw", [split_by_class, fold_by_class, undersample])
def test_exact_sampling_does_not_shuffle_payments(workspace, plan_of, draw):
    assert "Exchange" not in plan_of(draw(workspace.history()))


def test_scoring_runs_in_single_pass_without_shuffle(workspace, plan_of):
    model = ModelRegistry(workspace).serving().model
    payments_plan = plan_of(predict_payments(workspace.history(), model))
    requests_plan = plan_of(predict_requests(workspace.read("score_requests"), model))
    for plan in (payments_plan, requests_plan):
        assert "Exchange" not in plan and plan.count("leaf_sum(") == 1
    assert requests_plan.count("from_json(") == 1


def test_csv_lines_are_split_once_and_not_shuffled(workspace, plan_of):
    plan = plan_of(parse_lines(workspace.read("csv_lines")))
    assert plan.count("split(") == 1 and "hashpartitioning" not in plan


@pytest.mark.usefixtures("many_partitions")
def test_operating_points_are_not_reshuffled_after_range_partitioning(
    workspace, plan_of, hidden_plans
):
    points_df = compute_operating_points(workspace.outcomes(), ["model_version"])
    partitioned_df, offsets_df = hidden_plans
    assert (
        "rangepartitioning" in plan_of(partitioned_df)
        and "score" not in offsets_df.columns
    )
    assert "hashpartitioning" not in plan_of(
        points_df
    ) and "BroadcastHashJoin" in plan_of(points_df)

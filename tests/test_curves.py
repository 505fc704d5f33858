"""Tests for metrics, curves and thresholds computed from scored tables."""

import numpy as np
import pandas as pd
import pytest

from tests.support import pairwise_auc, to_sorted_pandas, to_spark
from tillwatch.operators.curves import (
    estimate_auc_metrics,
    compute_operating_points,
    roc_curve,
    compute_score_metrics,
)


def scored(spark, labels, scores, key=0):
    return to_spark(
        spark,
        pd.DataFrame({"key": key, "class_label": np.int32(labels), "score": scores}),
    )


@pytest.fixture
def textbook(spark):
    return scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])


def test_metrics_match_worked_example(textbook):
    metrics = compute_score_metrics(textbook).first()
    assert (metrics.auc_roc, metrics.auc_pr, metrics.auc_pr_trapezoid) == pytest.approx(
        (3 / 4, 5 / 6, 19 / 24)
    )
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (2, 0, 1, 1)
    assert (
        metrics.precision_fraud,
        metrics.recall_fraud,
        metrics.f1_fraud,
    ) == pytest.approx((1, 1 / 2, 2 / 3))


def test_auc_is_half_for_tied_scores_and_null_for_single_class(spark):
    df = scored(spark, [0, 1, 0, 0, 0], [0.3, 0.3, 0.3, 0.1, 0.2], key=[1, 1, 1, 2, 2])
    assert dict(
        compute_score_metrics(df, ["key"]).select("key", "auc_roc").collect()
    ) == {1: 0.5, 2: None}


def test_roc_curve_drops_intermediate_points(spark):
    curve_df = roc_curve(
        compute_operating_points(
            scored(spark, [1, 1, 1, 0, 0, 0], [0.9, 0.8, 0.7, 0.3, 0.2, 0.1])
        )
    )
    assert to_sorted_pandas(curve_df, "point_no")[["tp", "fp"]].to_numpy().tolist() == [
        [0, 0],
        [1, 0],
        [3, 0],
        [3, 3],
    ]


def test_estimated_auc_stays_within_error_bounds_for_adversarial_scores(spark):
    rng = np.random.default_rng(4)
    labels = (rng.random(30_000) < 0.1).astype(int)
    raw_scores = rng.normal(1.2 * labels, 1)
    distributions = {
        "smooth": 1 / (1 + np.exp(-raw_scores)),
        "squeezed": 0.5 + raw_scores / 1e12,
        "three values": np.clip(raw_scores.round(), 0, 2) / 2,
        "ties among distinct": np.where(
            abs(raw_scores - 1) < 0.3, 0.6, 0.5 + raw_scores / 10
        ).clip(0, 1),
        "normals on top": np.where(
            (labels == 0) & (raw_scores > 1.5), 1.0, 0.4 + raw_scores / 20
        ),
    }
    df = scored(
        spark,
        np.tile(labels, 5),
        np.concatenate([*distributions.values()]),
        np.repeat([*distributions], 30_000),
    )
    exact = to_sorted_pandas(compute_score_metrics(df, ["key"]), "key")
    estimated = to_sorted_pandas(estimate_auc_metrics(df, ["key"]), "key")
    assert exact.auc_roc.tolist() == pytest.approx(
        [pairwise_auc(labels, distributions[key]) for key in exact.key]
    )
    np.testing.assert_allclose(estimated.auc_roc, exact.auc_roc, atol=0.005)
    np.testing.assert_allclose(estimated.auc_pr, exact.auc_pr, atol=0.02)

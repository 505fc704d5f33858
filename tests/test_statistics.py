"""Tests for quantiles, histograms, correlations, scaling and data quality checks."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import to_sorted_pandas, read_table, to_spark
from tillwatch.errors import InputError
from tillwatch.operators.baselines import Baseline
from tillwatch.operators.correlation import compute_pairwise_correlations
from tillwatch.operators.histograms import compute_histogram
from tillwatch.operators.profile import describe
from tillwatch.operators.quality import deduplicate_payments, build_validation_report
from tillwatch.operators.quantiles import compute_exact_quantiles
from tillwatch.operators.scaling import Scaler
from tillwatch.operators.selection import get_numeric_features, filter_trainable
from tillwatch.queries.profiling import approx_quantile_profile
from tillwatch.runtime import materialize


@pytest.mark.usefixtures("many_partitions")
def test_exact_quantiles_match_numpy_for_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(3, 2, 40_000),
        "one hot value": np.where(
            rng.random(30_000) < 0.4, 9.99, rng.normal(10, 1, 30_000)
        ),
        "narrow and sorted": 1.7e9 + np.arange(20_001) / 1e3,
        "two values": np.repeat([0.0, 1.0], 2000),
        "around zero": np.append(rng.normal(size=1000), [0.0, -0.0, 5e-324, -1e300]),
        "ten": np.arange(10.0),
        "single": np.array([-3.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": group}) for key, group in groups.items()
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "q2": 0.5,
        "close_to_q2": 0.501,
        "p90": 0.9,
        "most": 1.0,
    }
    for key, *actual in compute_exact_quantiles(
        to_spark(spark, pdf), ["key"], probabilities
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups.pop(key), list(probabilities.values())), rel=1e-14
        )
    assert not groups


def test_approx_quantiles_are_input_values_within_rank_error(spark, small_dir):
    history = read_table(small_dir, "card_txns").to_pandas()
    estimates = approx_quantile_profile(spark, small_dir).collect()
    assert len(estimates) == 30 * 2 * 4
    for feature, label, percentile, n_values, estimate in estimates:
        values = history.loc[history.class_label == label, feature].dropna().to_numpy()
        rank = n_values * percentile / 100
        tolerance = n_values / 1000 + 1
        assert n_values == len(values) and estimate in values
        assert (values < estimate).sum() <= rank + tolerance and (
            values <= estimate
        ).sum() >= rank - tolerance


def test_histogram_includes_max_value_in_last_bin(spark):
    df = spark.range(11).select(
        lit("only").alias("key"), col("id").cast("double").alias("value")
    )
    bins = to_sorted_pandas(compute_histogram(df, ["key"], lit(5)), "bin_no")
    assert bins.n_values.tolist() == [2, 2, 2, 2, 3]
    assert (bins.density * bins.bin_width).sum() == pytest.approx(1)


def test_pairwise_correlations_merge_partitions_with_missing_values_and_large_offsets(
    spark,
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.normal(size=(25_000, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "c"]
    )
    pdf["trend"] = np.arange(len(pdf), dtype=float)
    pdf.loc[:12_000, "a"] = math.nan
    pdf.loc[::7, "b"] = math.nan
    expected = pdf.corr().stack()
    shifted_df = to_spark(spark, pdf.assign(c=pdf.c + 1e7)).coalesce(2)
    for col_a, col_b, _, correlation in compute_pairwise_correlations(
        shifted_df, list(pdf)
    ).collect():
        assert correlation == pytest.approx(expected[col_a, col_b], abs=1e-8)


def test_describe_returns_zero_counts_for_empty_table(spark):
    summary_df = describe(
        spark.createDataFrame([], "x double, y int"), ["x", "y"]
    ).orderBy("column_name")
    assert [tuple(row) for row in summary_df.collect()] == [
        (name, 0, *[None] * 7) for name in "xy"
    ]


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = to_spark(
        spark,
        pd.DataFrame({"id": range(5), "x": [0, 1, 2, 3, math.inf], "constant": 0.1}),
    )
    scaler = Scaler.fit(df, ["x", "constant"])
    assert scaler.parameters == {
        "x": (1.5, pytest.approx(math.sqrt(1.25))),
        "constant": (0.1, 1.0),
    }
    assert Scaler.from_table(scaler.to_table(spark)) == scaler
    scaled = scaler.apply(df).orderBy("id").collect()
    assert scaled[0].x == pytest.approx(-1.5 / math.sqrt(1.25)) and {
        row.constant for row in scaled
    } == {0.0}


def test_deduplication_is_idempotent(workspace):
    deduplicated_df = deduplicate_payments(workspace.history())
    assert (
        deduplicated_df.agg(F.sum("n_copies")).first()[0]
        == workspace.history().count()
        > deduplicated_df.count()
    )
    assert (
        deduplicate_payments(deduplicated_df.drop("n_copies")).count()
        == deduplicated_df.count()
    )


def test_renaming_columns_after_filter_trainable_does_not_stall_optimizer(workspace):
    df = filter_trainable(workspace.history())
    assert (
        materialize(df.toDF(*(f"old_{name}" for name in df.columns))).count()
        == df.count()
    )


def test_numeric_features_exclude_string_id_and_label_columns(spark):
    df = spark.createDataFrame(
        [], "txn_id bigint, v1 double, memo string, amount float, class_label int"
    )
    assert get_numeric_features(df) == ["v1", "amount"]


class TestValidationVerdict:
    @pytest.fixture
    def payments(self, spark):
        rows = [(1.0, -5.0, 0), (1.0, -5.0, 0), (2.0, 9.0, 0), (3.0, 7.0, 1)]
        return spark.createDataFrame(
            rows, "time_s double, amount double, class_label int"
        )

    def test_duplicates_and_negative_amounts_pass_validation(self, payments):
        report = build_validation_report(payments, None).first()
        assert (report.duplicate_rows, report.negative_amounts, report.rate_drift) == (
            1,
            2,
            None,
        )
        assert report.is_valid and not report.drift_detected
        assert (report.errors, report.warnings) == ([], ["the fraud rate is unusual"])

    def test_changed_feature_count_reports_error_and_drift(self, payments):
        report = build_validation_report(payments, Baseline(1, 0.0, 30, (), {})).first()
        assert report.features_changed and report.drift_detected and not report.is_valid
        assert len(report.errors) == 1 and report.rate_drift is None

    def test_empty_table_or_missing_column_raises(self, payments):
        with pytest.raises(InputError, match="empty"):
            build_validation_report(payments.where("false"), None)
        with pytest.raises(InputError, match="amount"):
            build_validation_report(payments.drop("amount"), None)

"""Tests that compare distributed running totals, rank lookups and joins with reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from tests.support import to_sorted_pandas, to_spark
from tillwatch.operators import joins
from tillwatch.operators.ordering import with_running_totals, find_values_at_ranks

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_span_partitions_for_skewed_key(spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(np.array(["hot"] * 10 + ["a", "b", None]), 3000)
    pdf = pd.DataFrame(
        {"key": keys, "place": rng.permutation(3000), "x": rng.integers(-5, 9, 3000)}
    )
    totals_df = with_running_totals(
        to_spark(spark, pdf), ["key"], [desc("place")], {"sum": col("x")}
    )

    by_key = pdf.sort_values("place", ascending=False).groupby("key", dropna=False).x
    expected = pdf.assign(sum_total=by_key.transform("sum"), sum=by_key.cumsum())
    pd.testing.assert_frame_equal(
        to_sorted_pandas(totals_df, "place"),
        expected.sort_values("place", ignore_index=True),
    )


def test_find_values_at_ranks_handles_dense_ranges_and_extremes(spark):
    values = np.concatenate(
        [np.arange(5000) + 2**60, [-(2**63), 2**63 - 1], np.arange(-40, 40) ** 3]
    )
    df = to_spark(
        spark, pd.DataFrame({"key": [0] * len(values) + [1], "x": [*values, 17]})
    )
    ranks = [0, 1, 2, 41, 3000, len(values)]

    def select_ranks(group_sizes):
        assert (group_sizes[0], group_sizes[1], group_sizes[2]) == (len(values), 1, 0)
        return {0: ranks, 1: [1], 2: [0]}

    expected = [None, *np.sort(values)[np.array(ranks[1:]) - 1]]
    assert find_values_at_ranks(df, col("key"), col("x"), select_ranks) == {
        0: expected,
        1: [17],
        2: [None],
    }


@pytest.mark.parametrize(
    ("how", "hot_from"), [("inner", 100), ("left", 5), ("left", 1000)]
)
def test_join_lookup_matches_plain_join_above_broadcast_threshold(
    spark, monkeypatch, how, hot_from
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_from)
    monkeypatch.setattr(joins, "PROBE_SHARE", 0.5)
    df = spark.range(900).withColumn(
        "key", expr("CASE WHEN id < 300 THEN 4 WHEN id > 305 THEN id % 90 END")
    )
    lookup_df = spark.range(0, 100, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("extra")
    )
    joined_df = joins.join_lookup(
        df, lookup_df, ["key"], how, row_bytes=joins.BROADCAST_THRESHOLD_BYTES // 3
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(joined_df, "id"),
        to_sorted_pandas(df.join(lookup_df, "key", how), "id"),
    )

"""Tests for Bradley-Terry quality ranking on held-out and edge-case rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    junk,
    make_edge_case_documents,
    prose,
)
from tillwatch.llm.quality import (
    above_quantile,
    fit_bradley_terry,
    filter_by_quality_quantile,
    rank_documents,
    train_from_labels,
    train_from_preferences,
    with_quality,
)
from tillwatch.runtime import records_to_df

IS_GOOD = {doc_id: doc_id % 5 != 0 for doc_id in range(400)}
TEXTS = {
    doc_id: (prose if is_good else junk)(20 + doc_id % 90, doc_id)
    for doc_id, is_good in IS_GOOD.items()
}


def make_labels_df(spark, pairs):
    return records_to_df(
        spark,
        ({"doc_id": key, "quality": label} for key, label in pairs),
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(spark, TEXTS.items())


@pytest.fixture(scope="module")
def model(spark, documents):
    invalid_labels = [(None, 1), (300, None), (301, 7), (9999, 0)]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(IS_GOOD[doc_id])) for doc_id in [*range(200), 0, 1]]
        + invalid_labels,
    )
    return train_from_labels(documents, labels_df, max_documents=150)


def test_bradley_terry_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.7, 0.0])
    first, second = rng.normal(size=(2, 20_000, 3))
    first_wins = (
        rng.random(20_000) < 1 / (1 + np.exp((second - first) @ true_weights))
    )[:, None]
    fitted_weights = fit_bradley_terry(
        np.where(first_wins, first, second), np.where(first_wins, second, first), 1e-6
    )
    np.testing.assert_allclose(fitted_weights, true_weights, atol=0.06)


def test_classifies_held_out_documents(documents, model):
    held_out_rows = rank_documents(documents, model).filter("doc_id >= 200").collect()
    assert (
        np.mean([(row.score >= 0.3) == IS_GOOD[row.doc_id] for row in held_out_rows])
        >= 0.99
    )
    assert np.mean([row.kept == IS_GOOD[row.doc_id] for row in held_out_rows]) >= 0.99


def test_model_trained_on_preferences_ranks_low_quality_documents_last(
    spark, documents
):
    pairs = [{"winner": bad_id + 1, "loser": bad_id} for bad_id in range(0, 200, 5)]
    pairs += [{"winner": 1}, {"winner": 1, "loser": -1}]
    model = train_from_preferences(
        documents, records_to_df(spark, pairs, "winner long, loser long")
    )
    lowest_ranked = (
        with_quality(documents.filter("doc_id >= 200"), model)
        .orderBy("strength")
        .limit(40)
        .collect()
    )
    assert not any(IS_GOOD[row.doc_id] for row in lowest_ranked)


@pytest.mark.parametrize(
    ("share", "kept"), [(0, 10), (0.2, 8), (0.5, 8), (0.6, 4), (1, 0)]
)
def test_quantile_filter_is_exact_and_does_not_split_ties(spark, share, kept):
    scored_df = records_to_df(
        spark,
        ({"strength": x} for x in (-9, -1, 0, 0, 0, 0, 1, 2, 3, 4)),
        "strength double",
    )
    assert scored_df.filter(above_quantile(scored_df, share)).count() == kept


def test_edge_case_rows_are_scored_and_columns_preserved(spark, model):
    ranked_rows = rank_documents(make_edge_case_documents(spark), model).collect()
    assert Counter(row.doc_id for row in ranked_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    scores = {row.doc_id: row.score for row in ranked_rows}
    assert scores[1] == scores[2] and all(0 <= score <= 1 for score in scores.values())
    assert Counter(
        filter_by_quality_quantile(make_edge_case_documents(spark), model, 0).collect()
    ) == Counter(make_edge_case_documents(spark).collect())


def test_trailing_low_quality_text_lowers_score(spark, model):
    texts = [(1, prose(300, 1)), (2, prose(300, 1) + " " + junk(3000, 0))]
    clean_row, corrupted_row = (
        with_quality(make_documents_df(spark, texts), model).orderBy("doc_id").collect()
    )
    assert corrupted_row.score < 0.3 < clean_row.score


def test_single_class_labels_give_equal_scores_and_keep_all_documents(spark, documents):
    ranked_df = rank_documents(
        documents, train_from_labels(documents, make_labels_df(spark, [(1, 1), (2, 1)]))
    )
    assert ranked_df.select(F.round("score", 9), "kept").distinct().collect() == [
        (0.75, True)
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        rank_documents(
            empty_df, train_from_labels(empty_df, make_labels_df(spark, []))
        ).collect()
        == []
    )

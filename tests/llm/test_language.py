"""Tests for the byte-level neural network and the language identification built on it."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tillwatch.llm.byte_network import WINDOW_BYTES, ByteNetwork, split_into_windows
from tillwatch.llm.language import (
    filter_by_predicted_language,
    train_language_model,
    with_language,
)
from tillwatch.runtime import records_to_df

LANGUAGES = sorted(SYLLABLES)


def make_labelled_documents(spark, doc_ids, extra_rows=()):
    rows = [
        {
            "doc_id": i,
            "lang": LANGUAGES[i % 4],
            "text": prose(5 + i % 80, i, LANGUAGES[i % 4]),
        }
        for i in doc_ids
    ]
    return records_to_df(
        spark, [*rows, *extra_rows], "doc_id long, text string, lang string"
    )


@pytest.fixture(scope="module")
def training(spark):
    return make_labelled_documents(
        spark,
        range(300),
        [{"text": "no label"}, {"lang": "xx"}, {"lang": "yy", "text": "123"}],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_documents=200)


def test_windows_cover_every_byte():
    windows, counts = split_into_windows(
        [b"", b"A" * WINDOW_BYTES, b"b" * (WINDOW_BYTES + 1)]
    )
    assert counts.tolist() == [1, 1, 2]
    assert windows.tobytes().replace(b"\0", b"") == b"a" * WINDOW_BYTES + b"b" * (
        WINDOW_BYTES + 1
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(
        *(
            w.astype(float)
            for w in ByteNetwork.untrained(3, np.random.default_rng(0)).weights
        )
    )
    windows = split_into_windows([prose(9, seed).encode() for seed in range(6)])[0]
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        max_grad_idx = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_idx] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_grad_idx], rel=1e-3
        )


def test_identifies_language_of_held_out_documents(spark, model):
    assert model.languages == tuple(LANGUAGES)
    rows = with_language(
        make_labelled_documents(spark, range(1000, 1200)), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99


def test_training_is_independent_of_row_order(training, model):
    retrained_model = train_language_model(
        training.orderBy("text").repartition(3), max_documents=200
    )
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_prediction_uses_full_text(spark, model):
    mixed_text = prose(1000, 0, "fr") + " " + prose(3000, 0, "de")
    [row] = with_language(make_documents_df(spark, [(1, mixed_text)]), model).collect()
    assert row.lang_pred == "de" and row.lang_score == pytest.approx(0.76, abs=0.05)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = with_language(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.lang_score <= 1 and row.score == "mine" for row in rows
    )
    assert {(row.doc_id, row.lang_score) for row in rows if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    }

    filtered_rows = filter_by_predicted_language(
        make_edge_case_documents(spark), model, min_score=0
    ).collect()
    assert Counter(filtered_rows) == Counter(
        row
        for row in make_edge_case_documents(spark).collect()
        if row.doc_id not in (1, 2, 3, 4)
    )


def test_filter_keeps_only_requested_languages(spark, model):
    assert {
        row.lang
        for row in filter_by_predicted_language(
            make_labelled_documents(spark, range(40, 80)), model, ["ru"]
        ).collect()
    } == {"ru"}


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_labelled_documents(spark, []))
    assert with_language(make_labelled_documents(spark, []), model).collect() == []
    assert with_language(make_labelled_documents(spark, [1]), model).select(
        "lang_pred", "lang_score"
    ).collect() == [("und", 0)]

"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a linear function of its text features, and the probability that one document is
preferred to another is the sigmoid of their strength difference. The weights are fitted on a bounded sample of
preference pairs by minimising logistic loss on the pairwise feature differences. Every document is then scored,
and those below a given quantile are filtered out.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    floor,
    lit,
    struct,
    zeroifnull,
)

from tillwatch.functions.draws import SEED, random_uniform
from tillwatch.llm.batches import to_utf8_bytes, with_computed_columns
from tillwatch.llm.sampling import bounded_sample
from tillwatch.llm.text_features import FEATURE_NAMES, extract_text_features
from tillwatch.operators.ordering import find_values_at_ranks
from tillwatch.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TRAINING_DOCUMENTS = 20_000
TRAINING_PAIRS = 50_000
# L2 regularisation on the weights of the standardised features, relative to the loss of one observation.
L2_PENALTY = 0.1
MIN_FEATURE_STD = 0.02
NEWTON_STEPS = 50
# Strengths are quantised to this many steps per unit for ranking; values within the same step tie.
RESOLUTION = 1e6


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the baseline strength (`par`) that documents are scored against."""

    weights: np.ndarray
    par: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each UTF-8 text's strength relative to the baseline and its probability of being preferred to it."""
        strengths = (extract_text_features(texts.to_pylist()) * self.weights).sum(
            axis=1
        ) - self.par
        return strengths, _sigmoid(strengths)


def train_from_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = TRAINING_PAIRS,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a model on at most `max_pairs` pairs of `winner` and `loser` ids.

    The baseline is the mean strength of the compared documents. Pairs with a null or unknown id are ignored. If no
    valid pairs remain, every document scores 0.5.
    """
    non_null_pairs = preferences.select("winner", "loser").dropna()
    pairs = materialize(
        bounded_sample(
            non_null_pairs, random_uniform("preference", "winner", "loser"), max_pairs
        )
    )
    sampled_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features = _collect_document_features(documents, sampled_ids, key, text)
    valid_pairs = [
        (winner, loser)
        for winner, loser in pairs.collect()
        if winner in features and loser in features
    ]
    if not valid_pairs:
        return QualityModel(np.zeros(len(FEATURE_NAMES)), 0.0)
    winners, losers = (
        np.array([features[doc_id] for doc_id in doc_ids])
        for doc_ids in zip(*valid_pairs)
    )
    weights = fit_bradley_terry(winners, losers, L2_PENALTY / len(valid_pairs))
    return QualityModel(weights, float(np.mean((winners + losers) @ weights) / 2))


def train_from_labels(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = TRAINING_DOCUMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a model on random pairs from at most `max_documents` labelled documents, ranking label 1 above label 0.

    The scale and baseline are then calibrated so that a score is the probability of label 1. Other label values and
    labels without a matching document are ignored. Unless both classes are present, every document scores the
    smoothed fraction of label 1.
    """
    labels_df = labels.select(
        col(key).alias("doc_id"), col(label).cast("double").alias("label")
    )
    labels_df = labels_df.filter(col("label").isin(0, 1)).distinct()
    matched_df = labels_df.join(
        documents.select(col(key).alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    sample = materialize(
        bounded_sample(
            materialize(matched_df), random_uniform("quality", "doc_id"), max_documents
        )
    )
    features_by_id = _collect_document_features(
        documents, sample.select("doc_id"), key, text
    )
    rows = sorted(sample.collect())
    is_good = np.array([row.label == 1 for row in rows], bool)
    if is_good.all() or not is_good.any():
        return QualityModel(
            np.zeros(len(FEATURE_NAMES)),
            math.log((1 + np.sum(~is_good)) / (1 + np.sum(is_good))),
        )

    features = np.array([features_by_id[row.doc_id] for row in rows])
    rng = np.random.default_rng(SEED)
    n_pairs = min(TRAINING_PAIRS, 20 * len(rows))
    winners, losers = (
        rng.choice(features[mask], n_pairs) for mask in (is_good, ~is_good)
    )
    weights = fit_bradley_terry(winners, losers, L2_PENALTY / len(rows))

    strengths = features @ weights
    midpoint = (strengths[is_good].mean() + strengths[~is_good].mean()) / 2
    margins = (
        np.column_stack([strengths - midpoint, -np.ones(len(rows))])
        * np.where(is_good, 1, -1)[:, None]
    )
    scale, shift = _minimise_logistic_loss(margins, L2_PENALTY / len(rows))
    return QualityModel(scale * weights, float(scale * midpoint + shift))


def fit_bradley_terry(
    winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit Bradley-Terry weights to row-aligned feature matrices of winners and losers."""
    feature_std = np.maximum(
        np.concatenate([winners, losers]).std(axis=0), MIN_FEATURE_STD
    )
    return (
        _minimise_logistic_loss((winners - losers) / feature_std, penalty) / feature_std
    )


def with_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add `strength` and `score` (0 to 1) columns, computed from the full text only. Null text is scored as empty."""
    return with_computed_columns(
        documents, to_utf8_bytes(text), "strength double, score double", model.judge
    )


def above_quantile(
    scored_df: DataFrame, reject_fraction: float | None = None
) -> Column:
    """Build a filter condition that drops the lowest `reject_fraction` of rows by strength, using an exact quantile.

    The fraction defaults to the expected fraction of bad documents, the mean of 1 - score. Rows tied at the cutoff
    are kept. `scored_df` is read more than once, so it should be materialised.
    """
    if reject_fraction is None:
        reject_fraction = scored_df.agg(zeroifnull(avg(1 - col("score")))).first()[0]
    if not 0 <= reject_fraction <= 1:
        raise ValueError("the rejected share must lie between 0 and 1")
    quantised_strength = floor(col("strength") * RESOLUTION)

    def get_cutoff_rank(group_sizes: dict[int, int]) -> dict[int, list[int]]:
        rank = math.floor(round(reject_fraction * group_sizes[0], 6)) + 1
        return {0: [rank if rank <= group_sizes[0] else 0]}

    (cutoff,) = find_values_at_ranks(
        scored_df, lit(0), quantised_strength, get_cutoff_rank
    )[0]
    return lit(False) if cutoff is None else quantised_strength >= cutoff


def rank_documents(
    documents: DataFrame,
    model: QualityModel,
    reject_fraction: float | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `strength`, `score` and a `kept` flag from `above_quantile`."""
    texts = documents.select(col(key).alias("doc_id"), col(text).alias("text"))
    scored_df = materialize(with_quality(texts, model).drop("text"))
    return scored_df.withColumn("kept", above_quantile(scored_df, reject_fraction))


def filter_by_quality_quantile(
    documents: DataFrame,
    model: QualityModel,
    reject_fraction: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the documents that pass `above_quantile`, unchanged. Texts are scored twice to avoid shuffling them."""
    scored_df = with_quality(
        documents.select(struct("*").alias("document"), col(text).alias("text")), model
    )
    meets_cutoff = above_quantile(
        materialize(scored_df.select("strength", "score")), reject_fraction
    )
    return scored_df.filter(meets_cutoff).select("document.*")


def _collect_document_features(
    documents: DataFrame, sample: DataFrame, key: str, text: str
) -> dict[object, np.ndarray]:
    """Collect the features for a bounded sample of `doc_id`s. Duplicate ids are resolved deterministically."""
    texts = documents.select(
        col(key).alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    sampled_texts = texts.join(broadcast(sample), "doc_id", "left_semi")

    def extract_feature_bytes(values: pa.Array) -> list[list[bytes]]:
        return [[row.tobytes() for row in extract_text_features(values.to_pylist())]]

    features_df = with_computed_columns(
        sampled_texts, col("text"), "features binary", extract_feature_bytes
    )
    rows = features_df.groupBy("doc_id").agg(F.min("features")).collect()
    return {doc_id: np.frombuffer(features) for doc_id, features in rows}


def _minimise_logistic_loss(margins: np.ndarray, penalty: float) -> np.ndarray:
    """Find the w that minimises mean(log(1 + exp(-row . w))) + penalty * |w|^2 / 2, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -margins @ weights).mean()
            + penalty * (weights @ weights) / 2
        )

    weights = np.zeros(margins.shape[1])
    for _ in range(NEWTON_STEPS):
        residuals = _sigmoid(-margins @ weights)
        gradient = penalty * weights - residuals @ margins / len(margins)
        hessian = (margins.T * (residuals * (1 - residuals))) @ margins / len(
            margins
        ) + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

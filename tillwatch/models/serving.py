"""Scoring service predictions for payments, JSON requests and form entries.

Prediction requires no shuffle and works the same on batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, greatest, transform, when

from tillwatch.functions.numeric import all_finite, count_missing
from tillwatch.models.fraud_model import SERVING_THRESHOLD, FraudModel
from tillwatch.operators.forms import FORM_FIELDS, OK, validate_entries
from tillwatch.operators.metrics import is_predicted_fraud
from tillwatch.operators.requests import ALIGNED, align_requests
from tillwatch.operators.selection import take_first_by_id
from tillwatch.schema import AMOUNT_COL, ID_COL, TIME_COL

PROBABILITY = "fraud_probability"
SCORED = "scored"

# Form entries with an amount above this limit get a fixed fraud probability, overriding the model's score.
OVERRIDE_AMOUNT = 10_000
OVERRIDE_PROBABILITY = 0.9

# Labels displayed on the form for each outcome.
FRAUD_VERDICT = "FRAUDULENT TRANSACTION"
NORMAL_VERDICT = "NORMAL TRANSACTION"

EXAMPLE_ROWS = 5


def predict_payments(payments_df: DataFrame, model: FraudModel) -> DataFrame:
    """Add probability and decision columns, plus `n_filled`: the number of missing features imputed as 0."""
    present_cols = [name for name in model.features if name in payments_df.columns]
    n_filled = count_missing(present_cols) + (len(model.features) - len(present_cols))
    return model.with_score(payments_df, PROBABILITY).withColumns(
        {"n_filled": n_filled, **_build_decision_columns(model)}
    )


def predict_requests(requests_df: DataFrame, model: FraudModel) -> DataFrame:
    """Add a `status` column, plus probabilities and decisions for requests whose status is "scored"."""
    is_aligned = col("status") == ALIGNED
    scored_df = model.with_score(
        align_requests(requests_df, model.features), PROBABILITY
    ).select(
        *requests_df.columns,
        when(is_aligned, SCORED).otherwise(col("status")).alias("status"),
        when(is_aligned, col(PROBABILITY)).alias(PROBABILITY),
    )
    return scored_df.withColumns(_build_decision_columns(model))


def predict_form_entries(
    entries_df: DataFrame, model: FraudModel, override_above: float = OVERRIDE_AMOUNT
) -> DataFrame:
    """Validate and score form entries, adding `accepted` and either a verdict with probabilities or a `reason`.

    The form collects only time and amount, so all other features default to 0.
    """
    is_accepted = col("accepted")
    probability = col(PROBABILITY)
    feature_cols = {
        field.feature: when(is_accepted, col("checks")[index].parsed_value)
        for index, field in enumerate(FORM_FIELDS)
    }
    validated_df = (
        validate_entries(entries_df)
        .withColumnRenamed("entry_valid", "accepted")
        .withColumns(feature_cols)
    )

    is_overridden = col(AMOUNT_COL) > override_above
    failed_checks = F.filter("checks", lambda check: check.outcome != OK)
    reasons = transform(
        failed_checks, lambda check: concat_ws(": ", check.field_name, check.outcome)
    )
    scored_df = model.with_score(validated_df, PROBABILITY).select(
        *entries_df.columns,
        is_accepted,
        when(~is_accepted, array_join(reasons, ", ")).alias("reason"),
        col(TIME_COL).alias("user_time"),
        col(AMOUNT_COL).alias("user_amount"),
        is_overridden.alias("overridden"),
        when(is_overridden, OVERRIDE_PROBABILITY)
        .when(is_accepted, probability)
        .alias(PROBABILITY),
    )
    is_fraud = is_predicted_fraud(PROBABILITY)
    return scored_df.withColumns(
        {
            **_build_decision_columns(model),
            "confidence_pct": 100 * greatest(probability, 1 - probability),
            "verdict": when(is_fraud, FRAUD_VERDICT).when(~is_fraud, NORMAL_VERDICT),
        }
    )


def build_input_example(payments_df: DataFrame, model: FraudModel) -> DataFrame:
    """Score the first `EXAMPLE_ROWS` payments whose features are all finite, to be stored with the model."""
    complete_df = payments_df.filter(all_finite(model.features)).select(
        ID_COL, *model.features
    )
    scored_df = predict_payments(
        take_first_by_id(complete_df, EXAMPLE_ROWS, "example_no"), model
    )
    return scored_df.select("example_no", ID_COL, *model.features, "prediction")


def _build_decision_columns(model: FraudModel) -> dict[str, Column]:
    return {
        "normal_probability": 1 - col(PROBABILITY),
        "prediction": is_predicted_fraud(PROBABILITY).cast("int"),
        "is_fraud": is_predicted_fraud(PROBABILITY),
        "flagged": col(PROBABILITY) >= SERVING_THRESHOLD,
        "tuned_prediction": (col(PROBABILITY) >= model.threshold).cast("int"),
    }

"""Column names and schema definitions for the payment tables."""

from collections.abc import Iterable

ID_COL = "txn_id"
MERCHANT_COL = "merchant_id"
TIME_COL = "time_s"
AMOUNT_COL = "amount"
LABEL_COL = "class_label"
SCORE_COL = "score"
VERSION_COL = "model_version"

NORMAL = 0
FRAUD_LABEL = 1

COMPONENT_COLS = tuple(f"v{index}" for index in range(1, 29))
FEATURE_COLS = (TIME_COL, *COMPONENT_COLS, AMOUNT_COL)
FEATURE_AND_LABEL_COLS = (*FEATURE_COLS, LABEL_COL)

# Columns that identify or timestamp a payment. These are never used as model features.
METADATA_COLS = (ID_COL, MERCHANT_COL, "event_ts", "sent_ts", "origin")

# Maps internal column names to the raw names used in CSV headers and JSON requests.
RAW_COLUMN_NAMES = {
    TIME_COL: "Time",
    **{component: component.upper() for component in COMPONENT_COLS},
    AMOUNT_COL: "Amount",
    LABEL_COL: "Class",
}

PAYMENT_VALUES_SCHEMA = ", ".join(
    [*(f"{feature} double" for feature in FEATURE_COLS), f"{LABEL_COL} int"]
)

# Streaming reads cannot infer a schema, so every table that can be read as a stream declares one here.
STREAM_SCHEMAS = {
    "live_txns": (
        "txn_id bigint, merchant_id bigint, event_ts timestamp_ntz, sent_ts timestamp_ntz, "
        + PAYMENT_VALUES_SCHEMA
    ),
    "score_requests": "request_id bigint, request_ts timestamp_ntz, payload string",
    "form_entries": "entry_id bigint, entry_ts timestamp_ntz, time_text string, amount_text string",
    "prediction_log": (
        "prediction_id bigint, model_version bigint, merchant_id bigint, scored_ts timestamp_ntz, "
        "amount double, score double, class_label int"
    ),
    "run_records": (
        "record_id bigint, study_id bigint, trial_no int, entry_kind string, entry_name string, "
        "entry_text string, logged_ts timestamp_ntz"
    ),
}

# State tables written by training jobs. All of them are empty in a new installation.
STATE_SCHEMAS = {
    "training_runs": (
        "run_id bigint, finished_ts timestamp_ntz, trigger_type string, num_samples bigint, "
        "num_features int, fraud_rate double, feature_names array<string>, "
        "auc_roc double, precision_fraud double, recall_fraud double, f1_fraud double"
    ),
    "model_versions": (
        "model_version bigint, current_stage string, study_id bigint, storage_location string, "
        "created_ts timestamp_ntz"
    ),
    "model_nodes": (
        "model_version bigint, tree_no int, node_no int, is_leaf boolean, split_feature string, "
        "split_at double, n_samples bigint, fraud_share double"
    ),
}
STATE_KEYS = {
    "training_runs": "run_id",
    "model_versions": VERSION_COL,
    "model_nodes": VERSION_COL,
}


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return `columns` without the metadata and label columns, preserving order."""
    return [name for name in columns if name != LABEL_COL and name not in METADATA_COLS]

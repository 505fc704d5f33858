"""A complete set of small input tables covering edge cases.

All data is synthetic, including the deliberately malformed CSV lines and JSON payloads.
"""

import math
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.support import make_payments, write_table
from tillwatch.schema import FEATURE_COLS, RAW_COLUMN_NAMES

START = datetime(2026, 3, 7, 20, 30, 0, 999_000)
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

NUMERIC_STRINGS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "1000",
        "1000.01",
        "-1",
        ".5",
        "5.",
        ".",
        "-",
        "+7",
        " 12 ",
        "\t12",
        "12\n",
    ),
    *(
        "1e3",
        "1E-2",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "0x1p3",
        "1d",
        "1f",
        "1,200",
        "١٢",
        "１２",
    ),
    *(
        "$1,200.5.1",
        "12-3",
        "--4",
        "1.005",
        "-2.675",
        "0.0049",
        "10000",
        "10000.01",
        "1000000",
        "1000001",
    ),
    *("9" * 60 + ".995", "9" * 400, "0" * 80 + "1.125"),
]

PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        " { } ",
        '[{"V1": 1}]',
        "Amount=3",
        "{'V1': 1}",
    ),
    *(
        '{"V1": 1',
        '{"V1": 1,}',
        '{"V1": 01}',
        '{"V1": .5}',
        '{"V1": +1}',
        "{V1: 1}",
        '{"V1": NaN}',
    ),
    *(
        '{"V1": 1} trailing',
        '{"V1": 1}{"V2": 2}',
        '{"V1": 1},{"end": 0}]}',
        '{"V1": 1}],"items":[{"V1": 2}',
    ),
    *(
        '{"V1": "a\\qb"}',
        '{"note": "a\\qb", "V1": 1}',
        '{"note": "tab\there"}',
        '{"note": [1, }, "V1": 1}',
    ),
    *(
        '{"other": 1}',
        '{"": 1}',
        '{"v1": 5, "amount": 9}',
        '{" V1": 5}',
        '{"V1": null}',
        '{"\\u00561": 4}',
    ),
    *(
        '{"V1": true, "V2": false}',
        '{"V1": "true"}',
        '{"V1": "\\u0074rue"}',
        '{"V1": "null"}',
        '{"V1": ""}',
    ),
    *(
        '{"V1": " 1.5 ", "Amount": "+2e2"}',
        '{"V1": "1d"}',
        '{"V1": "NaN"}',
        '{"V1": 1e999}',
        '{"V1": -0}',
    ),
    *(
        '{"V1": [1]}',
        '{"V1": {"V1": 1}}',
        '{"extra": {"V1": 9, "V1": 8}}',
        '{"V1": 123456789012345678901234}',
    ),
    *(
        '{"V1": 1, "V1": 3}',
        '{"V1": "bad", "V1": 3}',
        '{"V1": 3, "V1": null}',
        '{"x": 1, "x": 2, "y": null}',
    ),
    *(
        '\n{ "Time" :\t2.5E+1 ,\r\n"Amount" : 700 }\n',
        '{"note": "say \\"V1\\": 9 \\\\", "V1": 2}',
    ),
    '{"note": "' + 'größe \\" ' * 3000 + '", "Amount": 501}',
]

CSV_EXPORTS = [
    [
        "Class,Amount,Memo,Time,V2,V2",
        *(
            '1,5.5,"a, ""b""",3,7,8',
            '0.0," 1e2 ",,NA,NaN,x',
            "1.0,null,,,,",
            "",
            " ",
            ",,,,,",
            "2,1,,1,1,1",
        ),
        *(
            "0.5,1,,1,1,1",
            "0,abc,,1,1,1",
            "0,1e999,,1,1,1",
            "0,nan,,1,1,1",
            '0,1,"open,1,1,1',
            "0,1,,1,1",
        ),
        *(
            '0,1,a"b,1,1,1',
            '0,1,"a"b,1,1,1',
            "0,1,,1,1,1,1",
            "Class,Amount,Memo,Time,V2,V2",
            "-0,1,,1,1,1",
        ),
        '0,1,"' + 'long, "" ' * 5000 + '",1,1,1',
    ],
    ['"Time","Amount","Class"', "1,2,0", "1,2,0"],
    ["Time,Amount,Class"],
    ["Time,amount,Class", "1,2,1"],
    ["Time,Amount, Class,é,Z,,Z", "1,2,1,0,0,0,0"],
    ["", "1,2,1"],
    [None, "1,2,1"],
    ['"Time,Amount,Class', "1,2,1"],
    ["Time,Amount,Class", "1,2,0", "1,2,3"],
    [",".join(RAW_COLUMN_NAMES.values()), ",".join(["1"] * 31), ",".join(["0"] * 31)],
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all ten input tables to `output_dir`."""
    builders = {
        "card_txns": _make_history_table,
        "live_txns": _make_live_table,
        "csv_lines": _make_exports_table,
        "score_requests": _make_requests_table,
        "form_entries": _make_form_entries_table,
        "prediction_log": _make_predictions_table,
        "run_records": _make_run_records_table,
        "training_runs": training_runs,
        "model_versions": model_versions,
        "model_nodes": model_nodes,
    }
    for name, build in builders.items():
        write_table(output_dir, name, build())


def training_runs(fraud_rate: float = 0.2, **metrics: float | None) -> pa.Table:
    """Build two training runs, the first of which is the baseline."""
    metrics = {
        "auc_roc": None,
        "precision_fraud": 0.3,
        "recall_fraud": None,
        "f1_fraud": None,
    } | metrics
    return pa.table(
        {
            "run_id": [9, 4],
            "finished_ts": _make_timestamps(2),
            "trigger_type": [None, "manual"],
            "num_samples": [100, 90],
            "num_features": pa.array([30, 29], pa.int32()),
            "fraud_rate": [fraud_rate, 0.5],
            "feature_names": [[RAW_COLUMN_NAMES[name] for name in FEATURE_COLS]] * 2,
            **{name: [value, 0.99] for name, value in metrics.items()},
        }
    )


def model_versions() -> pa.Table:
    """Build a model registry that serves version 2: version 3 has no tree nodes and version 4 is in Staging."""
    return pa.table(
        {
            "model_version": [3, 1, 4, 2],
            "current_stage": ["Production", "Production", "Staging", "Production"],
            "study_id": [None, 1, 1, 77],
            "storage_location": ["nowhere"] * 4,
            "created_ts": _make_timestamps(4),
        }
    )


def model_nodes() -> pa.Table:
    """Build the tree nodes. Versions 2 and 4 are identical and predict fraud if v1 > 1; version 1 is a single leaf."""
    serving_nodes = [
        *(
            (0, 1, False, "v1", 1.0, 100, 0.25),
            (0, 2, True, "", 0.0, 75, 0.0),
            (0, 3, True, "", 0.0, 25, 1.0),
        ),
        *((7, 1, False, "amount", 500.0, 100, 0.25), (7, 3, True, "", 0.0, 10, 1.0)),
        *((7, 2, False, "time_s", 0.0, 90, 0.1875), (7, 4, True, "", 0.0, 45, 0.125)),
        (7, 5, True, "", 0.0, 45, 0.25),
    ]
    rows = [
        (1, 1, 1, True, "", 0.0, 10, 0.5),
        *((version, *node) for version in (2, 4) for node in serving_nodes),
    ]
    names = "model_version tree_no node_no is_leaf split_feature split_at n_samples fraud_share".split()
    return _table_from_rows(rows, names, int32=["tree_no", "node_no"])


def _table_from_rows(rows: list[tuple], names: list[str], int32: list[str]) -> pa.Table:
    columns = dict(zip(names, zip(*rows, strict=True), strict=True))
    return pa.table(
        {
            name: pa.array(values, pa.int32() if name in int32 else None)
            for name, values in columns.items()
        }
    )


def _make_timestamps(count: int, interval_minutes: int = 60) -> list[datetime]:
    return [START + timedelta(minutes=interval_minutes * step) for step in range(count)]


def _with_duplicates(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table[2:9], table[3:4]])


def _make_payment_columns(seed: int) -> dict[str, list]:
    columns = make_payments(60, 20, seed=seed).to_dict("list")
    for i, (name, value) in enumerate(
        zip(
            ["amount"] * 4 + ["time_s"] * 4 + ["v1"] * 4,
            cycle(NULL_AND_NON_FINITE_VALUES),
        )
    ):
        columns[name][i] = value
    columns["amount"][12:16] = [-1.0, -0.5, 30_000.0, -0.0]
    columns["time_s"][16] = -5.0
    columns["v1"][17] = 1.0
    columns["v5"] = [0.1] * 80
    columns["v6"] = [None] * 79 + [math.nan]
    columns["v7"] = [2.5] + [None] * 79
    columns["v8"] = [value + 1e6 for value in columns["v8"]]
    columns["v9"] = [4.0] * 40 + columns["v9"][40:]
    columns["v10"] = columns["v10"][:40] + [None] * 40
    columns["class_label"][20:23] = [None, 2, -1]
    merchant_ids = [(None, 7, 7, 7, 8, i)[i % 6] for i in range(80)]
    return {"txn_id": columns.pop("txn_id"), "merchant_id": merchant_ids} | columns


def _to_payments_table(columns: dict[str, list]) -> pa.Table:
    return pa.table(
        columns | {"class_label": pa.array(columns["class_label"], pa.int32())}
    )


def _make_history_table() -> pa.Table:
    columns = {
        name: values + [values[0], values[30], values[30]]
        for name, values in _make_payment_columns(1).items()
    }
    columns["txn_id"][-3:] = [-7, 2**40, 1]
    columns["amount"][-3] = math.nan
    columns["merchant_id"][-2:] = [99, 98]
    return _to_payments_table(columns)


def _make_live_table() -> pa.Table:
    columns = _make_payment_columns(2)
    columns["class_label"][76:] = [None] * 4
    id_columns = {name: columns.pop(name) for name in ("txn_id", "merchant_id")}
    return _with_duplicates(
        _to_payments_table(
            id_columns
            | {"event_ts": _make_timestamps(80), "sent_ts": _make_timestamps(80)}
            | columns
        )
    )


def _make_exports_table() -> pa.Table:
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(CSV_EXPORTS)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return _table_from_rows(rows, ["file_id", "line_no", "raw_line"], int32=[])


def _make_requests_table() -> pa.Table:
    count = len(PAYLOADS)
    return _with_duplicates(
        pa.table(
            {
                "request_id": range(count),
                "request_ts": _make_timestamps(count),
                "payload": PAYLOADS,
            }
        )
    )


def _make_form_entries_table() -> pa.Table:
    pairs = [
        pair
        for text in NUMERIC_STRINGS
        for pair in ((text, "600"), ("0", text), ("1", text))
    ]
    rows = [(entry_id, START, *pair) for entry_id, pair in enumerate(pairs)]
    return _with_duplicates(
        _table_from_rows(
            rows, ["entry_id", "entry_ts", "time_text", "amount_text"], int32=[]
        )
    )


def _make_predictions_table() -> pa.Table:
    rng = np.random.default_rng(3)
    tied_predictions = zip(
        (rng.integers(0, 21, 120) / 20).tolist(),
        rng.integers(0, 2, 120).tolist(),
        strict=True,
    )
    predictions = [
        *((1, score, label) for score, label in tied_predictions),
        *((1, score, 1) for score in (*NULL_AND_NON_FINITE_VALUES, -1.0, 1.5, -0.0)),
        *((1, 0.7, label) for label in (None, 2)),
        *((2, step / 10, 0) for step in range(1, 8)),
        *((3, 0.5, label) for label in (0, 1, 1)),
        *((4, 0.05, 1), (5, None, 1)),
    ]
    amounts = cycle([*range(11), None, math.nan, math.inf])
    merchant_ids = cycle([7, 7, 8, None, 9])
    rows = [
        (
            prediction_id,
            version,
            next(merchant_ids),
            scored_ts,
            None if version == 4 else next(amounts),
            score,
            label,
        )
        for prediction_id, (scored_ts, (version, score, label)) in enumerate(
            zip(_make_timestamps(200, 20), predictions, strict=False)
        )
    ]
    names = "prediction_id model_version merchant_id scored_ts amount score class_label".split()
    return _with_duplicates(_table_from_rows(rows, names, int32=["class_label"]))


def _make_run_records_table() -> pa.Table:
    """Build the run records from (study_id, trial_no, kind, name, text, hours after START) tuples."""
    entries = [
        *(
            (1, 0, "metric", "auc_roc", "0.9", 1),
            (1, 0, "metric", "recall_fraud", "0.9", 1),
        ),
        *(
            (2, 0, "metric", "auc_roc", " 8.5e-1 ", 1),
            (2, 0, "metric", "recall_fraud", ".8", 1),
        ),
        *((2, 0, "metric", "cv_mean_auc", "0", 1), (2, 3, "tag", "note", "late", 9)),
        *(
            (3, 0, "metric", "auc_roc", "0.95", 5),
            (3, 0, "metric", "auc_roc", "0.1", 4),
        ),
        *(
            (3, 0, "metric", "recall_fraud", "0.1", 5),
            (3, 0, "metric", "recall_fraud", "0.85", 5),
        ),
        *(
            (3, 0, "metric", "cv_mean_auc", "0.7", 5),
            (3, 0, "param", "auc_roc", "0", 6),
        ),
        *((4, 0, "metric", "auc_roc", "0.9", 1), (4, 0, "metric", "auc_roc", None, 2)),
        *(
            (4, 0, "metric", "recall_fraud", "nan", 1),
            (4, 0, "metric", "AUC_ROC", "1", 3),
        ),
        *(
            (5, 0, "metric", "auc_roc", "0.9", 1),
            (5, 0, "metric", "recall_fraud", "0.78", 1),
        ),
        *(
            (6, 2, "metric", "val_recall", "0.50", 1),
            (6, 1, "metric", "val_recall", "0.5", 1),
        ),
        *(
            (6, 3, "metric", "val_recall", "inf", 1),
            (6, 0, "metric", "val_recall", "1", 1),
        ),
        *(
            (6, 1, "param", "max_depth", " 07", 1),
            (6, 1, "metric", "val_auc", "oops", 1),
        ),
        *(
            (6, 1, "param", "threshold", "0.2", 1),
            (6, 1, "param", "threshold", None, 2),
        ),
        *(
            (6, 1, "tag", "class_weight", "none", 1),
            (7, 1, "param", "val_recall", "1", 1),
        ),
    ]
    rows = [
        (record_id, *entry[:5], START + timedelta(hours=entry[5]))
        for record_id, entry in enumerate(entries)
    ]
    names = (
        "record_id study_id trial_no entry_kind entry_name entry_text logged_ts".split()
    )
    return _with_duplicates(_table_from_rows(rows, names, int32=["trial_no"]))

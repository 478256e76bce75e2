"""Build a copy of the sample tables with edge-case rows added. All added values are synthetic."""

import json
import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift.sources.tables import SCHEMAS
from tests.support import read_records

MONEY_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    99.99,
    100.0,
    200000.0,
    1e12,
]
TYPES = [
    None,
    "",
    "transfer",
    " TRANSFER",
    "TRANSFER",
    "CASH_OUT",
    'it\'s "odd" \\',
    "Ａ",
    "\U0001f4b8",
]
NAMES = [None, "", "M", "m1", " M1", "Μ1", "C" * 2000]
STEPS = [None, -(2**31), -169, -25, -24, -1, 0, 5, 6, 21, 22, 119, 120, 2**31 - 1]

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"
# Synthetic edge-case and deliberately malformed CSV lines, each with its expected status.
CSV_LINES = [
    ("1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0", "accepted"),
    ("1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0\r", "accepted"),
    (' +2 ," A,""B"" ", -1.5E+3 ,"",.5,5.,NA,NaN,NULL,"1"', "accepted"),
    (",,,,,,,,,", "accepted"),
    ('-2147483648,nan,1e-400,"' + "x," * 20_000 + '",1,1,null,1,1,007', "accepted"),
    ('1,"' + 'a""' * 20_000 + '",1,C1,1,1,M1,1,1,0', "accepted"),
    ('1,paid "in full" today,1,5" disk,1,1,"a""b"c,1,1,0', "accepted"),
    ('1,"""",1,""",""",1,1,a""b,1,1,0', "accepted"),
    (None, "blank"),
    ("", "blank"),
    ("\r", "blank"),
    (" ", "bad_shape"),
    ('"x",' * 20_000, "bad_shape"),
    ("1,PAYMENT,9.5,C1,10,0.5,M1,0,0", "bad_shape"),
    ("1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0,", "bad_shape"),
    ('1,PAYMENT,9.5,C1,10,0.5,M1,0,0,"0', "bad_shape"),
    ('x,PAYMENT,9.5,"C1"",10,0.5,M1,0,0,0', "bad_shape"),
    (HEADER, "bad_number"),
    ("1.0,PAYMENT,9.5,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("2147483648,PAYMENT,9.5,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("1,PAYMENT,Infinity,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("1,PAYMENT,9.5d,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("1,PAYMENT, NaN,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("1,PAYMENT, ,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("\t1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0", "bad_number"),
    ("1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0\r\r", "bad_number"),
]

# Synthetic metadata documents, including malformed JSON and incorrectly typed fields.
METADATA = {
    "none_linear": '{"metrics": {"f1_score": 0.99}} trailing',
    "none_rbf": '[{"metrics": {"f1_score": 0.99}}]',
    "none_poly": json.dumps(
        {
            "training_date": 7,
            "test_samples": "5",
            "metrics": {"f1_score": "0.99", "pr_auc": 1},
        }
    ),
    "none_sigmoid": json.dumps(
        {"training_samples": 1.5, "metrics": [0.99], "confusion_matrix": None}
    ),
    "smote_poly": "",
    "smote_sigmoid": "{}",
    "undersample_rbf": json.dumps({"metrics": {"f1_score": 0.95}}),
    "smotetomek_linear": json.dumps({"metrics": {"f1_score": 9.5e-1}}),
}


def write_edge_case_tables(source_dir, target_dir):
    """Copy the tables from ``source_dir`` to ``target_dir``, adding the edge-case rows."""
    rng = random.Random(7)
    tables = {name: read_records(source_dir, name) for name in SCHEMAS}
    tables["payments"] += [_random_payment(rng, txn_id) for txn_id in range(-100, 150)]
    tables["csv_lines"] += _csv_lines()
    tables["stored_predictions"] += _predictions(rng)
    tables["prepared_rows"] += _prepared_rows(tables["prepared_rows"])
    tables["fit_log"] += [
        {
            "fit_id": fit_id,
            "resampling": "none",
            "kernel": "rbf",
            "training_time": training_time,
            "finished_at": finished_at,
        }
        for fit_id, training_time, finished_at in [
            (900, 4.0, datetime(2031, 3, 9, 2, 30, 0, 750_000)),
            (901, None, datetime(2031, 3, 9, 2, 30, 0, 750_000)),
            (902, 9.0, datetime(2020, 1, 1)),
        ]
    ]
    for bundle in tables["model_bundles"]:
        bundle["metadata_json"] = METADATA.get(
            bundle["model_name"], bundle["metadata_json"]
        )
    for vector in tables["support_vectors"]:
        if vector["model_name"] in ("none_linear", "none_poly"):
            vector["model_name"] = "withdrawn"
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            f"{target_dir}/{name}.parquet",
            row_group_size=400,
        )


def _random_payment(rng, txn_id):
    balance_cols = (
        "oldbalanceorg",
        "newbalanceorig",
        "oldbalancedest",
        "newbalancedest",
    )
    return {name: rng.choice(MONEY_VALUES) for name in ("amount", *balance_cols)} | {
        "txn_id": txn_id,
        "step": rng.choice(STEPS),
        "txn_type": rng.choice(TYPES),
        "nameorig": rng.choice(NAMES),
        "namedest": rng.choice(NAMES),
        "isfraud": rng.choice([None, -1, 0, 1, 2]),
    }


def _csv_lines():
    texts = [text for text, _ in CSV_LINES]
    headers = {
        "sound.csv": HEADER,
        "": HEADER + "\r",
        "lower.csv": HEADER.lower(),
        "null.csv": None,
        "q.csv": '"',
    }
    files = [(name, enumerate([header, *texts], 1)) for name, header in headers.items()]
    files += [("headless.csv", enumerate(texts, 2)), ("empty.csv", [(1, HEADER)])]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, rows in files
        for line_no, text in rows
    ]
    return lines + lines[:30]


def _predictions(rng):
    cases = {
        ("adasyn", "rbf"): (
            [0, 1],
            [0.0, 0.1, 0.5, 0.7, 1.0, 1e-300, 1 - 1e-16, None, math.nan],
        ),
        ("SMOTE", "rbf"): ([0], [0.2, 0.4]),
        ("", "linear"): ([1], [0.2, 0.4]),
        ("none", "laplace"): ([0, 1], [None, math.nan]),
    }
    rows = [
        {
            "txn_id": txn_id,
            "resampling": resampling,
            "kernel": kernel,
            "label": rng.choice(labels),
            "margin": rng.choice([None, -1.0, 0.0, 2.5]),
            "prediction": rng.choice(labels),
            "probability": rng.choice(probabilities),
        }
        for (resampling, kernel), (labels, probabilities) in cases.items()
        for txn_id in range(100, 170)
    ]
    return rows + rows[:1] * 500


def _prepared_rows(rows):
    fraud_row = next(
        row
        for row in rows
        if (row["resampling"], row["split"], row["label"]) == ("none", "train", 1)
    )
    duplicate_rows = [fraud_row | {"label": i % 2} for i in range(16)]
    zero_variance_rows = [
        {"resampling": "flat", "split": "train", "label": 0, "features": [0.1] * 27}
    ] * 3
    edge_case_key_rows = [
        fraud_row | {"resampling": name} for name in ("", "NONE", "a/b=c %2F*", "007")
    ]
    return [
        row | {"row_id": -i}
        for i, row in enumerate(
            duplicate_rows + zero_variance_rows + edge_case_key_rows
        )
    ]

"""Small input tables covering edge cases that commonly break jobs.

All names, amounts and malformed strings are synthetic. The data is skewed: one receiver and one
sender each account for a third of the rows. One transaction is duplicated dozens of times, and
every nullable column contains nulls.
"""

import random
from datetime import UTC, datetime, timedelta

from ledgerlens.schema import EXPORT_HEADER, METRIC_COLUMNS, TRANSACTION_COLUMNS
from tests.support import write_tables

EDGE_CASE_NAMES = [
    None,
    "",
    "c1",
    "C1\t",
    "C1 ",
    "Zoë",
    "Ａ",
    "\U0001f600",
    "N" * 1200,
    "a,b",
]
EDGE_CASE_TYPES = [None, "", "transfer", "CASH_OUT\t", "REVERSAL"]
EDGE_CASE_STEPS = [None, None, 0, -1, -30, 24, 168]
MALFORMED_NUMBERS = ["n/a", " ", "1,204.50", "１２", "--", "1e", "\x017"]
FILE_NAMES = ["big.csv"] * 4 + ["a b+c%20*~.csv", "_dir/=ü.csv", ""]
FIRST_INGEST_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def _maybe_inject(rng, probability, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_account_name(rng, hot_key):
    return _maybe_inject(
        rng,
        1 / 3,
        [hot_key],
        _maybe_inject(rng, 0.2, EDGE_CASE_NAMES, f"C{rng.randrange(60)}"),
    )


def _random_transaction(rng, steps):
    amount = _maybe_inject(
        rng, 0.3, [0.0, 100.0, 2500.0], round(rng.lognormvariate(6, 1.2), 2)
    )
    sender_balance = _maybe_inject(
        rng, 0.4, [0.0, amount], round(rng.uniform(0, 9000), 2)
    )
    receiver_balance = _maybe_inject(
        rng, 0.3, [0.0, -0.0], round(rng.uniform(0, 9000), 2)
    )
    txn_type = rng.choice(
        ["TRANSFER", "TRANSFER", "CASH_OUT", "CASH_OUT", "PAYMENT", "DEBIT"]
    )
    values = [
        _maybe_inject(rng, 0.1, EDGE_CASE_STEPS, rng.choice(steps)),
        _maybe_inject(rng, 0.06, EDGE_CASE_TYPES, txn_type),
        amount,
        _random_account_name(rng, "SENDS"),
        sender_balance,
        max(round(sender_balance - amount, 2), 0.0),
        _random_account_name(rng, "COLLECTS"),
        receiver_balance,
        _maybe_inject(
            rng, 0.2, [receiver_balance], round(receiver_balance + amount, 2)
        ),
        int(rng.random() < (0.3 if amount > 1000 else 0.05)),
        _maybe_inject(rng, 0.1, [1, 1, 2, -1], 0),
    ]
    fields = zip(TRANSACTION_COLUMNS, values, strict=True)
    return {name: _maybe_inject(rng, 0.03, [None], value) for name, value in fields}


def _to_raw_record(rng, transaction):
    def format_value(value):
        if value is None:
            return None
        if isinstance(value, str):
            return _maybe_inject(rng, 0.1, [f" {value}  "], value)
        if isinstance(value, int):
            variants = [f"{value:+04d}", f"\t{value} ", f"{value}.0", "99999999999"]
        else:
            variants = [f"{value:.12E}", f" {value}\t", f"{value:.4f}", "NaN"]
        return _maybe_inject(
            rng, 0.02, MALFORMED_NUMBERS, _maybe_inject(rng, 0.08, variants, str(value))
        )

    return {name: format_value(transaction[name]) for name in TRANSACTION_COLUMNS}


def _to_csv_line(rng, transaction):
    fields = [text or "" for text in _to_raw_record(rng, transaction).values()]
    fields = [
        f'"{text}"' if "," in text or rng.random() < 0.1 else text for text in fields
    ]
    fields = _maybe_inject(
        rng, 0.1, [fields[:4], [*fields, "remark"], [*fields, ""]], fields
    )
    return _maybe_inject(
        rng, 0.06, ["", " \t", " ", ",,,", EXPORT_HEADER], ",".join(fields)
    )


def _generate_ledger(rng):
    steps = [*range(1, 60), *range(160, 180), *range(335, 345)]
    rows = [_random_transaction(rng, steps) for _ in range(700)]
    duplicate_overrides = {
        "step": 30,
        "type": "TRANSFER",
        "amount": 100.0,
        "nameDest": "SENDS",
    }
    rows += [rows[0] | duplicate_overrides] * 60
    txn_ids = rng.sample(range(-500, 5000), len(rows))
    return [row | {"txn_id": txn_id} for row, txn_id in zip(rows, txn_ids, strict=True)]


def _generate_bronze(rng, ledger):
    rows = [
        _random_transaction(rng, [*range(20, 50), *range(340, 380)]) for _ in range(250)
    ]
    rows += rng.sample(ledger, 60) + rng.choices(rows, k=60) + [rows[0]] * 40
    ingest_times = [FIRST_INGEST_TIME + timedelta(hours=12 * i) for i in range(5)]
    return [
        _to_raw_record(rng, row) | {"ingest_time": rng.choice(ingest_times)}
        for row in rows
    ]


def _lines(rng):
    files = {name: [EXPORT_HEADER] for name in [*FILE_NAMES, "header_only.csv"]}
    files["blank_header.csv"] = ["", "1,TRANSFER,5.0"]
    files["other_header.csv"] = [
        EXPORT_HEADER.upper(),
        "2,CASH_OUT,6.0",
        "###,a\\b,null",
    ]
    rows = [_random_transaction(rng, range(1, 60)) for _ in range(400)]
    for row in rows + rng.choices(rows, k=80):
        files[rng.choice(FILE_NAMES)].append(_to_csv_line(rng, row))
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return rng.sample(lines, len(lines))


def _generate_users(rng):
    users = []
    for _ in range(200):
        txn_count = _maybe_inject(rng, 0.3, [0, 10, 20, 21, 40], rng.randrange(60))
        avg_amount = _maybe_inject(
            rng, 0.3, [250.0, 500.0, 500.01, 1000.0], rng.uniform(0, 1500)
        )
        metrics = {
            "txn_count": txn_count,
            "total_amount": txn_count * avg_amount,
            "avg_amount": avg_amount,
            "fraud_count": int(rng.random() < avg_amount / 3000) * rng.randint(1, 3),
        }
        metrics_with_nulls = {
            name: _maybe_inject(rng, 0.08, [None], value)
            for name, value in metrics.items()
        }
        users.append(
            {"user_id": _random_account_name(rng, "SENDS"), **metrics_with_nulls}
        )
    return users + users[:20]


def _generate_scores(rng, ledger):
    models = {
        "smooth": lambda row: min(1.0, rng.random() + 0.3 * (row["isFraud"] or 0)),
        "Tied ": lambda row: rng.choice([0.0, 0.3, 0.5, 0.7, 1.0]),
        'crowded, "é"': lambda row: 0.4
        + 1e-9 * (rng.random() + (row["isFraud"] or 0) / 2),
        "": lambda row: None if row["isFraud"] else rng.random(),
        "silent": lambda row: None,
    }
    orphan_rows = [{"txn_id": 9000 + i, "step": 30, "isFraud": 1} for i in range(5)]
    return [
        row
        | {"model_name": name, "score": _maybe_inject(rng, 0.03, [None], score_fn(row))}
        for name, score_fn in models.items()
        for row in rng.sample(ledger, 400) + orphan_rows
    ]


def _generate_verdicts(rng, ledger):
    reviewed_txn_ids = [row["txn_id"] for row in rng.sample(ledger, 120)] + [9000, 9999]
    verdicts = [
        {
            "verdict_id": verdict_id,
            "txn_id": _maybe_inject(
                rng, 1 / 3, [ledger[-1]["txn_id"]], rng.choice(reviewed_txn_ids)
            ),
            "decided_step": _maybe_inject(
                rng, 0.3, [None, 40, 170], rng.randrange(1, 360)
            ),
            "isFraud": rng.choice([0, 1, 1, None]),
        }
        for verdict_id in rng.sample(range(1000), 360)
    ]
    return verdicts + verdicts[:30]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    ledger = _generate_ledger(rng)
    runs = [
        {"run_id": run_id, **{name: rng.random() for name in METRIC_COLUMNS}}
        for run_id in (3, 8)
    ]
    write_tables(
        output_dir,
        ledger=ledger,
        ledger_bronze=_generate_bronze(rng, ledger),
        ledger_lines=_lines(rng),
        user_extract=_generate_users(rng),
        model_scores=_generate_scores(rng, ledger),
        fraud_verdicts=_generate_verdicts(rng, ledger),
        metric_log=[*runs, {"run_id": 5, "Accuracy": 1.0}],
        ledger_backlog=_generate_bronze(rng, ledger),
    )

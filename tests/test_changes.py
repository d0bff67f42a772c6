"""Feeds of changes against a statement that applies them one by one; the requests are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators.changes import apply_changes
from ledgerline.schema import RULES, SCHEMAS
from ledgerline.sources.tables import BankTables


def test_each_change_meets_the_row_as_it_then_stands(spark):
    rng = random.Random(6)
    day = dt.date(2023, 5, 1)
    requests = [(i, 1, "Card", rng.choice(["Open", "Closed", None]), day, rng.choice([None, day]), 1, rng.choice([None, 1, 2]))
                for i in range(40)]
    schema = SCHEMAS["service_requests"]
    order = ["request_id", "customer_id", "request_type", "request_status", "date_requested", "date_resolved", "branch_id", "employee_id"]
    requests = spark.createDataFrame([tuple(dict(zip(order, row))[c] for c in schema.names) for row in requests], schema)
    values = {"request_status": ["Open", "Closed", "Lost", None, "Closed and more"], "employee_id": ["1", "2", "99", None, "x"],
              "date_resolved": ["2023-06-01", "2023-02-31", None], "request_id": ["5"], "colour": ["red"]}
    feed = []
    for seq in range(900):
        column = rng.choice(list(values))
        feed.append((seq, rng.choice([*range(42), 7, 7, 7]), column, rng.choice(values[column])))
    staff = spark.createDataFrame([(1,), (2,)], "employee_id long")
    ids = {c: spark.createDataFrame([(1,)], f"{c} long") for c in ("customer_id", "branch_id")}
    bank = BankTables(*[None] * 11).replace(service_requests=requests, employees=staff, customers=ids["customer_id"], branches=ids["branch_id"])
    table, outcomes = apply_changes(bank, "service_requests", spark.createDataFrame(
        feed, "seq long, request_id long, column_name string, value string"))

    rows, want = {row.request_id: row.asDict() for row in requests.collect()}, {}
    for seq, of, column, value in feed:
        fits = (of in rows and column in ("request_status", "employee_id", "date_resolved") and value not in ("x", "99", "2023-02-31")
                and (column != "request_status" or value in (None, *RULES["service_requests"].enums[column])))
        if fits:
            new = {"employee_id": lambda x: int(x), "date_resolved": dt.date.fromisoformat}.get(column, str)(value) if value else None
            after = rows[of] | {column: new}
            fits = after["request_status"] != "Closed" or None not in (after["employee_id"], after["date_resolved"])
            rows[of] = after if fits else rows[of]
        want[seq] = "accepted" if fits else "rejected"
    assert {row.seq: row.status for row in outcomes.collect()} == want and set(want.values()) == {"accepted", "rejected"}
    assert {row.request_id: row.asDict() for row in table.collect()} == rows

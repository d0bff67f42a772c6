"""Ordered posting against a row-by-row statement, on built rows and on the tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import post_in_order
from ledgerline.operators import posting
from ledgerline.plans import jobs
from ledgerline.schema import SCHEMAS
from ledgerline.sources.tables import load_bank

D = Decimal


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _small_db(spark, folder):
    # Made-up types, accounts and cards for the test; the other tables come from the folder.
    db = load_bank(spark, folder)
    day = dt.date(2023, 1, 1)
    types = [(1, "Deposit", True, False, True), (2, "Withdrawal", False, False, True),
             (3, "Service Fee", None, False, False)]
    accounts = [(10, "UA1", "Open", D("100.00"), "UAH", day, 1),
                (11, "UA2", "Frozen", D("5.00"), "UAH", day, 1),
                (12, "UA3", "open", D("0.00"), "USD", day, 1),
                (13, "UA4", "Open", D("99999990.00"), "EUR", day, 1)]
    cards = [(100, "4000", "Visa", day, "1", "A", True, 10),
             (101, "4001", "Visa", day, "1", "A", False, 10),
             (110, "5000", "Mastercard", day, "1", "A", True, 11),
             (111, "5001", "Mastercard", day, "1", "A", None, 11),
             (120, "5002", "Visa", day, "1", "A", False, 12),
             (130, "5003", "Visa", day, "1", "A", True, 13),
             (140, "5004", "Visa", day, "1", "A", True, 99)]
    counterparts = [(1, "4111", "Shop")]
    return db.replace(transaction_types=_frame(spark, "transaction_types", types),
                      accounts=_frame(spark, "accounts", accounts),
                      bank_cards=_frame(spark, "bank_cards", cards),
                      counterparts=_frame(spark, "counterparts", counterparts))


# Made-up commands for the test, chosen to hit every rule: exact drain to zero, overdraft, the
# invalid second card becoming valid after a posting, a frozen account's stale
# valid card getting one posting through, NULL validity, NULL is_positive,
# unknown card/type/counterpart, a card on an unknown account, NULL amount,
# overflow, a replayed row and a negative amount.
COMMANDS = [
    (1, 2, 101, D("1.00"), None), (2, 2, 100, D("100.00"), None), (3, 2, 100, D("0.01"), None),
    (4, 1, 101, D("50.00"), 1), (5, 2, 101, D("20.00"), None), (5, 2, 101, D("20.00"), None),
    (6, 1, 110, D("1.00"), None), (7, 1, 110, D("1.00"), None), (8, 2, 111, D("1.00"), None),
    (9, 3, 100, D("30.00"), None), (10, 1, 120, D("1.00"), None), (11, 9, 100, D("1.00"), None),
    (12, 1, 999, D("1.00"), None), (13, 1, 100, D("1.00"), 77), (14, 1, 140, D("1.00"), None),
    (15, 1, 100, None, None), (16, 1, 130, D("10.00"), None), (17, 2, 130, D("-5.00"), None),
    (18, 1, 130, D("9.99"), None),
]


def test_built_rows(spark, sf0001):
    db = _small_db(spark, sf0001)
    commands = spark.createDataFrame(
        [(t, ty, c, dt.date(2023, 2, 1), a, cp) for t, ty, c, a, cp in COMMANDS],
        SCHEMAS["card_transactions"])
    new_db, outcomes, folded = posting.post_transactions(db, commands)
    got = {r.transaction_id: (r.account_id, r.status, r.reason, r.balance_after)
           for r in outcomes.collect()}
    types = {r.transaction_type_id: r.is_positive for r in db.transaction_types.collect()}
    cards = {r.card_id: (r.account_id, r.validity) for r in db.bank_cards.collect()}
    accounts = {r.account_id: (r.account_status, r.balance) for r in db.accounts.collect()}
    want, balance, validity = post_in_order(types, cards, accounts, {1}, COMMANDS)
    assert got == want
    assert {r.account_id: r.balance for r in new_db.accounts.collect()} == balance
    assert {r.card_id: r.validity for r in new_db.bank_cards.collect()} == validity
    assert got[2][1:] == ("posted", None, D("0.00"))
    assert got[16][2] == "balance_overflow"
    posted = {r.transaction_id for r in new_db.card_transactions.collect()}
    assert posted == {t for t, v in want.items() if v[1] == "posted"}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_tables_against_row_by_row(spark, sub):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sub)

    def rd(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    types = {r["transaction_type_id"]: r["is_positive"] for r in rd("transaction_types")}
    cards = {r["card_id"]: (r["account_id"], r["validity"]) for r in rd("bank_cards")}
    accounts = {r["account_id"]: (r["account_status"], r["balance"]) for r in rd("accounts")}
    cps = {r["counterpart_id"] for r in rd("counterparts")}
    cmds = [(r["transaction_id"], r["transaction_type_id"], r["bank_card_id"], r["amount"],
             r["counterpart_id"]) for r in rd("card_transactions")]
    want, balance, _ = post_in_order(types, cards, accounts, cps, cmds)
    got = {r.transaction_id: (r.account_id, r.status, r.reason, r.balance_after)
           for r in jobs.run_post_transactions(spark, folder).collect()}
    assert got == want
    recon = jobs.run_reconcile_account_balances(spark, folder).collect()
    for r in recon:
        assert r.final_balance == r.opening_balance + r.credits - r.debits
        assert r.final_balance == balance[r.account_id]


@pytest.mark.parametrize("block", [2, 7, 64])
def test_blocks_change_nothing(monkeypatch, block):
    """Long runs of made-up commands fold the same, whether they are judged one by one or in blocks."""
    rng = random.Random(block)
    rows, number = [], 0
    for account, status in enumerate(["Open", "Closed", None, "Open", "Frozen", "open"]):
        for _ in range(400):
            number += rng.random() > 0.1  # some commands come twice
            rng_of = random.Random(number)
            rows.append((number, account, status, 50_000, rng_of.choice([True, True, None, False]), rng_of.random() < 0.55,
                         rng_of.choice([-20, 500, 3_000, 10 ** 10 - 70_000 if account == 3 and rng_of.random() < 0.1 else 7]),
                         "missing_value" if rng_of.random() < 0.05 else None))
    schema = pa.schema([("transaction_id", pa.int64()), ("account_id", pa.int64()), ("account_status", pa.string()),
                        ("opening_cents", pa.int64()), ("card_validity", pa.bool_()), ("is_credit", pa.bool_()),
                        ("amount_cents", pa.int64()), ("static_error", pa.string())] + [(c, pa.int64()) for c in posting.PASS_THROUGH])
    table = pa.table([list(column) for column in zip(*rows)] + [[0] * len(rows)] * len(posting.PASS_THROUGH), schema=schema)

    def folded(size):
        monkeypatch.setattr(posting, "BLOCK", size)
        return pa.Table.from_batches(posting._fold_batches(iter(table.to_batches(max_chunksize=500)))).to_pylist()

    one_by_one = folded(10 ** 9)
    assert folded(block) == one_by_one
    assert {row["reason"] for row in one_by_one} == {None, "missing_value", "card_invalid", "insufficient_balance", "balance_overflow"}

"""Customer overview, duplicate records, account updates, shared-out requests and restored dumps on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import customers
from ledgerline.plans import jobs
from ledgerline.plans.snapshots import read_published
from ledgerline.schema import BANK_TABLES, SCHEMAS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import BankTables

D = dt.date


@pytest.fixture(scope="module")
def bank(spark):
    """A function that makes bank tables of dicts; columns left out are NULL."""
    def make(**tables):
        return BankTables(**{t: spark.createDataFrame(
            [tuple(row.get(c) for c in SCHEMAS[t].names) for row in tables.get(t, [])], SCHEMAS[t]) for t in BANK_TABLES})
    return make


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_customer_overview(bank):
    db = bank(
        customers=[{"customer_id": i, "first_name": "A", "last_name": "B"} for i in (1, 2)],
        accounts=[{"account_id": 1, "customer_id": 1, "currency": "UAH", "balance": Decimal("5.25")},
                  {"account_id": 2, "customer_id": 1, "currency": "EUR", "balance": Decimal("-1.00")},
                  {"account_id": 3, "customer_id": 1, "balance": Decimal("7.00")}],
        bank_cards=[{"card_id": i, "account_id": a} for i, a in ((1, 1), (2, 1), (3, 2))],
        card_transactions=[{"transaction_id": i, "bank_card_id": c, "date": D(2023, 1, i)}
                           for i, c in ((1, 1), (1, 1), (2, 1), (3, 3))],
        service_requests=[{"request_id": i, "customer_id": 1, "request_status": s, "date_requested": D(2022, 1, i)}
                          for i, s in ((1, "Open"), (2, None), (3, "open"))],
        feedback=[{"feedback_id": i, "customer_id": 1, "rating": r} for i, r in enumerate((1, 2, 2, None))])
    assert by_id(customers.customer_overview(db)) == {
        1: ("A B", 3, Decimal("5.25"), Decimal("0.00"), Decimal("-1.00"), 3, 3, D(2023, 1, 3), 3, 1, D(2022, 1, 3),
            4, Decimal("1.67")),
        2: ("A B", 0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), 0, 0, None, 0, 0, None, 0, None)}


def test_link_duplicate_customers(bank):
    numbers = [  # phone, identification code, passport
        ("+1", "a", "b"), ("+2", "c", "a"), ("+2", "d", None), ("a", "e", " "), (None, "f", " "), (None, "A", None),
        ("+9", "g", "h"), ("+9", "", "i"), ("+8", "", "j")]
    db = bank(customers=[dict(customer_id=i, phone_number=p, identification_code_number=c, passport_number=n)
                         for i, (p, c, n) in enumerate(numbers, 1)])
    assert by_id(customers.link_duplicate_customers(db)) == {
        1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 2), 8: (7, 2), 9: (9, 1)}
    assert by_id(customers.link_duplicate_customers(bank())) == {}


def test_restored_dump(spark):
    """Made-up statements: a refused city takes its branch along, and a quote survives."""
    path = new_run_dir(spark, "test-dump")
    lines = ["insert into branches (branch_name, city_id, address) values ('O''Neil; (x), y', 2, 'a');",
             "insert into branches (branch_name, city_id, address) values ('B', 1, 'b');",
             "INSERT INTO Cities (city_name, region, postal_code) VALUES", "('A', 'Nowhere', '12345'),",
             "('B', 'Lvivska', '12345'),", "('C', 'Lvivska');"]
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)
    outcomes = jobs.run_restore_bank_dump(spark, path)
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        ("branches", 1, "loaded", None), ("branches", 2, "rejected", "foreign_key:city_id"),
        ("cities", 1, "rejected", "enum:region"), ("cities", 2, "loaded", None), ("cities", 3, "rejected", "value_count")]

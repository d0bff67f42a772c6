"""Reports and jobs on small made-up bank tables, with the rows they must return."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerline.operators import posting, reports
from ledgerline.schema import BANK_TABLES, SCHEMAS
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import BankTables, SchemaMismatch, read_table

D = dt.date


@pytest.fixture(scope="module")
def bank(spark):
    """A function that makes bank tables of dicts; columns left out are NULL."""
    def make(**tables):
        return BankTables(**{t: spark.createDataFrame(
            [tuple(row.get(c) for c in SCHEMAS[t].names) for row in tables.get(t, [])], SCHEMAS[t]) for t in BANK_TABLES})
    return make


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def customer(i, first, last, city=1):
    return {"customer_id": i, "first_name": first, "last_name": last, "city_id": city}


def test_longest_standing_customers(bank):
    db = bank(customers=[customer(1, "Ada", "B"), customer(2, "Ada", "B"), customer(3, "Cy", "D")],
              accounts=[{"account_id": 1, "customer_id": 1, "account_status": "Open", "date_opened": D(2020, 5, 1)},
                        {"account_id": 2, "customer_id": 2, "account_status": "Open", "date_opened": D(2019, 5, 1)},
                        {"account_id": 3, "customer_id": 3, "account_status": "Closed", "date_opened": D(2001, 1, 1)},
                        {"account_id": 4, "customer_id": 3, "account_status": "Open", "date_opened": D(2021, 1, 1)}])
    assert [tuple(r) for r in reports.longest_standing_customers(db, 10).collect()] == [
        ("Ada", "B", D(2019, 5, 1)), ("Cy", "D", D(2021, 1, 1))]


def test_balance_by_branch(bank):
    db = bank(customers=[customer(1, "a", "a", 1), customer(2, "b", "b", 1), customer(3, "c", "c", 2)],
              branches=[{"branch_id": 1, "branch_name": "North", "city_id": 1},
                        {"branch_id": 2, "branch_name": "North", "city_id": 2},
                        {"branch_id": 3, "branch_name": "South", "city_id": 9}],
              accounts=[{"account_id": i, "customer_id": c, "balance": Decimal(b)}
                        for i, c, b in ((1, 1, "10.50"), (2, 2, "5.00"), (3, 3, "-1.00"))])
    assert rows(reports.balance_by_branch(db)) == [("North", Decimal("14.50")), ("South", None)]


@pytest.mark.parametrize("closer, idle", [(1, [2]), (None, [])])
def test_idle_employees(bank, closer, idle):
    staff = [(1, "Customer Consultant"), (2, "Customer Consultant"), (3, "Branch Manager"), (4, None)]
    db = bank(employees=[{"employee_id": i, "speciality": s} for i, s in staff],
              service_requests=[
                  {"request_id": 1, "request_status": "Closed", "date_resolved": D(2023, 12, 1), "employee_id": closer},
                  {"request_id": 2, "request_status": "Closed", "date_resolved": D(2022, 12, 1), "employee_id": 2}])
    assert [r.employee_id for r in reports.idle_employees(db, D(2023, 12, 31), 6).collect()] == idle


def test_request_backlog_by_week(bank):
    def request(i, branch, status, filed, resolved=None):
        return {"request_id": i, "branch_id": branch, "request_status": status, "date_requested": filed,
                "date_resolved": resolved}
    db = bank(branches=[{"branch_id": 1, "branch_name": "North"}], service_requests=[
        request(1, 1, "Open", D(2021, 1, 1), D(2021, 1, 2)),
        request(2, 1, "Closed", D(2021, 1, 3), D(2021, 1, 12)),
        request(3, 1, "Closed", D(2021, 1, 13), D(2021, 1, 5)),
        request(4, 1, "Closed", D(2021, 1, 13)), request(5, 1, "open", D(2021, 1, 1)), request(6, 2, "Open", D(2021, 1, 1))])
    assert rows(reports.request_backlog_by_week(db)) == [
        (1, "North", 2020, 53, 2, 0, 2), (1, "North", 2021, 1, 0, 1, 2), (1, "North", 2021, 2, 1, 1, 1)]


def test_account_statements(bank):
    db = bank(accounts=[{"account_id": 1, "account_number": "UA1", "account_status": "Open", "balance": Decimal("10.00")}],
              bank_cards=[{"card_id": 7, "account_id": 1, "validity": True}],
              transaction_types=[{"transaction_type_id": 1, "type_name": "Deposit", "is_positive": True},
                                 {"transaction_type_id": 2, "type_name": "Fee"}],
              card_transactions=[{"transaction_id": i, "transaction_type_id": t, "bank_card_id": 7, "date": D(2023, 1, 9 - i),
                                  "amount": Decimal(a)} for i, t, a in ((1, 2, "4.00"), (2, 2, "50.00"), (3, 1, "1.50"))])
    folded = posting.fold_outcomes(posting.prepare_commands(db, db.card_transactions))
    assert rows(posting.account_statements(db, folded)) == [
        (1, 1, "UA1", 1, D(2023, 1, 8), "Fee", Decimal("-4.00"), Decimal("6.00")),
        (1, 2, "UA1", 3, D(2023, 1, 6), "Deposit", Decimal("1.50"), Decimal("7.50"))]


@pytest.mark.parametrize("bad", ["cast(1 as int) counterpart_id, 'x' counterpart_card_number, 'y' counterpart_name",
                                 "cast(1 as long) counterpart_id, 'x' counterpart_card_number"])
def test_one_bad_file_among_several_is_refused(spark, bad):
    path = f"{new_run_dir(spark, 'two-files')}/counterparts.parquet"
    good = "cast(1 as long) counterpart_id, 'x' counterpart_card_number, 'y' counterpart_name"
    for _ in range(2):
        spark.sql(f"select {good}").write.mode("append").parquet(path)
    assert read_table(spark, "counterparts", path).count() == 2
    spark.sql(f"select {bad}").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, "counterparts", path)

"""Differences of snapshots, balances on past days, reach of counterparts and merged customers, against plain loops."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import customers, posting, reach
from ledgerline.operators.differences import compare_tables, unequal_parts
from ledgerline.sources.tables import load_bank


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def bank(spark, request):
    return load_bank(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def rows(df):
    return [row.asDict() for row in df.collect()]


def test_differences(spark):
    rng = random.Random(8)
    old = [(i, rng.choice([None, "a", "b"]), rng.choice([None, 1, 2])) for i in range(-300, 300)]
    new = [(i, rng.choice([a, a, None, "c"]), rng.choice([n, n, n, None])) for i, a, n in old if i < 100 and rng.random() > 0.1]
    new += [row for row in old if 100 <= row[0] < 250] + [(1_000, None, None), (None, "x", 1)] + old[450:460] * 2
    df = [spark.createDataFrame(x, "id long, word string, n int") for x in (old, new)]
    before, after = ({row[0]: row for row in x if row[0] is not None} for x in (old, new))
    want = set()
    for i in before.keys() | after.keys():
        if i not in after or i not in before:
            want.add((i, "deleted" if i in before else "added", ()))
        elif before[i] != after[i]:
            want.add((i, "changed", tuple(c for c, x, y in (("n", before[i][2], after[i][2]), ("word", before[i][1], after[i][1])) if x != y)))
    assert {(r[0], r[1], tuple(r[2])) for r in compare_tables(*df, "id", size=16).collect()} == want
    swapped = {(r[0], r[1]) for r in compare_tables(*df[::-1], "id").collect()}
    assert swapped == {(i, {"added": "deleted", "deleted": "added"}.get(change, change)) for i, change, _ in want}
    assert compare_tables(df[0], df[0].repartition(3), "id").count() == 0


def test_equal_ranges_of_ids_are_not_compared(spark):
    old = spark.range(50_000).selectExpr("id", "id % 7 as n")
    new = old.withColumn("n", F.when(F.col("id") % 1000 != 20, F.col("n")))
    before, after = unequal_parts(old, new, "id")
    assert before.count() == after.count() == 50 * 32
    assert before.filter("id % 1000 = 20").count() == 50


def test_balances_at_requests(spark, bank):
    folded = posting.fold_outcomes(posting.prepare_commands(bank, bank.card_transactions)).checkpoint()
    moved = defaultdict(list)
    for row in rows(folded.filter("posted")):
        moved[row["account_id"]].append((row["date"], row["amount"] if row["is_credit"] else -row["amount"]))
    owned = defaultdict(list)
    for row in rows(bank.accounts):
        owned[row["customer_id"]].append(row)
    want = {(r["request_id"], a["account_id"]): a["balance"] + sum((x for day, x in moved[a["account_id"]] if day <= r["date_requested"]), Decimal(0))
            for r in rows(bank.service_requests) for a in owned[r["customer_id"]]}
    got = posting.balances_at_requests(bank, folded).collect()
    assert len(got) == len(want) > 100 and {(r.request_id, r.account_id): r.balance for r in got} == want
    # From the last posting on, it is the final balance.
    late = bank.accounts.selectExpr("account_id", "date'2030-01-01' date")
    final = {r.account_id: r.final_balance for r in posting.account_results(bank, folded).collect()}
    assert {r.account_id: r.balance for r in posting.balances_on(bank, folded, late).collect()} == final


def test_reach(bank):
    names = {r["counterpart_id"]: r["counterpart_name"] for r in rows(bank.counterparts)}
    owner = {r["account_id"]: r["customer_id"] for r in rows(bank.accounts)}
    known = {r["customer_id"] for r in rows(bank.customers)}
    card = {r["card_id"]: owner.get(r["account_id"]) for r in rows(bank.bank_cards)}
    met = defaultdict(set)
    for row in rows(bank.card_transactions):
        if row["counterpart_id"] in names and card.get(row["bank_card_id"]) in known:
            for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}"):
                met[names[row["counterpart_id"]], period].add(card[row["bank_card_id"]])
    got = {(r.counterpart_name, r.period): r.customers for r in reach.reach_by_month_and_year(reach.monthly_reach(bank)).collect()}
    assert got.keys() == met.keys() and all(abs(n - len(met[k])) <= 0.1 * len(met[k]) for k, n in got.items())


def test_merged_customers(bank):
    persons = customers.link_duplicate_customers(bank).checkpoint()
    person = {r["customer_id"]: r["person_id"] for r in rows(persons)}
    want = {}
    for row in sorted(rows(bank.customers), key=lambda r: r["customer_id"]):
        held = want.setdefault(person[row["customer_id"]], dict.fromkeys(row) | {"n": [0, 0, 0]})
        held.update({c: x for c, x in row.items() if held[c] is None})
    for i, table in enumerate(customers.OWNED):
        for row in rows(bank.table(table)):
            if row["customer_id"] in person:
                want[person[row["customer_id"]]]["n"][i] += 1
    merged = customers.merge_customers(bank, persons)
    got = {r["person_id"]: r for r in rows(customers.count_owned(merged))}
    assert got.keys() == want.keys() and len(got) < len(person)
    for i, r in got.items():
        assert [r["accounts"], r["requests"], r["feedback_count"]] == want[i]["n"]
        assert all(r[c] == want[i][c] for c in bank.customers.columns if c != "customer_id")
    for table in customers.OWNED:
        assert merged.table(table).count() == bank.table(table).count()

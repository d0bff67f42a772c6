"""Laws of the quarantine split and the audit on the odd tables."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators import quality
from ledgerline.schema import BANK_TABLES, id_column
from ledgerline.sources.tables import load_bank


@pytest.fixture(scope="module")
def odd(spark):
    return load_bank(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_clean_plus_quarantined_is_the_distinct_input(odd):
    status, distinct_db = quality.quarantine_invalid_rows(odd)
    status = status.cache()
    for name in ["customers", "accounts", "card_transactions", "feedback"]:
        clean, bad = quality.split_table(distinct_db, status, name)
        total = odd.table(name).distinct().count()
        assert clean.count() + bad.count() == total
        clean_db = distinct_db.replace(**{name: clean})
        broken = quality.bank_integrity_audit(clean_db).filter(
            f"table_name = '{name}' AND rule NOT IN ('foreign_key')")
        assert broken.count() == 0


def test_every_violation_names_an_existing_row(odd):
    audit = quality.bank_integrity_audit(odd)
    for name in BANK_TABLES:
        ids = odd.table(name).select(id_column(name)).distinct()
        ghost = (audit.filter(f"table_name = '{name}'").select("row_id")
                 .join(ids.withColumnRenamed(id_column(name), "row_id"), "row_id", "left_anti"))
        assert ghost.count() == 0


def test_marked_table_flags_exactly_the_audited_rows(odd):
    status, distinct_db = quality.quarantine_invalid_rows(odd)
    marked = quality.marked_table(distinct_db, status, "accounts")
    assert marked.count() == odd.accounts.distinct().count()
    flagged = {r.account_id for r in marked.filter("quarantined").select("account_id").collect()}
    audited = {r.row_id for r in quality.bank_integrity_audit(distinct_db)
               .filter("table_name = 'accounts'").select("row_id").collect()}
    assert flagged == audited
    assert marked.filter("quarantined AND size(rules) = 0").count() == 0


def test_rows_are_told_apart_once(spark):
    """All rules and both halves of a table read stored distinct rows instead of finding them again."""
    db = load_bank(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    distinct = quality.deduplicated(db).card_transactions
    assert "Aggregate" not in distinct._jdf.queryExecution().optimizedPlan().toString()
    assert distinct.count() == db.card_transactions.distinct().count()

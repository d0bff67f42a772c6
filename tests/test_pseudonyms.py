"""The laws of tokens on the stored tables, and changes of audits on hand-made rows."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators import pseudonyms, quality
from ledgerline.schema import BANK_TABLES
from ledgerline.sources.tables import load_bank

SECRET = "made up for tests"


def test_tokens_stand_for_values(spark):
    bank = load_bank(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    copy = pseudonyms.pseudonymize(bank, SECRET)
    found = {(r.table_name, r.row_id, r.column_name): r.token for r in pseudonyms.tokens(copy).collect()}
    values = {(r.table_name, r.row_id, r.column_name): r.token for r in pseudonyms.tokens(bank).collect()}
    assert found.keys() == values.keys() and len(set(found.values())) == len(set(values.values())) == len(
        {(found[at], values[at]) for at in found})
    assert not set(found.values()) & set(values.values())
    again, other = (pseudonyms.tokens(pseudonyms.pseudonymize(bank, secret)) for secret in (SECRET, SECRET + "!"))
    assert {r.token for r in again.collect()} == set(found.values()) and not {r.token for r in other.collect()} & set(found.values())
    for table in BANK_TABLES:
        hidden = pseudonyms.IDENTIFYING.get(table, []) + pseudonyms.EMPTIED.get(table, [])
        kept = [c for c in bank.table(table).columns if c not in hidden]
        assert bank.table(table).select(kept).exceptAll(copy.table(table).select(kept)).isEmpty()
        assert copy.table(table).schema.names == bank.table(table).schema.names
    assert copy.feedback.filter("comments is not null").isEmpty() and copy.bank_cards.filter("cvv_code is not null").isEmpty()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymize(bank, "short")


def test_changes_of_audits(spark):
    schema = "table_name string, row_id long, column_name string, rule string"
    old, new = (spark.createDataFrame([("t", i, "c", "enum") for i in ids], schema) for ids in ([1, 2, 2, None], [2, 3, 3]))
    assert {(r.row_id, r.change) for r in quality.audit_changes(old, new).collect()} == {(1, "resolved"), (None, "resolved"), (3, "appeared")}
